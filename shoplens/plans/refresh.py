"""Refresh chains: publish the star, publish the report tables, run end to end.

The star is written once and every report reads the written facts, so a
refresh builds each fact a single time however many reports use it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import analyses, reports
from shoplens.operators.cleaning import normalize_missing
from shoplens.operators.measures import session_totals
from shoplens.operators.quality import QualityGateError, enforce_quality_gate, quality_report
from shoplens.operators.star import STAR_VIEWS, build_star, fact_pageviews, fact_sessions
from shoplens.plans import publish
from shoplens.sources.loader import LoadRefused, load_tables, published_store_path
from shoplens.sources.store import Store, read_store

# The report's pooled full years for seasonality.
SEASONALITY_YEARS = (2022, 2023)


def _counts(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(name_col), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def register_views(spark: SparkSession, target: str, prefix: str = "") -> None:
    """Name the tables published under ``target`` for SQL, by views in the current database.

    The views outlive the session, as far as its catalog does, and each refresh
    turns them to the new version. A table of the same name there is an error.
    ``prefix`` comes before each name and keeps the views of several stores apart.
    """
    version, names = publish.current_version(spark, target)

    def register(name: str) -> None:
        path = publish.table_path(target, version, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{name}` AS SELECT * FROM parquet.`{path}`")

    publish.side_by_side(register, names)


# The date each fact is sliced by. Facts are stored in one folder per month of it.
SLICE_DATES = {"fact_orders": "order_date", "fact_order_items": "order_date",
               "fact_refunds": "refund_date", "fact_sessions": "session_date",
               "fact_pageviews": "pageview_date"}


# The months' pageviews are split into one more part for every so many rows in all.
ROWS_PER_PART = 50_000_000


def pageviews_by_month(pageviews: DataFrame) -> DataFrame:
    """The pageviews with each month's rows together, and copies of a pageview in one task.

    Removing copies then moves no row again. Large tables have several parts a month, by id.
    """
    parts = 1 + pageviews.count() // ROWS_PER_PART
    return (pageviews.withColumn("_month", F.trunc("created_at", "month"))
            .withColumn("_part", F.pmod(F.xxhash64("website_pageview_id"), F.lit(parts)))
            .repartition("_month", "_part"))


def publish_star(spark: SparkSession, store: Store, target: str, distinct_by_month: bool = False) -> None:
    """Publish the star tables under ``target``, each fact with its ``month`` as folders.

    Rows of a month are brought together before they are written, in as many
    tasks as their size calls for, so a month has few files and none is too large.
    The session fact is built last, from the written pageviews, which hold no copies.
    ``distinct_by_month`` tells that the store's pageviews hold none either and were written
    month by month, so that they can stay where they are.
    """
    def by_month(name: str, fact: DataFrame, together: bool = False) -> DataFrame:
        fact = fact.withColumn("month", F.trunc(SLICE_DATES[name], "month"))
        fact = fact if together else fact.hint("rebalance", F.col("month"))
        return fact.sortWithinPartitions("month", SLICE_DATES[name])

    tables, version, folders = build_star(store), publish.new_version(), dict.fromkeys(SLICE_DATES, "month")
    names = list(tables)
    pageviews = fact_pageviews(store.pageviews if distinct_by_month else pageviews_by_month(store.pageviews),
                               distinct_by_month)
    del tables["fact_sessions"], tables["fact_pageviews"]
    tables = {name: by_month(name, df) if name in SLICE_DATES else df for name, df in tables.items()}
    tables = {"fact_pageviews": by_month("fact_pageviews", pageviews, together=True), **tables}
    try:
        publish.write_version(tables, target, version, folders)
        written = spark.read.schema(pageviews.schema).parquet(publish.table_path(target, version, "fact_pageviews"))
        sessions = fact_sessions(store, written)
        publish.write_version({"fact_sessions": by_month("fact_sessions", sessions)}, target, version, folders)
    except Exception:
        publish.discard_version(spark, target, version)
        raise
    publish.commit_version(spark, target, version, names)


def register_star(spark: SparkSession, store: Store, target: str, prefix: str = "",
                  distinct_by_month: bool = False) -> DataFrame:
    """Publish the three dimensions and five facts under ``target`` and name them for SQL.

    A rerun publishes a new version that replaces the old one; rows are never
    appended. ``distinct_by_month`` is that of ``publish_star``. Returns ``(view_name, row_count)``
    for the eight tables.
    """
    publish_star(spark, store, target, distinct_by_month)
    star = publish.read_published(spark, target)
    register_views(spark, target, prefix)
    return _counts({n: star[n] for n in STAR_VIEWS}, "view_name")


def report_tables(star, products: DataFrame, sessions: DataFrame,
                  distinct_pageviews: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """Every analysis and report table, each built from the star when called.

    ``star`` maps star table names to DataFrames, plus ``order_items`` (raw
    items, for cross-selling) and ``pageviews`` (raw pageviews, or
    distinct ones if ``distinct_pageviews`` says so, for page popularity); a table is looked up only by the reports that need it.
    ``fact_sessions`` may be given as its ``session_totals``.
    """
    def fo():
        return star["fact_orders"]

    def fi():
        return star["fact_order_items"]

    def fr():
        return star["fact_refunds"]

    def fs():
        return star["fact_sessions"]

    return {
        "sales_kpis": lambda: analyses.sales_kpis(fo()),
        "monthly_sales_growth": lambda: analyses.monthly_sales_growth(fo()),
        "product_performance": lambda: analyses.product_performance(fi(), products),
        "traffic_conversion": lambda: analyses.traffic_conversion(fs()),
        "landing_page_performance": lambda: analyses.landing_page_performance(fs()),
        "repeat_vs_new": lambda: analyses.repeat_vs_new(fs()),
        "cross_sell_pairs": lambda: analyses.cross_sell_pairs(star["order_items"], products),
        "refunds_by_month": lambda: analyses.refunds_by_month(fr()),
        "page_popularity": lambda: analyses.page_popularity(star["pageviews"], distinct_pageviews),
        "top_users": lambda: analyses.top_users(fo()),
        "summary_kpis": lambda: reports.summary_kpis(fo(), fs()),
        "sales_by_month": lambda: reports.sales_by_period(fo(), "month"),
        "sales_by_year": lambda: reports.sales_by_period(fo(), "year"),
        "traffic_by_month": lambda: reports.traffic_by_period(fs(), "month", ("device_type",)),
        "seasonality": lambda: reports.seasonality(fo(), SEASONALITY_YEARS),
        "device_performance": lambda: reports.device_performance(fs()),
        "product_scorecard": lambda: reports.product_scorecard(fi(), products),
        "product_trend": lambda: reports.product_trend(fi(), "month"),
        "item_type_mix": lambda: reports.item_type_mix(fi()),
        "basket_size": lambda: reports.basket_size(fo(), "month"),
        "marketing_scorecard": lambda: reports.marketing_scorecard(fs(), ("traffic_source",)),
        "campaign_scorecard": lambda: reports.marketing_scorecard(
            fs(), ("traffic_source", "campaign")),
        "visitor_type_scorecard": lambda: reports.marketing_scorecard(fs(), ("visitor_type",)),
        "landing_page_device_mix": lambda: reports.landing_page_device_mix(fs()),
        "untagged_traffic_split": lambda: reports.untagged_traffic_split(
            normalize_missing(sessions)),
        "refund_scorecard": lambda: reports.refund_scorecard(fi(), products),
        "refund_rate_by_sale_month": lambda: reports.refund_rate_by_sale_period(fi(), "month"),
        "refunds_by_refund_month": lambda: reports.refunds_by_refund_period(
            fr(), "month", ("product_id",)),
    }


def refresh_reports(spark: SparkSession, store: Store, star_target: str,
                    reports_target: str, prefix: str = "") -> DataFrame:
    """Publish all 28 report tables, computed from the published star.

    The star is published first when ``star_target`` holds none. Cross-sell
    pairs read the raw items, as their definition needs items whose order may
    be missing. The session fact is read once, into totals that all session
    reports share. Returns ``(output_name, row_count)``.
    """
    star = publish.read_published(spark, star_target)
    if star is None:
        publish_star(spark, store, star_target)
        star = publish.read_published(spark, star_target)
    totals_target = f"{reports_target}/session_totals"
    publish.publish(spark, {"session_totals": session_totals(star["fact_sessions"])}, totals_target)
    star = dict(star, order_items=store.items, pageviews=star["fact_pageviews"],
                fact_sessions=publish.read_published(spark, totals_target)["session_totals"])
    publish.publish(spark, report_tables(star, store.products, store.sessions, distinct_pageviews=True), reports_target)
    published = publish.read_published(spark, reports_target)
    register_views(spark, reports_target, prefix)
    return _counts(published, "output_name")


STAGES = ("load", "gate", "star", "reports")


def end_to_end_refresh(spark: SparkSession, lines: DataFrame, target: str,
                       otherwise: Sequence[DataFrame] = ()) -> DataFrame:
    """Delivered lines to report tables: load, quality gate, star, reports.

    A stage runs only when every earlier one succeeded. If ``lines`` are refused for bad
    lines or violations, the deliveries of ``otherwise`` are offered in turn, and the chain
    fails when all are refused; a load that finds its target filled
    succeeds without loading, so a rerun after a stop resumes without loading
    twice. The quality report is published before the gate decides, so it is
    kept when the gate fails. Returns ``(stage, status)`` for the four stages.
    """
    status = dict.fromkeys(STAGES, "skipped")
    store_target, gate_target = f"{target}/store", f"{target}/quality"
    star_target, reports_target = f"{target}/star", f"{target}/reports"
    try:
        load_tables(spark, lines, store_target, otherwise)
        status["load"] = "succeeded"
    except LoadRefused:
        status["load"] = "failed"
    if status["load"] == "succeeded":
        store = read_store(spark, published_store_path(spark, store_target))
        publish.publish(spark, {"quality_report": quality_report(store)}, gate_target)
        report = publish.read_published(spark, gate_target)["quality_report"]
        try:
            enforce_quality_gate(report, gate_target)
            status["gate"] = "succeeded"
        except QualityGateError:
            status["gate"] = "failed"
        if status["gate"] == "succeeded":
            register_star(spark, store, star_target)
            status["star"] = "succeeded"
            refresh_reports(spark, store, star_target, reports_target)
            status["reports"] = "succeeded"
    return spark.createDataFrame([(s, status[s]) for s in STAGES], "stage string, status string")
