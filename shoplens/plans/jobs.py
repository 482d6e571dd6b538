"""One job per query: read the store under ``path`` and run the operator.

Each job takes ``(spark, path)``, where ``path`` is a folder holding one
Parquet file or folder per table (``website_sessions.parquet`` and so on), and
returns a lazy DataFrame. Facts are rebuilt per job; a caller running many
reports should publish the star once (see ``shoplens.plans.refresh``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import month_start
from shoplens.operators import (
    approx, bids, buyers, cleaning, constraints, measures, outlook, paths, periods, quality, reports, star,
)
from shoplens.plans import clean_refresh, deliveries, publish, refresh, report_model
from shoplens.plans.workspace import shared_dir, source_key
from shoplens.schemas import EXPORT_LINES, ORDERS, PAGEVIEWS, RAW_LINES, RAW_LINES_SCHEMA, SCHEMAS, SESSIONS
from shoplens.sources import append, delivery, loader
from shoplens.sources.store import read_store
from shoplens.streaming import rollups


def fact_orders(spark: SparkSession, path: str) -> DataFrame:
    return star.fact_orders(read_store(spark, path))


def fact_order_items(spark: SparkSession, path: str) -> DataFrame:
    return star.fact_order_items(read_store(spark, path))


def fact_refunds(spark: SparkSession, path: str) -> DataFrame:
    return star.fact_refunds(read_store(spark, path))


def fact_sessions(spark: SparkSession, path: str) -> DataFrame:
    return star.fact_sessions(read_store(spark, path))


def fact_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return star.fact_pageviews(read_store(spark, path).pageviews)


def dim_product(spark: SparkSession, path: str) -> DataFrame:
    return star.dim_product(read_store(spark, path).products)


def dim_user(spark: SparkSession, path: str) -> DataFrame:
    return star.dim_user(read_store(spark, path).sessions)


def dim_date(spark: SparkSession, path: str) -> DataFrame:
    return star.dim_date(read_store(spark, path))


# ---------------------------------------------------------------- analyses and report tables
# Each is the table of the same name that the report refresh publishes, built
# here from the store's facts instead of the published star.

def _report(spark: SparkSession, path: str, name: str) -> DataFrame:
    store = read_store(spark, path)
    star_tables = star.StarOf(store)
    star_tables["order_items"] = store.items
    star_tables["pageviews"] = store.pageviews
    return refresh.report_tables(star_tables, store.products, store.sessions)[name]()


def sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "sales_kpis")


def monthly_sales_growth(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "monthly_sales_growth")


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "product_performance")


def traffic_conversion(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "traffic_conversion")


def landing_page_performance(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "landing_page_performance")


def repeat_vs_new(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "repeat_vs_new")


def cross_sell_pairs(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "cross_sell_pairs")


def refunds_by_month(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "refunds_by_month")


def page_popularity(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "page_popularity")


def top_users(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "top_users")


def summary_kpis(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "summary_kpis")


def sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "sales_by_month")


def sales_by_year(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "sales_by_year")


def traffic_by_month(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "traffic_by_month")


def seasonality(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "seasonality")


def device_performance(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "device_performance")


def product_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "product_scorecard")


def product_trend(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "product_trend")


def item_type_mix(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "item_type_mix")


def basket_size(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "basket_size")


def marketing_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "marketing_scorecard")


def campaign_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "campaign_scorecard")


def visitor_type_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "visitor_type_scorecard")


def landing_page_device_mix(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "landing_page_device_mix")


def untagged_traffic_split(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "untagged_traffic_split")


def refund_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "refund_scorecard")


def refund_rate_by_sale_month(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "refund_rate_by_sale_month")


def refunds_by_refund_month(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "refunds_by_refund_month")


# ---------------------------------------------------------------- checks

def dq_order_links(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_order_links(read_store(spark, path))


def dq_item_links(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_item_links(read_store(spark, path))


def dq_pageview_links(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_pageview_links(read_store(spark, path))


def dq_order_before_session(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_order_before_session(read_store(spark, path))


def dq_refund_links(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_refund_links(read_store(spark, path))


def dq_over_refund(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_over_refund(read_store(spark, path))


def dq_order_item_totals(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_order_item_totals(read_store(spark, path))


def dq_invalid_amounts(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_invalid_amounts(read_store(spark, path))


def dq_unnormalized_marketing(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_unnormalized_marketing(read_store(spark, path))


def dq_blank_descriptions(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_blank_descriptions(read_store(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_row_counts(read_store(spark, path))


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return quality.revenue_reconciliation(read_store(spark, path))


def check_column_constraints(spark: SparkSession, path: str) -> DataFrame:
    return constraints.check_column_constraints(read_store(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return constraints.check_primary_keys(read_store(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return constraints.check_foreign_keys(read_store(spark, path))


def normalize_missing(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.normalize_missing(read_store(spark, path).sessions)


# ---------------------------------------------------------------- measures and labels

def order_measures(spark: SparkSession, path: str) -> DataFrame:
    return measures.order_measures(
        fact_orders(spark, path), by=[month_start("order_date").alias("order_month"), "device_type"])


def session_measures(spark: SparkSession, path: str) -> DataFrame:
    return measures.session_measures(
        fact_sessions(spark, path), by=[month_start("session_date").alias("session_month"),
                                        "utm_source"])


def product_revenue(spark: SparkSession, path: str) -> DataFrame:
    return measures.product_revenue(
        fact_order_items(spark, path),
        by=["product_id", month_start("order_date").alias("order_month")])


def refund_measures(spark: SparkSession, path: str) -> DataFrame:
    return measures.refund_measures(
        fact_refunds(spark, path),
        by=[month_start("refund_date").alias("refund_month"), "product_id"])


def label_items(spark: SparkSession, path: str) -> DataFrame:
    return measures.label_items(fact_order_items(spark, path))


def label_sessions(spark: SparkSession, path: str) -> DataFrame:
    return measures.label_sessions(fact_sessions(spark, path))


# The report's example slice: calendar year 2023 and product 1.
SLICE_FROM = dt.date(2023, 1, 1)
SLICE_TO = dt.date(2023, 12, 31)
SLICE_PRODUCTS = (1,)


def slice_star(spark: SparkSession, path: str) -> DataFrame:
    sliced = measures.slice_star(star.build_star(read_store(spark, path)),
                                 date_from=SLICE_FROM, date_to=SLICE_TO,
                                 product_ids=SLICE_PRODUCTS)
    return measures.slice_summary(sliced)


# ---------------------------------------------------------------- report tables


def refund_spike_months(spark: SparkSession, path: str) -> DataFrame:
    return reports.refund_spike_months(fact_order_items(spark, path))


def channel_mix_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.channel_mix_by_period(fact_sessions(spark, path), "month")


def product_margin_by_year(spark: SparkSession, path: str) -> DataFrame:
    store = read_store(spark, path)
    return reports.product_margin_by_period(star.fact_order_items(store), store.products, "year")


def channel_device_yearly_conversion(spark: SparkSession, path: str) -> DataFrame:
    return reports.channel_device_yearly_conversion(fact_sessions(spark, path))


# ---------------------------------------------------------------- buyers and outlook

def buyer_retention(spark: SparkSession, path: str) -> DataFrame:
    return buyers.buyer_retention(fact_orders(spark, path))


def first_touch_revenue(spark: SparkSession, path: str) -> DataFrame:
    return buyers.first_touch_revenue(fact_orders(spark, path), read_store(spark, path).sessions)


# The shop's pages from the product list to the paid order.
CHECKOUT_STEPS = ("/products", "/p/", "/cart", "/shipping", "/billing", "/thank-you")


def checkout_funnel(spark: SparkSession, path: str) -> DataFrame:
    store = read_store(spark, path)
    return buyers.checkout_funnel(store.sessions, store.pageviews, CHECKOUT_STEPS)


def refund_maturity(spark: SparkSession, path: str) -> DataFrame:
    return outlook.refund_maturity(fact_order_items(spark, path), fact_refunds(spark, path))


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return outlook.demand_forecast(fact_order_items(spark, path), read_store(spark, path).products)


# ---------------------------------------------------------------- approximate variants

def approx_users_by_month(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_users_by_month(read_store(spark, path).sessions)


def order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.order_value_quantiles(fact_orders(spark, path))


def approx_page_reach(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_page_reach(read_store(spark, path).pageviews)


# ---------------------------------------------------------------- quality gate

def quality_report(spark: SparkSession, path: str) -> DataFrame:
    """The ten-check report, kept on shared storage and returned whatever it says.

    A run that builds on these tables hands it to ``quality.enforce_quality_gate``, which
    stops the run if any check fails.
    """
    target = shared_dir(spark, "quality", source_key(path))
    publish.publish(spark, {"quality_report": quality.quality_report(read_store(spark, path))},
                    target)
    report = publish.read_published(spark, target)["quality_report"]
    return report.orderBy(F.desc("issue_count"), "check_name")


# ---------------------------------------------------------------- delivery and load

def _lines(spark: SparkSession, path: str, table: str = RAW_LINES) -> DataFrame:
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(f"{path.rstrip('/')}/{table}.parquet")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    return delivery.read_raw_csv(_lines(spark, path))


def csv_cast_failures(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_cast_failures(_lines(spark, path))


def csv_products(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_products(_lines(spark, path))


def csv_sessions(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_sessions(_lines(spark, path))


def csv_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_pageviews(_lines(spark, path))


def csv_orders(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_orders(_lines(spark, path))


def csv_order_items(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_order_items(_lines(spark, path))


def csv_refunds(spark: SparkSession, path: str) -> DataFrame:
    return delivery.csv_refunds(_lines(spark, path))


def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Load the delivery under ``path``, or the export if that is refused, into a store on shared storage."""
    target = shared_dir(spark, "store", source_key(path))
    return loader.load_tables(spark, _lines(spark, path), target, [_lines(spark, path, EXPORT_LINES)])


def append_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Append the delivery under ``path`` to the store there, published as a new store."""
    target = shared_dir(spark, "appended", source_key(path))
    return append.append_delivery(spark, _lines(spark, path), read_store(spark, path), target)


def page_flow(spark: SparkSession, path: str) -> DataFrame:
    return paths.page_flow(read_store(spark, path).pageviews)


def channel_dependence(spark: SparkSession, path: str) -> DataFrame:
    return paths.channel_dependence(fact_sessions(spark, path))


def buyers_in_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Publish daily totals per product, and sum them up for every period of months."""
    target = shared_dir(spark, "daily_sales", source_key(path))
    publish.publish(spark, {"daily_sales": periods.daily_sales(fact_order_items(spark, path))}, target)
    return periods.buyers_in_any_period(publish.read_published(spark, target)["daily_sales"])


def refresh_star_by_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Take in the export deliveries under ``path`` one after the other, keeping store and star current."""
    lines = spark.read.parquet(f"{path.rstrip('/')}/{EXPORT_LINES}.parquet")
    return deliveries.refresh_by_delivery(spark, lines, shared_dir(spark, "deliveries", source_key(path)))


# ---------------------------------------------------------------- refresh chains

def register_star(spark: SparkSession, path: str) -> DataFrame:
    target = shared_dir(spark, "star", source_key(path))
    return refresh.register_star(spark, read_store(spark, path), target)


def refresh_reports(spark: SparkSession, path: str) -> DataFrame:
    store = read_store(spark, path)
    star_target = shared_dir(spark, "star", source_key(path))
    refresh.register_star(spark, store, star_target)
    return refresh.refresh_reports(spark, store, star_target,
                                   shared_dir(spark, "reports", source_key(path)))


def refresh_from_clean_rows(spark: SparkSession, path: str) -> DataFrame:
    target = shared_dir(spark, "clean", source_key(path))
    return clean_refresh.refresh_from_clean_rows(spark, read_store(spark, path), target)


def report_model_links(spark: SparkSession, path: str) -> DataFrame:
    target = shared_dir(spark, "star", source_key(path))
    return report_model.report_model_links(spark, read_store(spark, path), target)


def end_to_end_refresh(spark: SparkSession, path: str) -> DataFrame:
    target = shared_dir(spark, "refresh", source_key(path))
    return refresh.end_to_end_refresh(spark, _lines(spark, path), target, [_lines(spark, path, EXPORT_LINES)])


# ---------------------------------------------------------------- streaming

# Files taken per micro-batch: a backlog is worked off in bounded batches,
# each updating the rollup's state, rather than in one batch of everything.
STREAM_FILES_PER_BATCH = 256


def _stream_dirs(spark: SparkSession, name: str, path: str) -> tuple[str, str]:
    base = shared_dir(spark, "streaming", name, source_key(path))
    return f"{base}/output", f"{base}/checkpoint"


def streaming_session_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Stream the pageviews table through the session rollup and return its current state."""
    output, checkpoint = _stream_dirs(spark, "session_rollup", path)
    source = rollups.stream_table(spark, f"{path.rstrip('/')}/{PAGEVIEWS}.parquet",
                                  SCHEMAS[PAGEVIEWS], STREAM_FILES_PER_BATCH)
    rollups.run_rollup(rollups.session_rollup(source), output, checkpoint)
    return rollups.current_rollup(spark, output, ["website_session_id"],
                                  rollups.SESSION_ROLLUP_SCHEMA)


def streaming_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Stream the orders table through the daily sales rollup and return its current state."""
    output, checkpoint = _stream_dirs(spark, "daily_sales", path)
    source = rollups.stream_table(spark, f"{path.rstrip('/')}/{ORDERS}.parquet", SCHEMAS[ORDERS],
                                  STREAM_FILES_PER_BATCH)
    rollups.run_rollup(rollups.daily_sales(source), output, checkpoint)
    return rollups.current_rollup(spark, output, ["order_date"], rollups.DAILY_SALES_SCHEMA)


def live_conversion(spark: SparkSession, path: str) -> DataFrame:
    """Stream visits, pageviews and orders together and return each day's conversion as it stands."""
    output, checkpoint = _stream_dirs(spark, "visits", path)
    streams = [rollups.stream_table(spark, f"{path.rstrip('/')}/{name}.parquet", SCHEMAS[name], STREAM_FILES_PER_BATCH)
               for name in (SESSIONS, PAGEVIEWS, ORDERS)]
    rollups.run_rollup(rollups.visit_rollup(*streams), output, checkpoint)
    return rollups.conversion_by_day(rollups.current_rollup(spark, output, ["website_session_id"],
                                                            rollups.VISIT_ROLLUP_SCHEMA))


def order_likelihood(spark: SparkSession, path: str) -> DataFrame:
    return bids.order_likelihood(fact_sessions(spark, path))


def traffic_by_year(spark: SparkSession, path: str) -> DataFrame:
    return reports.traffic_by_year(fact_sessions(spark, path))


def refund_rate_by_sale_year(spark: SparkSession, path: str) -> DataFrame:
    return reports.refund_rate_by_sale_year(fact_order_items(spark, path), read_store(spark, path).products)


def landing_page_head_to_head(spark: SparkSession, path: str) -> DataFrame:
    return reports.landing_page_head_to_head(fact_sessions(spark, path))
