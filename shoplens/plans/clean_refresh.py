"""Refreshing from a store that holds faults: faulty rows are set aside, the rest is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.operators.cleaning import normalize_missing
from shoplens.operators.quality import enforce_quality_gate, quality_report
from shoplens.plans import publish, refresh
from shoplens.schemas import FOREIGN_KEYS, ITEMS, ORDERS, PAGEVIEWS, PRIMARY_KEYS, REFUNDS, SESSIONS, columns
from shoplens.sources.store import Store, read_store, read_table, store_of

REMOVED = "table_name string, row_id bigint, check_name string, round int"
PREFIX = "clean_"


# The check that fails a row once a row it refers to is missing.
LINK_CHECKS = {ORDERS: quality.ORDER_LINKS, ITEMS: quality.ITEM_LINKS, REFUNDS: quality.REFUND_LINKS,
               PAGEVIEWS: quality.PAGEVIEW_LINKS}
# Checks that compare a row with the sum of those that refer to it: its table, theirs, and the column.
SUM_CHECKS = {quality.ORDER_ITEM_TOTALS: (ORDERS, ITEMS, "order_id"),
              quality.OVER_REFUND: (ITEMS, REFUNDS, "order_item_id")}


def _match(rows: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is (or, by ``left_anti``, isn't) a ``row_id`` of ``ids``; null is an id too."""
    return rows.join(ids, F.col(column).eqNullSafe(F.col("row_id")), how)


def without_rows(store: Store, removed: DataFrame) -> Store:
    """The store less the rows named by ``table_name`` and ``row_id``; a null id names rows without a key."""
    return store_of({table: _match(rows, PRIMARY_KEYS[table], _ids(removed, table), "left_anti")
                     for table, rows in store.tables().items()})


def _ids(removed: DataFrame, table: str) -> DataFrame:
    return removed.where(F.col("table_name") == table).select("row_id")


def newly_faulty(store: Store, removed: DataFrame, last: int) -> DataFrame:
    """Rows that pass no longer since those of round ``last`` left, as ``quality.faulty_rows`` names them.

    These refer to a row that left, or are compared with a sum in which one counted. No other
    row can have changed its outcome, so no other row is looked at again.
    """
    left, gone = without_rows(store, removed), removed.where(F.col("round") == last)
    found = [_match(left.table(child), column, _ids(gone, parent)).select(
                 F.lit(child).alias("table_name"), F.col(PRIMARY_KEYS[child]).alias("row_id"),
                 F.lit(LINK_CHECKS[child]).alias("check_name"))
             for child, column, parent in FOREIGN_KEYS]
    for check, (table, parts, column) in SUM_CHECKS.items():
        touched = _match(store.table(parts), PRIMARY_KEYS[parts], _ids(gone, parts)).select(F.col(column).alias("row_id"))
        some = store_of(left.tables() | {t: _match(left.table(t), column, touched) for t in (table, parts)})
        found.append(quality.faulty_rows(some, {check: quality.CHECKED_ROWS[check]}))
    return reduce(DataFrame.unionByName, found)


def set_faults_aside(spark: SparkSession, store: Store, folder: str) -> DataFrame:
    """Find the rows to remove until no quality check counts any of the rest.

    A removed row can leave others at fault, such as the items of a removed order, so what hangs
    on it is checked again. Each round's rows are written below ``folder``. The
    tables form a short chain of references, so a handful of rounds is enough at any size.
    """
    found, number, faults = f"{folder}/removed", 1, quality.faulty_rows(store)
    while True:
        faults.distinct().write.parquet(f"{found}/round={number}")
        removed = spark.read.schema(REMOVED).parquet(found)
        if removed.where(F.col("round") == number).isEmpty():
            return removed
        faults, number = newly_faulty(store, removed, number), number + 1


def _distinct(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` without copies. Only keys are compared unless one repeats, as copies have equal keys."""
    repeated = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    return rows if repeated.isEmpty() else rows.distinct()


def refresh_from_clean_rows(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Publish clean tables, the star and the reports from the rows that pass every quality check.

    Exactly repeated rows count once, and missing markers become null. Tables go below
    ``target``, and their views are named with ``clean_`` in front. A rerun replaces them. Returns
    the removed rows with each check that counted them and the round in which they left, which
    are also kept beside the clean tables as ``removed_rows``. The given tables stay as they are.
    """
    scratch, version = f"{target}/work", publish.new_version()
    folder = publish.version_dir(scratch, version)
    try:
        tables = store.replace(sessions=normalize_missing(store.sessions)).tables()
        # Copies change sums only. Sessions and pageviews, by far the most rows, are in none.
        large = {name: tables.pop(name) for name in (SESSIONS, PAGEVIEWS)}
        publish.write_version({name: df.distinct() for name, df in tables.items()}, scratch, version)
        given = store_of(large | {name: read_table(spark, folder, name) for name in tables})
        removed = set_faults_aside(spark, given, folder)
        clean = without_rows(given, removed).tables()
        clean[SESSIONS] = _distinct(clean[SESSIONS], PRIMARY_KEYS[SESSIONS])
        clean[PAGEVIEWS] = (refresh.pageviews_by_month(clean[PAGEVIEWS]).distinct()
                            .select(*columns(PAGEVIEWS)).sortWithinPartitions("created_at"))
        store_version = publish.publish(spark, clean | {"removed_rows": removed}, f"{target}/store")
    finally:
        publish.discard_version(spark, scratch, version)
    refresh.register_views(spark, f"{target}/store", PREFIX)
    clean_store = read_store(spark, publish.version_dir(f"{target}/store", store_version))
    publish.publish(spark, {"quality_report": quality_report(clean_store)}, f"{target}/quality")
    enforce_quality_gate(publish.read_published(spark, f"{target}/quality")["quality_report"], f"{target}/quality")
    refresh.register_star(spark, clean_store, f"{target}/star", PREFIX, distinct_by_month=True)
    refresh.refresh_reports(spark, clean_store, f"{target}/star", f"{target}/reports", PREFIX)
    return publish.read_published(spark, f"{target}/store")["removed_rows"]
