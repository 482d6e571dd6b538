"""All-or-nothing load of a delivery into the six store tables.

The load refuses to publish anything when a line fails to parse or cast or
when the typed tables break a declared column rule, key or reference. When
every check passes, the six tables become visible together. A target that
already holds rows is left alone, so a rerun after a stop never loads twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.constraints import (
    check_column_constraints, check_foreign_keys, check_primary_keys,
)
from shoplens.plans import publish
from shoplens.schemas import DELIVERY_TABLES, DELIVERY_TO_STORE, STORE_TABLES
from shoplens.sources.delivery import (
    checked_lines, csv_cast_failures, read_delivery_files, typed_rows,
)
from shoplens.sources.store import read_store

# How many failures an error message quotes; all of them are stored.
QUOTED = 20


class LoadRefused(RuntimeError):
    """No delivery was published; every failure is a row of the table at ``location``."""

    def __init__(self, reason: str, failures: list[Row], total: int, location: str):
        self.reason = reason
        self.failures = failures
        self.total = total
        self.location = location
        shown = "; ".join(str(r.asDict()) for r in failures)
        super().__init__(f"load refused, {reason}: {total} failure(s), all kept at {location}, e.g. {shown}")


def store_row_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Row counts of a loaded store, named as the delivered tables."""
    store = read_store(spark, store_path)
    parts = [store.table(DELIVERY_TO_STORE[t]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in DELIVERY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def published_store_path(spark: SparkSession, target: str) -> str | None:
    current = publish.current_version(spark, target)
    return publish.version_dir(target, current[0]) if current else None


def _holds_rows(spark: SparkSession, store_path: str) -> bool:
    store = read_store(spark, store_path)
    return any(not store.table(t).isEmpty() for t in STORE_TABLES)


def _refuse_any(spark: SparkSession, failures: DataFrame, reason: str, target: str,
                version: str) -> None:
    """Store all failures beside the target; raise ``LoadRefused`` if there are any."""
    location = f"{target.rstrip('/')}-refused/{version}/{reason.split()[0]}"
    failures.write.parquet(location)
    kept = spark.read.schema(failures.schema).parquet(location)
    total = kept.count()
    if total:
        raise LoadRefused(reason, kept.orderBy(*kept.columns[:2]).limit(QUOTED).collect(), total, location)


def load_tables(spark: SparkSession, lines: DataFrame, target: str,
                otherwise: Sequence[DataFrame] = ()) -> DataFrame:
    """Load delivered lines into the store at ``target``, all six tables or none.

    Steps: skip if the target holds rows; refuse on any line that does not
    parse or cast; write the typed tables into an unpublished version; check
    column rules, keys and references on what was written; publish. Returns
    one row count per table. The failures of a refused delivery are all stored beside
    the target, and the next one of ``otherwise`` is offered. ``LoadRefused`` is raised
    when all are refused and says where their failures are. On any error the unpublished
    version is removed.
    """
    refused = []
    for delivery in (lines, *otherwise):
        try:
            return _load_delivery(spark, delivery, target)
        except LoadRefused as refusal:
            refused.append(refusal)
    raise LoadRefused("; ".join(r.reason for r in refused), [row for r in refused for row in r.failures],
                      sum(r.total for r in refused), " and ".join(r.location for r in refused))


def _load_delivery(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    existing = published_store_path(spark, target)
    if existing is not None and _holds_rows(spark, existing):
        return store_row_counts(spark, existing)

    version = publish.new_version()
    checked = checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _refuse_any(spark, csv_cast_failures(lines, checked), "lines that do not parse or cast",
                    target, version)
        tables = {DELIVERY_TO_STORE[t]: typed_rows(lines, t, checked) for t in DELIVERY_TABLES}
        publish.write_version(tables, target, version)
        written = read_store(spark, publish.version_dir(target, version))
        _refuse_any(spark, check_column_constraints(written)
                    .unionByName(check_primary_keys(written))
                    .unionByName(check_foreign_keys(written))
                    .where(F.col("violation_count") > 0), "rule, key or reference violations",
                    target, version)
    except BaseException:
        publish.discard_version(spark, target, version)
        raise
    finally:
        checked.unpersist()
    publish.commit_version(spark, target, version, list(tables))
    return store_row_counts(spark, publish.version_dir(target, version))


def load_delivery_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a folder of delivered CSV files into the store at ``target``, all or nothing."""
    return load_tables(spark, read_delivery_files(spark, path), target)
