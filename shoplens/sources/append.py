"""Appending a further delivery to a filled store: good rows are added, other lines set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import normalize_missing
from shoplens.operators.constraints import column_rules
from shoplens.plans import publish
from shoplens.schemas import DELIVERY_TO_STORE, FOREIGN_KEYS, PRIMARY_KEYS, STORE_TABLES, columns
from shoplens.sources.delivery import checked_lines, header_widths, lines_of, typed_columns
from shoplens.sources.store import Store

LINE = ("line_id", "file_name", "line_no")
OUTCOME = (*LINE, "table_name", "outcome")
VALID = "not is_unreadable and not is_invalid"
# The delivered name of each store table.
DELIVERED = {table: delivered for delivered, table in DELIVERY_TO_STORE.items()}


def _typed_lines(lines: DataFrame, widths: DataFrame, table: str) -> DataFrame:
    """The data lines of ``table`` with their values, and whether they are unreadable or invalid."""
    checked = checked_lines(lines, (DELIVERED[table],), keep=("line_id",), widths=widths)
    broken = reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for _, rule in column_rules(table)])
    return (checked.select(*LINE, (F.col("ragged") | F.col("failed_column").isNotNull()).alias("is_unreadable"),
                           *typed_columns(table))
            .where(F.col("is_unreadable").isNotNull()).withColumn("is_invalid", broken))


def _doubtful_keys(valid: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys of ``valid`` that several lines have, or the store. Only keys are moved to find them."""
    repeated = valid.groupBy(key).count().where("count > 1").select(key)
    return repeated.union(stored.select(key).join(valid.select(key), key, "left_semi")).distinct()


def _settled_keys(valid: DataFrame, stored: DataFrame, doubtful: DataFrame, table: str) -> DataFrame:
    """What the lines and stored rows of each doubtful key come to.

    ``clashes`` tells whether they differ. If not, ``row`` is their common row, ``first_line`` the
    lowest line with it, and ``is_stored`` whether the store has it.
    """
    key, row = PRIMARY_KEYS[table], F.struct(*columns(table))
    rows = (valid.select("line_id", *columns(table)).unionByName(stored.select(*columns(table)), allowMissingColumns=True)
            .join(doubtful, key, "left_semi"))
    return (rows.groupBy(key).agg(F.min(row).alias("least"), F.max(row).alias("row"), F.min("line_id").alias("first_line"),
                                  F.bool_or(F.col("line_id").isNull()).alias("is_stored"))
            .select(key, (F.col("least") != F.col("row")).alias("clashes"), "row", "first_line", "is_stored"))


def sorted_lines(lines: DataFrame, store: Store, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows that a delivery adds to each table of ``store``, and the outcome of every data line.

    ``lines`` has a ``line_id`` beside the columns of a delivery. The outcome is the first that applies:

    * ``unreadable``: it doesn't split or cast;
    * ``invalid``: its row breaks a column rule;
    * ``conflict``: its key also occurs with other values, in the store or in another valid line;
    * ``repeated``: the store or an earlier line has the same row;
    * ``orphan``: a reference leads to no stored row and no added one;
    * ``added``.

    Both results read intermediate tables that are written below ``folder``: the width of each file's header, the
    typed lines, the keys that occur more than once, and the references that lead nowhere. All but the typed lines
    are usually small, and as written tables known to be so, so that most lines get their outcome where they are.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    def settle(table: str) -> tuple[DataFrame, DataFrame]:
        typed = written(_typed_lines(lines, widths, table), f"{table}/typed")
        valid, stored = typed.where(VALID), store.table(table)
        doubtful = written(_doubtful_keys(valid, stored, PRIMARY_KEYS[table]), f"{table}/doubtful")
        return typed, written(_settled_keys(valid, stored, doubtful, table), f"{table}/settled")

    widths = written(header_widths(lines_of(lines)), "widths")
    settled_tables = dict(zip(STORE_TABLES, publish.side_by_side(settle, STORE_TABLES)))
    added, outcomes = {}, []
    for table in STORE_TABLES:  # parents come first
        key, (typed, settled) = PRIMARY_KEYS[table], settled_tables[table]
        rows = (typed.where(VALID).join(settled, key, "left_anti").select(*columns(table))
                .unionByName(settled.where("not clashes and not is_stored").select("row.*")))

        def lost(reference: tuple[str, str]) -> DataFrame:
            column, parent = reference
            known = store.table(parent).select(PRIMARY_KEYS[parent]).union(added[parent].select(PRIMARY_KEYS[parent]))
            return written(rows.select(column).distinct().join(known.toDF(column), column, "left_anti"),
                           f"{table}/lost_{column}")

        references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]
        is_orphan, lines_of_table = F.lit(False), typed.join(settled.drop("row"), key, "left")
        for (column, _), values in zip(references, publish.side_by_side(lost, references)):
            rows = rows.join(values, column, "left_anti")
            lines_of_table = lines_of_table.join(values.withColumn(f"_{column}", F.lit(True)), column, "left")
            is_orphan |= F.col(f"_{column}").isNotNull()
        added[table] = rows.select(*columns(table))
        outcome = (F.when(F.col("is_unreadable"), "unreadable").when(F.col("is_invalid"), "invalid")
                   .when(F.col("clashes"), "conflict")
                   .when(F.col("is_stored") | (F.col("line_id") > F.col("first_line")), "repeated")
                   .when(is_orphan, "orphan").otherwise("added"))
        outcomes.append(lines_of_table.select(*LINE, F.lit(DELIVERED[table]).alias("table_name"), outcome.alias("outcome")))
    return added, reduce(DataFrame.unionByName, outcomes)


def append_delivery(spark: SparkSession, lines: DataFrame, store: Store, target: str) -> DataFrame:
    """Publish ``store`` with the good rows of a delivery added, and say what became of each line.

    ``sorted_lines`` tells the outcomes. The six tables and the outcomes (``delivery_lines``) are published
    together below ``target``. They are made from ``store`` anew each time, so a rerun adds nothing twice;
    ``store`` itself stays as it is.
    """
    store = store.replace(sessions=normalize_missing(store.sessions))
    scratch, version = f"{target}/work", publish.new_version()
    try:
        added, outcomes = sorted_lines(lines, store, publish.version_dir(scratch, version))
        tables = {t: store.table(t).unionByName(added[t]) for t in STORE_TABLES}
        publish.publish(spark, tables | {"delivery_lines": outcomes}, target)
    finally:
        publish.discard_version(spark, scratch, version)
    return publish.read_published(spark, target)["delivery_lines"].select(*OUTCOME)
