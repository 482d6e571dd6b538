"""The delivered export: text lines of CSV files, split, validated and cast.

A delivery arrives as one row per text line (``file_name, line_no, line``).
Files are ``products.csv`` and chunks such as ``orders/orders-00001.csv``; the
first path part names the source table. Line 1 of each file is its header.
Splitting, validation and casting are Spark expressions over each line, so a
delivery of any size is processed in parallel, one split per task, with no
Python per row.

Cast rules, per column kind:

* ids: optional minus and digits, within 64 bits; ``items_purchased`` within 32 bits;
* ``created_at``: a real date-time written ``yyyy-MM-dd HH:mm:ss``;
* flags: exactly ``0``, ``1``, ``true`` or ``false``;
* money: digits with an optional point, at most two decimals and ten digits before the point;
* text never fails.

An empty field fails in every column except the UTM columns and the referer,
where an empty field or a missing marker (``NULL``, ``\\N``) becomes null.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import nullify_marker
from shoplens.schemas import (
    DELIVERY_TABLES, DELIVERY_TO_STORE, MARKETING_COLUMNS, SCHEMAS,
)

# One CSV field preceded by its comma: a quoted field (quotes doubled inside)
# that ends at a comma or the line end, or any run of non-commas. Possessive
# quantifiers keep the matcher from recursing once per character. Each line
# is matched with a comma put in front, so every field, empty or not,
# consumes at least that comma.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

# \z and not $, which also matches before a line break that ends the value.
ID_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONEY_PATTERN = r"^-?([0-9]{1,10}(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
FLAG_VALUES = ("0", "1", "true", "false")


def table_of(file_name: Column) -> Column:
    """Source table of a delivered file: its first path part without ``.csv``."""
    return F.regexp_replace(F.split(file_name, "/", 2)[0], r"\.csv$", "")


def split_fields(line: Column) -> Column:
    """The comma-separated values of a line as text, in order.

    A trailing carriage return is dropped. A field wrapped in double quotes
    loses the wrapping quotes, keeps its commas and has each doubled quote
    turned into one. Empty fields stay empty strings; nothing is trimmed.
    """
    text = F.regexp_replace(line, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))


def read_raw_csv(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of a delivery split into text fields, one row per line after each header.

    Returns ``file_name, line_no, table_name, fields``. Repeated lines stay
    repeated; a ragged line simply has fewer or more fields. ``keep`` names further
    columns of ``lines`` to carry along.
    """
    return (lines.where(F.col("line_no") > 1)
            .select(*keep, "file_name", "line_no",
                    table_of(F.col("file_name")).alias("table_name"),
                    split_fields(F.col("line")).alias("fields")))


def header_widths(lines: DataFrame) -> DataFrame:
    """Number of fields in each file's header line."""
    return (lines.where(F.col("line_no") == 1)
            .groupBy("file_name")
            .agg(F.max(F.size(split_fields(F.col("line")))).alias("header_width")))


def _cast_rule(field: T.StructField, text: Column) -> tuple[Column, Column]:
    """(is valid, typed value) for the text of one delivered field."""
    dtype = field.dataType
    if field.name in MARKETING_COLUMNS:
        return F.lit(True), nullify_marker(text)
    if isinstance(dtype, T.StringType):
        return text != "", text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        typed = text.try_cast(dtype)
        return F.regexp_like(text, F.lit(ID_PATTERN)) & typed.isNotNull(), typed
    if isinstance(dtype, T.TimestampNTZType):
        typed = text.try_cast(dtype)
        return F.regexp_like(text, F.lit(TIMESTAMP_PATTERN)) & typed.isNotNull(), typed
    if isinstance(dtype, T.BooleanType):
        return text.isin(*FLAG_VALUES), text.isin("1", "true")
    if isinstance(dtype, T.DecimalType):
        typed = text.try_cast(dtype)
        return F.regexp_like(text, F.lit(MONEY_PATTERN)) & typed.isNotNull(), typed
    raise TypeError(f"no cast rule for {dtype}")


def _fields_of(table: str) -> list[tuple[T.StructField, Column]]:
    """Each declared column of ``table`` with the text of its field, by position."""
    return [(f, F.get(F.col("fields"), i)) for i, f in enumerate(SCHEMAS[table].fields)]


def _failure_column(table: str) -> Column:
    """Name of the first column of ``table`` whose text does not cast, else null."""
    return F.coalesce(*[F.when(~F.coalesce(_cast_rule(f, text)[0], F.lit(False)), F.lit(f.name))
                        for f, text in _fields_of(table)])


def lines_of(lines: DataFrame, tables=DELIVERY_TABLES) -> DataFrame:
    """Lines of the files of the given delivered tables.

    Written on the raw file name (``<table>.csv`` or ``<table>/...``) so the
    filter reaches the Parquet scan.
    """
    keep = None
    for t in tables:
        cond = (F.col("file_name") == f"{t}.csv") | F.col("file_name").startswith(f"{t}/")
        keep = cond if keep is None else keep | cond
    return lines.where(keep)


def checked_lines(lines: DataFrame, tables=DELIVERY_TABLES, keep: tuple[str, ...] = (),
                  widths: DataFrame | None = None) -> DataFrame:
    """Data lines of the given tables, split, with ``ragged`` and ``failed_column``.

    One pass over the lines checks every table: the rules of a line's table
    are picked by a CASE on its table name. Header widths are one row per file;
    ``widths`` may pass them when they have been written before.
    """
    lines = lines_of(lines, tables)
    raw = (read_raw_csv(lines, keep).where(F.col("table_name").isin(*tables))
           .join(header_widths(lines) if widths is None else widths, "file_name", "left"))
    ragged = F.size("fields") != F.coalesce(F.col("header_width"), F.lit(-1))
    failed = None
    for t in tables:
        branch = _failure_column(DELIVERY_TO_STORE[t])
        failed = (F.when(F.col("table_name") == t, branch) if failed is None
                  else failed.when(F.col("table_name") == t, branch))
    return (raw.withColumn("ragged", ragged)
            .withColumn("failed_column", F.when(~F.col("ragged"), failed)))


def csv_cast_failures(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every data line that cannot become a typed row, with the first failing column.

    ``column_name`` is null when the field count differs from the file's header.
    """
    checked = checked_lines(lines) if checked is None else checked
    return (checked
            .where(F.col("ragged") | F.col("failed_column").isNotNull())
            .select("file_name", "line_no", "table_name",
                    F.col("failed_column").alias("column_name")))


def typed_columns(table: str) -> list[Column]:
    """The declared columns of ``table``, cast from the fields of a line; null where a field does not cast."""
    return [_cast_rule(f, text)[1].cast(f.dataType).alias(f.name) for f, text in _fields_of(table)]


def typed_rows(lines: DataFrame, delivery_table: str, checked: DataFrame | None = None) -> DataFrame:
    """Typed rows of one delivered table; lines that fail to parse or cast are left out.

    Marketing columns of sessions come out with missing markers as null.
    Repeated lines give repeated rows. ``checked`` may pass the output of
    ``checked_lines`` when several tables are cast from one checked delivery.
    """
    table = DELIVERY_TO_STORE[delivery_table]
    checked = checked_lines(lines, (delivery_table,)) if checked is None else checked
    good = checked.where((F.col("table_name") == delivery_table) & ~F.col("ragged")
                         & F.col("failed_column").isNull())
    return good.select(*typed_columns(table))


def csv_products(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "products")


def csv_sessions(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "website_sessions")


def csv_pageviews(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "website_pageviews")


def csv_orders(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "orders")


def csv_order_items(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "order_items")


def csv_refunds(lines: DataFrame) -> DataFrame:
    return typed_rows(lines, "order_item_refunds")



def read_delivery_files(spark, path: str) -> DataFrame:
    """Read a delivery of CSV files under ``path`` as lines ``(file_name, line_no, line)``.

    ``file_name`` is the path below ``path`` (``products.csv``,
    ``orders/orders-0001.csv``); lines keep a trailing carriage return, as
    delivered. Files are split and read in parallel like any text source.
    Line numbers are assigned without bringing a file into one task: each
    block of a file is read by one task in order, so a line's number is the
    number of lines in earlier blocks of its file plus its position in its
    block. Only the per-block counts, one row per block, are combined.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Spark reports file paths URL-encoded; match the encoded form, decode the result.
    marker = fs.makeQualified(root).toUri().getRawPath().rstrip("/") + "/"
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("pos")))
    blocks = (text.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("lines"), F.min("pos").alias("first_pos")))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("lines_before",
                                F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
              .drop("lines"))
    numbered = text.join(blocks, ["file_path", "block_start"])
    start = F.locate(marker, F.col("file_path")) + F.lit(len(marker))
    return numbered.select(
        F.url_decode(F.substr(F.col("file_path"), start)).alias("file_name"),
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).cast("int")
        .alias("line_no"),
        "line")
