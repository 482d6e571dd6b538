"""Incremental rollups with Structured Streaming.

All rollups run without a watermark: a row that arrives late, in any order
or batch split, is still counted, because the per-key state is never
expired. Progress and state live in a checkpoint folder, and every
micro-batch writes its updated rows into a folder named after its batch id,
replacing any earlier attempt of that batch. A restart therefore resumes
from the last committed batch and neither loses nor double-counts rows.

The result of a rollup is the newest update of each key across batches.

State size: the session rollup keeps every pageview id it has seen (that is
what makes a late copy recognisable) plus one row per session; the daily
rollup keeps one row per day. For state beyond executor memory, run the
queries with Spark's RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import count_true, money_sum, nullify_marker, pct
from shoplens.operators.measures import traffic_source
from shoplens.schemas import MONEY_SUM


def session_rollup(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct pageviews, landing page and last activity, kept current.

    Copies of a pageview (same id) are dropped by a streaming de-duplication
    on the id; the landing page is the URL of the lowest pageview id seen so
    far, so a late-arriving lower id replaces it.
    """
    return (pageviews.dropDuplicates(["website_pageview_id"])
            .groupBy("website_session_id")
            .agg(F.count(F.lit(1)).alias("pageview_count"),
                 F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
                 F.max("created_at").alias("last_pageview_at")))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order date: orders and gross revenue, every order counted."""
    return (orders.groupBy(F.to_date("created_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("price_usd").alias("gross_revenue_usd")))


def visit_rollup(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session: what it was, whether it saw one page or more, its orders and revenue.

    The three streams meet in one aggregation by session, so they may arrive in any order and any
    time apart. The lowest and highest pageview id tell a bounce from a longer visit: they are the
    same if there was a single pageview, however often it is repeated.
    """
    session = F.struct("created_at", nullify_marker("utm_source").alias("utm_source"), "device_type")
    rows = (sessions.select("website_session_id", session.alias("session"))
            .unionByName(pageviews.select("website_session_id", "website_pageview_id"), allowMissingColumns=True)
            .unionByName(orders.select("website_session_id", "order_id", "price_usd"), allowMissingColumns=True))
    return rows.groupBy("website_session_id").agg(
        F.max("session").alias("session"),
        F.min("website_pageview_id").alias("first_pageview"), F.max("website_pageview_id").alias("last_pageview"),
        F.count("order_id").alias("orders"), money_sum("price_usd").alias("gross_revenue_usd"))


def conversion_by_day(visits: DataFrame) -> DataFrame:
    """Conversion, bounces and revenue per session date, source and device, from a visit rollup.

    Pageviews and orders whose session hasn't arrived are left out until it does.
    """
    has_page = F.col("first_pageview").isNotNull()
    return (visits.where("session is not null")
            .select("*", "session.*").groupBy(F.to_date("created_at").alias("session_date"),
                                              traffic_source().alias("traffic_source"), "device_type")
            .agg(F.count("*").alias("sessions"), count_true(F.col("orders") > 0).alias("converted_sessions"),
                 count_true(has_page).alias("seen"),
                 count_true(F.col("first_pageview") == F.col("last_pageview")).alias("bounces"),
                 F.coalesce(F.sum("gross_revenue_usd"), F.lit(0)).cast(MONEY_SUM).alias("gross_revenue_usd"))
            .select("session_date", "traffic_source", "device_type", "sessions", "converted_sessions",
                    pct("converted_sessions", "sessions").alias("conversion_pct"),
                    pct("bounces", "seen").alias("bounce_pct"), "gross_revenue_usd"))


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder of files, a glob, or a single file.

    New files appearing in the folder later are picked up by the next run.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(c in path for c in "*?[{") or fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def run_rollup(rollup: DataFrame, output: str, checkpoint: str) -> None:
    """Process everything available, writing each batch's updated keys to ``output``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    query = (rollup.writeStream.outputMode("update")
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_rollup(spark: SparkSession, output: str, keys: list[str],
                   schema: T.StructType) -> DataFrame:
    """The newest update of each key written by ``run_rollup``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(output)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id").cast("long")).alias("v")
    return (spark.read.parquet(output).groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


SESSION_ROLLUP_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("pageview_count", T.LongType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("last_pageview_at", T.TimestampNTZType()),
])

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("gross_revenue_usd", T.DecimalType(22, 2)),
])

VISIT_ROLLUP_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("session", T.StructType([
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("device_type", T.StringType())])),
    T.StructField("first_pageview", T.LongType()),
    T.StructField("last_pageview", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("gross_revenue_usd", T.DecimalType(22, 2)),
])
