"""Results kept on the cluster's shared storage, so that lost executors cost no rerun."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shoplens.plans.workspace import shared_dir


def fresh_folder(df_or_spark, name: str) -> str:
    """A new folder below the shared one, never used before."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return shared_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: it is computed once, and its
    lineage ends there. The folder stays, for the caller's retention rule to remove."""
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
