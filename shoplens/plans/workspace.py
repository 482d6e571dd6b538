"""Locations on the cluster's shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Published tables, streaming progress and lineage cuts live below it, so
    any executor can reach them and they outlive a lost executor. The base
    setting is used rather than the per-application folder Spark derives from
    it, so a restarted application finds its earlier work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "shoplens", *parts])


def source_key(path: str) -> str:
    """A short stable name for a source location, to keep outputs of sources apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
