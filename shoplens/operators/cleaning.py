"""Cleaning steps applied between the raw export and the typed store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import nullify_marker
from shoplens.schemas import MARKETING_COLUMNS


def normalize_missing(sessions: DataFrame, cols: tuple[str, ...] = MARKETING_COLUMNS) -> DataFrame:
    """Turn missing-value markers into nulls in the marketing columns only.

    An export writes a missing UTM value or referer as ``NULL``, ``\\N`` or an
    empty string. Only those exact texts become null, and only in ``cols``;
    every other column, device_type included, passes through untouched.
    Applying it twice gives the same result as once.
    """
    return sessions.select([
        nullify_marker(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in sessions.columns
    ])
