"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one in so many child rows, so there are never more hot keys.
HOT_SHARE = 1000
# Parts that a hot key's rows are dealt to.
SALTS = 64


def join_spread(child: DataFrame, parent: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``child`` to a ``parent`` with at most one row per ``key``, hot keys spread out.

    All rows of a key meet in one task of a shuffle join. Keys that hold more than
    1/HOT_SHARE of the child rows are found from the key column alone and get SALTS parts,
    with their parent row in each; all other keys have one. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    per_key = (child.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("_rows")))
    total = per_key.agg(F.sum("_rows")).scalar()
    hot = F.broadcast(per_key.where(F.col("_rows") * HOT_SHARE > total)  # at most HOT_SHARE rows
                      .select(key, F.lit(True).alias("_hot")))
    part = F.pmod(F.xxhash64(*child.columns), F.lit(SALTS)).cast("int")
    child = child.join(hot, key, "left").withColumn(
        "_part", F.when(F.col("_hot"), part).otherwise(0)).drop("_hot")
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    parent = parent.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return child.join(parent, [key, "_part"], how).drop("_part")
