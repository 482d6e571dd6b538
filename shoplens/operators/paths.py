"""What follows what: pages within a session, traffic sources over a user's visits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import pct
from shoplens.operators.measures import with_session_labels

# A key's rows are ordered part by part, so one that holds a large share of them fills no single task.
PARTS = 1024


def successions(rows: DataFrame, key: str, order: list[str], position: Column, value: Column) -> DataFrame:
    """How often a ``value`` is followed by ``next``, null after the last, within ``key`` by ``order``.

    ``position`` is a whole number that never falls along ``order``. The range of positions is
    cut into ``PARTS``; rows follow each other inside a part, and then the parts of a key, by
    their first and last values. Returns ``value``, ``next`` and ``times``.
    """
    rows = rows.select(F.col(key).alias("key"), F.struct(*order).alias("order"),
                       position.cast("long").alias("position"), F.struct(value.alias("value")).alias("at"))
    low, high = (rows.agg(f("position")).scalar() for f in (F.min, F.max))
    placed = rows.withColumn("part", F.floor((F.col("position") - low) * PARTS / (high - low + 1)))
    inside = (placed.withColumn("next", F.lead("at").over(Window.partitionBy("key", "part").orderBy("order")))
              .where("next is not null").select("at", "next"))
    ends = placed.groupBy("key", "part").agg(F.min_by("at", "order").alias("first"), F.max_by("at", "order").alias("at"))
    between = ends.select("at", F.lead("first").over(Window.partitionBy("key").orderBy("part")).alias("next"))
    return (inside.unionByName(between).groupBy("at", "next").agg(F.count("*").alias("times"))
            .select("at.value", F.col("next.value").alias("next"), F.col("next").isNull().alias("is_last"), "times"))


def page_flow(pageviews: DataFrame) -> DataFrame:
    """For each page and the page viewed next, null at the end of a session: views, and their share of the page's.

    A page is a URL without its query. Pageviews of a session follow each other by id; exact copies count once.
    """
    page = F.substring_index("pageview_url", "?", 1)
    flow = successions(pageviews.dropDuplicates(), "website_session_id", ["website_pageview_id"],
                       F.col("website_pageview_id"), page)
    return flow.select(
        F.col("value").alias("page"), F.col("next").alias("next_page"), F.col("times").alias("views"),
        pct("times", F.sum("times").over(Window.partitionBy("value"))).alias("view_pct"))


def removal_effects(steps: dict[tuple[str | None, str | bool | None], int], sources: list[str]) -> dict[str, float] | None:
    """For each source, the share of orders that would be lost without it; None if nobody orders.

    ``steps`` counts moves from one state to another. None stands for the start and for an order, False for
    the end without one.
    A chain reaches an order through ``s`` with the chance to come to ``s`` at all times the chance to order from there.
    """
    place = {source: k + 1 for k, source in enumerate(sources)}
    moves, orders = np.zeros((len(sources) + 1,) * 2), np.zeros(len(sources) + 1)
    leaving = np.zeros(len(sources) + 1)
    for (a, b), n in steps.items():
        leaving[place.get(a, 0)] += n
        if b in place:
            moves[place.get(a, 0), place[b]] += n
        elif b is None:
            orders[place[a]] += n
    each = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(moves)) - moves / each[:, None])  # mean visits to each state from each
    ordering = visits @ (orders / each)
    if not ordering[0]:
        return None
    return {s: float(visits[0, k] / visits[k, k] * ordering[k] / ordering[0]) for s, k in place.items()}


def channel_dependence(sessions: DataFrame) -> DataFrame:
    """Per traffic source: sessions, the share of orders lost without it, and its share of all such losses.

    ``sessions`` is the session fact. A user's visits form paths that end with an ordering visit or with the last
    one. Spark counts the steps between sources; their small table, a row per pair of sources, is solved as a
    Markov chain on the driver.
    """
    spark = sessions.sparkSession
    visits = with_session_labels(sessions).select(
        "user_id", "created_at", "website_session_id", "traffic_source", (F.col("is_converted") == 1).alias("ordered"))
    flow = successions(visits, "user_id", ["created_at", "website_session_id"],
                       F.unix_micros(F.col("created_at").cast("timestamp")), F.struct("traffic_source", "ordered"))
    counts, steps, arrived = {}, {}, {}

    def add(table: dict, key, n: int) -> None:
        table[key] = table.get(key, 0) + n

    for row in flow.collect():
        source, ordered, n = row.value.traffic_source, row.value.ordered, row.times
        add(counts, source, n)
        if ordered:
            add(steps, (source, None), n)
        elif row.is_last:
            add(steps, (source, False), n)
        if not row.is_last:
            add(arrived, row.next.traffic_source, n)
            add(steps, (None if ordered else source, row.next.traffic_source), n)
    for source, n in counts.items():  # visits that follow no other are a user's first
        add(steps, (None, source), n - arrived.get(source, 0))
    effects = removal_effects(steps, list(counts)) if counts else None
    total = sum(effects.values()) if effects else 0
    return spark.createDataFrame(
        [(s, n, effects and effects[s], 100 * effects[s] / total if total else None) for s, n in counts.items()],
        "traffic_source string, sessions bigint, removal_effect double, credit_pct double")
