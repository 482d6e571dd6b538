"""Taking in a series of deliveries: store and star grow by what each one adds or changes.

A version is a list of folders, so versions share all that is equal between them. A
delivery writes

* one folder per store table, with its added rows alone;
* one folder per month of a star table in which a row is new or has changed. It replaces the month's
  earlier folder, except in tables whose rows never change: there it holds the new rows alone.

Changes are followed by their keys. A late refund changes its order and its item, a late order or
pageview its session, a late session its user. Rows of the store refer only to rows that came
with them or before, so what a new row needs from older deliveries is found by these few keys.

Store, star and the outcome of the delivered lines become visible together, by one pointer file that
also names the deliveries taken in. So a series that was stopped goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import star
from shoplens.plans import publish
from shoplens.plans.refresh import SLICE_DATES
from shoplens.schemas import SCHEMAS, STORE_TABLES
from shoplens.sources.append import sorted_lines
from shoplens.sources.store import Store, store_of

# The key of each star table, and the date by whose month it is stored.
STAR_KEYS = {"dim_date": "calendar_date", "dim_product": "product_id", "dim_user": "user_id",
             "fact_orders": "order_id", "fact_order_items": "order_item_id",
             "fact_refunds": "order_item_refund_id", "fact_sessions": "website_session_id",
             "fact_pageviews": "website_pageview_id"}
STAR_DATES = {"dim_date": "calendar_date", "dim_product": "product_created_at",
              "dim_user": "first_observed_session_at", **SLICE_DATES}
# Rows of these tables hang only on store rows that came with them or before, so they never change.
UNCHANGING = ("dim_product", "fact_refunds", "fact_pageviews")
REFRESHED = "delivery_no int, view_name string, new_rows bigint, changed_rows bigint, row_count bigint"
NOTHING = {"tables": [], "folders": {}, "deliveries": {}}

# Folders of a table by month, by version for store tables, or by both for unchanging star tables.
Folders = dict[str, dict[str, str]]


def _state(spark: SparkSession, target: str) -> dict:
    found = publish.current_pointer(spark, target)
    return found[1] if found else NOTHING


def read_store_of(spark: SparkSession, folders: Folders) -> Store:
    return store_of({t: spark.read.schema(SCHEMAS[t]).parquet(*folders[t].values()) if folders.get(t)
                     else spark.createDataFrame([], SCHEMAS[t]) for t in STORE_TABLES})


def read_current(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Store tables, star tables and ``delivery_lines`` as of the last delivery taken in."""
    return {name: spark.read.parquet(*parts.values()) for name, parts in _state(spark, target)["folders"].items() if parts}


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _changed_keys(new: Store) -> dict[str, DataFrame]:
    """Keys of older orders, items and sessions that new rows refer to."""
    sessions = new.pageviews.select("website_session_id").union(new.orders.select("website_session_id"))
    return {key: rows.select(key).distinct().join(own.select(key), key, "left_anti")
            for key, rows, own in (("order_id", new.refunds, new.orders), ("order_item_id", new.refunds, new.items),
                                   ("website_session_id", sessions, new.sessions))}


def star_rows_to_refresh(old: Store, new: Store, published: dict[str, DataFrame],
                         late: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's rows for all keys that new rows of the store add or may change, by star table.

    They are built by the star's own operators, from the part of the store that these keys need.
    ``late`` has the keys of ``_changed_keys``. No key comes twice in the store, so pageviews have no copies.
    """
    whole = store_of({t: old.table(t).unionByName(new.table(t)) for t in STORE_TABLES})

    def with_late(name: str, key: str) -> DataFrame:
        return getattr(new, name).unionByName(getattr(old, name).join(late[key], key, "left_semi"))

    by_session = Store(*whole)._replace(**{n: with_late(n, "website_session_id") for n in ("sessions", "pageviews", "orders")})
    users = star.dim_user(new.sessions)
    if "dim_user" in published:
        users = (users.unionByName(published["dim_user"].join(users.select("user_id"), "user_id", "left_semi"))
                 .groupBy("user_id").agg(F.min("first_observed_session_at").alias("first_observed_session_at")))
    active = new
    if "dim_date" in published:  # the calendar so far counts as activity on its first and last day
        days = published["dim_date"].agg(F.array(F.min("calendar_date"), F.max("calendar_date")).alias("days"))
        active = new.replace(sessions=new.sessions.select("created_at").union(
            days.select(F.explode("days").alias("day")).select(F.col("day").cast("timestamp_ntz"))))
    return {
        "dim_date": star.dim_date(active),
        "dim_product": star.dim_product(new.products),
        "dim_user": users,
        "fact_orders": star.fact_orders(whole.replace(
            orders=with_late("orders", "order_id"), refunds=with_late("refunds", "order_id"))),
        "fact_order_items": star.fact_order_items(whole.replace(
            items=with_late("items", "order_item_id"), refunds=with_late("refunds", "order_item_id"))),
        "fact_refunds": star.fact_refunds(whole.replace(refunds=new.refunds)),
        "fact_sessions": star.fact_sessions(by_session, by_session.pageviews),
        "fact_pageviews": star.fact_pageviews(new.pageviews, distinct=True),
    }


def _write_months(rows: DataFrame, name: str, folder: str) -> dict[str, int]:
    """Write rows of a star table below ``folder``, a folder per month; returns the rows of each month."""
    rows = rows.withColumn("month", F.trunc(STAR_DATES[name], "month").cast("string"))
    (rows.hint("rebalance", F.col("month")).sortWithinPartitions("month", STAR_DATES[name])
     .write.partitionBy("month").parquet(f"{folder}/{name}"))
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")
    return {r["month"]: r["count"] for r in written.groupBy("month").count().collect()}


def _refresh_table(spark: SparkSession, name: str, rows: DataFrame, folders: dict[str, str], folder: str,
                   work: str) -> tuple[dict[str, str], int, int]:
    """Write the months of a star table in which ``rows`` are new or differ; returns the table's folders
    by month, and how many rows are new and how many changed."""
    if name in UNCHANGING or not folders:  # all rows are new
        counts = _write_months(rows, name, folder)
        version = f" {folder.rsplit('/', 1)[-1]}" if name in UNCHANGING else ""
        return folders | {f"{m}{version}": f"{folder}/{name}/month={m}" for m in counts}, sum(counts.values()), 0

    key, month = STAR_KEYS[name], F.trunc(STAR_DATES[name], "month").cast("string")
    values = [c for c in rows.columns if c != key]

    def stored(months) -> DataFrame:
        own = [folders[m] for m in months if m in folders]
        return spark.read.schema(rows.schema).parquet(*own) if own else spark.createDataFrame([], rows.schema)

    found = _written(rows.withColumn("month", month), f"{work}/{name}/rows")
    # Only a user's row can move to another month, when an earlier session of theirs arrives late.
    months = folders if name == "dim_user" else [r.month for r in found.select("month").distinct().collect()]
    before = stored(months).select(key, month.alias("old_month"), F.struct(*values).alias("before"))
    changes = _written(found.join(before, key, "left")
                       .where(F.col("before").isNull() | ~F.struct(*values).eqNullSafe(F.col("before")))
                       .drop("before"), f"{work}/{name}/changes")
    counts = changes.groupBy("month", "old_month").count().collect()  # a row per month, two for users
    touched = {m for r in counts for m in (r["month"], r["old_month"]) if m}
    if not touched:
        return folders, 0, 0
    kept = stored(touched).join(changes.select(key), key, "left_anti").select(*rows.columns)
    left = _write_months(kept.unionByName(changes.select(*rows.columns)), name, folder)
    new = sum(r["count"] for r in counts if r["old_month"] is None)
    return ({m: f for m, f in folders.items() if m not in touched}
            | {m: f"{folder}/{name}/month={m}" for m in left}), new, sum(r["count"] for r in counts) - new


def take_in(spark: SparkSession, lines: DataFrame, delivery: int, target: str) -> None:
    """Add a delivery's good rows to the store below ``target`` and bring its star up to date.

    ``lines`` has a ``line_id`` beside the columns of a delivery. Bad lines are set aside with their outcome, as
    ``append.sorted_lines`` tells it. A delivery already taken in changes nothing. One writer is assumed.
    """
    state = _state(spark, target)
    if str(delivery) in state["deliveries"]:
        return
    version = publish.new_version()
    folder, work = publish.version_dir(target, version), publish.version_dir(f"{target}/work", version)
    folders = {name: dict(parts) for name, parts in state["folders"].items()}
    old = read_store_of(spark, folders)
    try:
        added, outcomes = sorted_lines(lines, old, f"{work}/lines")

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.parquet(f"{folder}/{name}")
            folders.setdefault(name, {})[version] = f"{folder}/{name}"

        publish.side_by_side(write, {**added, "delivery_lines": outcomes.withColumn("delivery_no", F.lit(delivery))}.items())
        new = read_store_of(spark, {t: {version: folders[t][version]} for t in STORE_TABLES})
        published = {name: spark.read.parquet(*folders[name].values()) for name in ("dim_date", "dim_user") if folders.get(name)}
        # Written, since their size then tells whether the older store has to be moved to meet them.
        late = _changed_keys(new)
        late = dict(zip(late, publish.side_by_side(lambda key: _written(late[key], f"{work}/late/{key}"), list(late))))
        rows = star_rows_to_refresh(old, new, published, late)
        done = dict(zip(STAR_KEYS, publish.side_by_side(
            lambda name: _refresh_table(spark, name, rows[name], folders.get(name, {}), folder, work), STAR_KEYS)))
        last = {name: count for *_, name, _, _, count in sorted(sum(state["deliveries"].values(), []))}
        totals = [[len(state["deliveries"]), name, n, changed, last.get(name, 0) + n] for name, (_, n, changed) in done.items()]
        publish.commit_version(
            spark, target, version, [*folders, *STAR_KEYS], folders=folders | {name: parts for name, (parts, _, _) in done.items()},
            deliveries=state["deliveries"] | {str(delivery): totals})
    except Exception:
        publish.discard_version(spark, target, version)
        raise
    finally:
        publish.discard_version(spark, f"{target}/work", version)


def refresh_by_delivery(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Take in all deliveries of ``lines``, by ascending ``delivery_no``, and tell what each changed.

    Returns ``delivery_no``, ``view_name``, ``new_rows``, ``changed_rows`` and ``row_count`` for each star table.
    """
    for row in lines.select("delivery_no").distinct().orderBy("delivery_no").collect():
        take_in(spark, lines.where(F.col("delivery_no") == row.delivery_no).drop("delivery_no"), row.delivery_no, target)
    state = _state(spark, target)
    return spark.createDataFrame([(int(d), *counts) for d, rows in state["deliveries"].items() for _, *counts in rows], REFRESHED)
