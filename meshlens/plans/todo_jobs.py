"""The keyed to-do table: applying change requests and fetching by key."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.session import table_path
from meshlens.sources.tables import once, read_table


def stable_uuid(seed) -> F.Column:
    """A UUID-formatted id derived from ``seed`` (stable across reruns)."""
    h = F.md5(F.concat(F.lit("todo-insert-"), seed.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def insert_items(items: DataFrame, new: DataFrame, request_id: str = "request_id") -> DataFrame:
    """Add one item per row of ``new`` (its ``name``), with an id derived
    from the request id (stable across reruns) and ``completed = false``."""
    added = new.select(stable_uuid(F.col(request_id)).alias("id"), "name", F.lit(False).alias("completed"))
    return items.select("id", "name", "completed").unionByName(added)


def update_items(items: DataFrame, changes: DataFrame, seq: str = "change_id") -> DataFrame:
    """Replace ``name`` and ``completed`` by id; of several changes to one
    item the last by ``seq`` wins, and changes naming no item are ignored.
    The changes are reduced per id (combined map-side) before one join."""
    last = changes.groupBy(F.col("item_id").alias("id")).agg(
        F.max_by(F.struct("name", "completed"), F.col(seq)).alias("_u"))
    j = items.join(last, "id", "left")
    return j.select("id", F.when(F.col("_u").isNotNull(), F.col("_u.name")).otherwise(F.col("name")).alias("name"),
                    F.when(F.col("_u").isNotNull(), F.col("_u.completed")).otherwise(F.col("completed"))
                    .alias("completed"))


def delete_items(items: DataFrame, ids: DataFrame, key: str = "item_id") -> DataFrame:
    """Remove the items whose id is in ``ids`` (an anti join)."""
    return items.join(ids.select(F.col(key).alias("id")), "id", "left_anti")


def apply_changes(items: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply insert, update and delete requests in ``change_id`` order.

    For an existing item, everything after its first delete is ignored; with
    no delete, its last update wins.  Inserts add items with a stable id
    derived from the change and ``completed = false``.  Updates and deletes
    naming no existing item are ignored.  Returns ``(snapshot, ignored)``;
    ``ignored`` lists each ignored change with its reason.  Names are kept
    byte for byte.  One aggregation per item id and one join: no ordered
    replay is needed."""
    ch = once(changes, ["change_id"])
    keyed = ch.filter(F.col("op").isin("update", "delete") & F.col("item_id").isNotNull())
    first_delete = F.min(F.when(F.col("op") == "delete", F.col("change_id")))
    per_item = keyed.groupBy(F.col("item_id").alias("id")).agg(
        first_delete.alias("deleted_at"),
        F.max_by(F.struct("name", "completed"), F.when(F.col("op") == "update", F.col("change_id")))
        .alias("last_update"))
    survivors = (items.join(per_item, "id", "left").filter(F.col("deleted_at").isNull())
                 .select("id",
                         F.when(F.col("last_update").isNotNull(), F.col("last_update.name"))
                         .otherwise(F.col("name")).alias("name"),
                         F.when(F.col("last_update").isNotNull(), F.col("last_update.completed"))
                         .otherwise(F.col("completed")).alias("completed"),
                         F.lit(None).cast("long").alias("origin_change_id")))
    inserted = ch.filter(F.col("op") == "insert").select(
        stable_uuid(F.col("change_id")).alias("id"), "name", F.lit(False).alias("completed"),
        F.col("change_id").alias("origin_change_id"))
    snapshot = survivors.unionByName(inserted)
    known = items.select("id", F.lit(True).alias("_known"))
    marks = keyed.join(known, keyed["item_id"] == known["id"], "left").join(
        per_item.select(F.col("id").alias("_iid"), "deleted_at"), F.col("item_id") == F.col("_iid"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown item"))
              .when(F.col("change_id") > F.col("deleted_at"), F.lit("item already deleted")))
    ignored = marks.select("change_id", "op", "item_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return snapshot, ignored


def apply_todo_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change requests and write the new snapshot as a new table
    version (``version=<epoch ms>``), with the ignored changes beside it;
    returns the snapshot as written."""
    items = read_table(spark, root, "todo_items", ["id", "name", "completed"])
    changes = read_table(spark, root, "todo_changes")
    snapshot, ignored = apply_changes(items, changes)
    version = str(int(time.time() * 1000))
    path = table_path(spark, "todo_items", root, f"version={version}")
    snapshot.write.mode("errorifexists").parquet(path + "/snapshot")
    ignored.write.mode("errorifexists").parquet(path + "/ignored")
    return spark.read.parquet(path + "/snapshot")


def fetch_by_keys(df: DataFrame, keys: DataFrame, key: str = "id", unique: bool = False) -> DataFrame:
    """Rows whose ``key`` is in ``keys``, once each (a semi join).  In unique
    mode a key matching several rows raises an error when the result is
    computed."""
    out = df.join(keys.select(key).distinct(), key, "left_semi")
    if unique:
        # Counted with a grouped aggregate (combined map-side), so a key with
        # very many rows is never gathered into one task.
        counts = out.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        message = F.concat(F.lit("key matches several rows: "), F.col(key).cast("string"))
        checked = counts.select(key, F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.lit(True))
                                .alias("_unique"))
        out = out.join(checked.filter("_unique").select(key), key, "left_semi")
    return out


def items_named_by_updates(spark: SparkSession, root: str, unique: bool = True) -> DataFrame:
    """Current items named by update requests."""
    items = read_table(spark, root, "todo_items", ["id", "name", "completed"])
    ch = read_table(spark, root, "todo_changes")
    keys = ch.filter((F.col("op") == "update") & F.col("item_id").isNotNull()).select(F.col("item_id").alias("id"))
    return fetch_by_keys(items, keys, "id", unique=unique)


# Reference SQL (DuckDB over the raw tables) for the keyed fetch.
FETCH_BY_KEYS_SQL = """
SELECT id, name, completed FROM todo_items
WHERE id IN (SELECT item_id FROM todo_changes WHERE op = 'update' AND item_id IS NOT NULL)
"""
