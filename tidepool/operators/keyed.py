"""Keyed-table maintenance as set operations.

A keyed table is a DataFrame with unique key columns. Changes arrive as rows
with an ordering column (``op_seq``); replayed changes (same ``op_seq``) are
applied once. Every operation returns the *new version* of the table —
callers write it to a new location and switch readers over, never rewriting
a path that is being read — plus a report of changes that did not apply.

All operations are joins and per-key aggregations; Spark's adaptive planner
turns a join into a broadcast only when the runtime size of one side is under
its threshold, and splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import floor_div
from tidepool.operators.sequences import block_running_max

INSERT, UPSERT, UPDATE, DELETE = "INSERT", "UPSERT", "UPDATE", "DELETE"
_KIND_CODE = {INSERT: 1, UPSERT: 2, DELETE: 3}


def dedupe_changes(changes: DataFrame, order: str = "op_seq") -> DataFrame:
    """Apply replays once: one row per ``order`` value."""
    return changes.dropDuplicates([order])


def insert_rows(base: DataFrame, inserts: DataFrame, keys: Sequence[str], order: str = "op_seq",
                value_cols: Sequence[str] = ("value",)) -> tuple[DataFrame, DataFrame]:
    """Add keys that are absent; an insert of a present key (in the base or
    from an earlier insert) is refused and the present row kept.
    Returns ``(table, refused inserts)``."""
    keys = list(keys)
    ins = dedupe_changes(inserts, order)
    first = ins.groupBy(*keys).agg(F.min_by(F.struct(order, *value_cols), F.col(order)).alias("_f"))
    first = first.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in (order, *value_cols)])
    added = first.join(base.select(*keys), keys, "left_anti")
    table = base.unionByName(added.select(*keys, *value_cols))
    refused = ins.join(added.select(*keys, order), [*keys, order], "left_anti")
    return table, refused


def upsert_rows(base: DataFrame, upserts: DataFrame, keys: Sequence[str], order: str = "op_seq",
                value_cols: Sequence[str] = ("value",)) -> DataFrame:
    """Insert or overwrite by key; the change with the greatest ``order``
    wins, a null value included. Idempotent."""
    keys = list(keys)
    ups = dedupe_changes(upserts, order)
    latest = ups.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_l"))
    latest = latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols])
    kept = base.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


def update_rows(base: DataFrame, updates: DataFrame, keys: Sequence[str], order: str | None = "op_seq",
                value_cols: Sequence[str] | None = None) -> DataFrame:
    """Set the supplied columns of existing keys (to null as well); updates
    of unknown keys change nothing. The key set is the base's."""
    keys = list(keys)
    value_cols = list(value_cols or [c for c in updates.columns if c not in keys and c != order])
    if order is not None and order in updates.columns:
        ups = dedupe_changes(updates, order)
        latest = ups.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_l"))
        latest = latest.select(*keys, *[F.col(f"_l.{c}").alias(f"_new_{c}") for c in value_cols])
    else:
        latest = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in value_cols])
    marked = latest.withColumn("_hit", F.lit(True))
    joined = base.join(marked, keys, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in value_cols else F.col(c)
        for c in base.columns])


def unknown_updates(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return updates.join(base.select(*keys), list(keys), "left_anti")


def delete_rows(base: DataFrame, deletes: DataFrame, keys: Sequence[str],
                order: str = "op_seq") -> tuple[DataFrame, DataFrame]:
    """Remove every base key named by a delete; deletes of absent keys fail.
    Returns ``(table, failed deletes)``."""
    keys = list(keys)
    dels = dedupe_changes(deletes, order)
    table = base.join(dels.select(*keys), keys, "left_anti")
    failed = dels.join(base.select(*keys), keys, "left_anti")
    return table, failed


def apply_change_log(base: DataFrame, changes: DataFrame, key: str = "key", order: str = "op_seq",
                     op: str = "op", value: str = "value", block_size: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Apply a mixed change log in ``order``, each operation seeing all
    earlier ones: INSERT adds an absent key (else refused), UPSERT sets and
    adds, UPDATE sets a present key (else unknown), DELETE removes a present
    key (else failed). Returns ``(table, report)``; the report lists every
    change that did not apply with its outcome.

    Whether a key is present before a change depends only on the latest
    earlier INSERT, UPSERT or DELETE (UPDATE never changes presence), found
    by a per-key running maximum split into ``order`` blocks. A change then
    *sets* the value when it is an UPSERT, an INSERT on an absent key or an
    UPDATE on a present key; the final value is the last setter's, and the
    final presence follows the last presence-changing change.
    """
    ch = dedupe_changes(changes, order).select(key, order, op, value)
    code = F.create_map(*[x for k, v in _KIND_CODE.items() for x in (F.lit(k), F.lit(v))])[F.col(op)]
    marker = F.when(code.isNotNull(), F.col(order) * F.lit(4) + code)
    ch = ch.withColumn("_mark", marker).withColumn("_blk", floor_div(F.col(order), block_size))
    scanned = block_running_max(ch, "_blk", [order], "_mark", "_prev_mark", groups=[key])
    base_keys = base.select(key).withColumn("_in_base", F.lit(True))
    s = scanned.join(base_keys, key, "left")
    prev_kind = F.pmod(F.col("_prev_mark"), F.lit(4))
    present_before = F.when(F.col("_prev_mark").isNull(), F.coalesce(F.col("_in_base"), F.lit(False))) \
        .otherwise(prev_kind != _KIND_CODE[DELETE])
    s = s.withColumn("_present", present_before)
    sets = ((F.col(op) == UPSERT) | ((F.col(op) == INSERT) & ~F.col("_present"))
            | ((F.col(op) == UPDATE) & F.col("_present")))
    outcome = (F.when((F.col(op) == INSERT) & F.col("_present"), F.lit("refused insert"))
               .when((F.col(op) == UPDATE) & ~F.col("_present"), F.lit("unknown update"))
               .when((F.col(op) == DELETE) & ~F.col("_present"), F.lit("failed delete"))
               .when(~F.col(op).isin(INSERT, UPSERT, UPDATE, DELETE), F.lit("unknown operation")))
    s = s.withColumn("_sets", sets).withColumn("_outcome", outcome)
    per_key = s.groupBy(key).agg(
        F.max("_mark").alias("_last_mark"),
        F.max_by(F.struct(F.col(value).alias("v")), F.when(F.col("_sets"), F.col(order))).alias("_setter"),
        F.max(F.col("_sets").cast("int")).alias("_any_set"))
    final_present = F.when(F.col("_last_mark").isNull(), F.col("_in_base").isNotNull()) \
        .otherwise(F.pmod(F.col("_last_mark"), F.lit(4)) != _KIND_CODE[DELETE])
    merged = base.select(key, F.col(value).alias("_base_value"), F.lit(True).alias("_in_base")) \
        .join(per_key, key, "full_outer")
    final_value = F.when(F.col("_any_set") == 1, F.col("_setter.v")).otherwise(F.col("_base_value"))
    table = merged.filter(final_present).select(key, final_value.alias(value))
    report = s.filter(F.col("_outcome").isNotNull()).select(key, order, op, F.col("_outcome").alias("outcome"))
    return table, report


def retain_versions(changes: DataFrame, keys: Sequence[str], order: str = "op_seq", n: int = 3,
                    op: str = "op", value_cols: Sequence[str] = ("value",)) -> DataFrame:
    """The ``n`` newest versions of each key (non-DELETE changes, replays
    once), numbered from 1 for the newest. ``row_number <= n`` is planned as
    a group limit, so each task ships at most ``n`` rows per key."""
    from tidepool.operators.ranking import top_n

    versions = dedupe_changes(changes, order).filter(F.col(op) != DELETE)
    ranked = top_n(versions, list(keys), [F.col(order).desc()], n, "version")
    return ranked.select(*keys, F.col("version").cast("int").alias("version"), order, *value_cols)


def materialize_table(spark: SparkSession, rows: DataFrame, namespace: str, table: str, key: str,
                      buckets: int = 4, replace: bool = False, location: str | None = None) -> DataFrame:
    """Create the namespace and a table bucketed and sorted by ``key`` from
    ``rows`` when absent; leave an existing table alone unless ``replace``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")
    name = f"`{namespace}`.`{table}`"
    exists = spark.catalog.tableExists(f"{namespace}.{table}")
    if exists and replace:
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if not exists:
        rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(f"{namespace}.{table}")
    return spark.table(f"{namespace}.{table}")
