"""Keyed tables kept as committed versions.

A table lives under ``<root>/v=<n>/``. Writing a change set reads the newest
committed version, replaces or adds the changed keys (anti-join plus union —
a set operation, no row-by-row writes) and writes version ``n + 1``; readers
always take the newest version whose write committed (Spark's ``_SUCCESS``
marker). No path is ever rewritten while it may be read, a failed write
leaves the previous version current, and writing the same changes twice
gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sequences import join_on


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to a new folder and read it back, empty tables too."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None for a table never written."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/v={versions[-1]}")


def write_version(spark: SparkSession, table: DataFrame, root: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> str:
    """Write ``table`` whole as the next version; readers switch to it only
    once its write has committed. With ``sort_by`` the rows are range
    partitioned on ``partition_by + sort_by`` (boundaries from a sample) and
    sorted within files, so hot partitions are split over several files."""
    versions = committed_versions(spark, root)
    target = f"{root}/v={(versions[-1] + 1) if versions else 0}"
    if sort_by:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        order = [*partition_by, *sort_by]
        table = table.repartitionByRange(n, *order).sortWithinPartitions(*order)
    writer = table.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def upsert_table(spark: SparkSession, changes: DataFrame, root: str, keys: Sequence[str],
                 order: str | None = None, insert: bool = True, partition_by: Sequence[str] = (),
                 sort_by: Sequence[str] = ()) -> str:
    """Write a new version with ``changes`` applied by key.

    Several changes to one key resolve to the one with the greatest
    ``order`` (or any one when ``order`` is None: callers pass whole rows
    that agree). With ``insert=False`` keys absent from the table are
    ignored (update only). Returns the new version's path.
    """
    keys = list(keys)
    cols = [c for c in changes.columns if c != order]
    if order is not None:
        latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(order))
                                           .alias("_r"))
        rows = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys])
    else:
        rows = changes.select(*cols).dropDuplicates(keys)
    current = read_current(spark, root, rows.schema)
    if current is None:
        merged = rows if insert else rows.limit(0)
    else:
        current = current.select(*rows.columns)
        if not insert:
            rows = join_on(rows, current.select(*keys), keys, "left_semi")
        kept = join_on(current, rows.select(*keys), keys, "left_anti")
        merged = kept.unionByName(rows)
    return write_version(spark, merged, root, partition_by, sort_by)
