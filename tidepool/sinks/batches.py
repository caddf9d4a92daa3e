"""Idempotent micro-batch sinks.

A streaming query's ``foreachBatch`` writes each attempt at a batch to its own
folder ``<root>/batch_id=<n>/attempt=<id>``. A batch replayed after a failure
(its output written, its offsets not yet committed) reads the same input and
computes the same rows, so readers take exactly one committed attempt per
batch: each batch lands exactly once and nothing is ever deleted. Rows carry
*absolute* values (the running total for a key, not an increment), so a
reader takes, per key, the row of the highest batch — an upsert by key
without rewriting earlier files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one attempt at a micro-batch's rows."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/{BATCH}={int(batch_id)}/attempt={uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """One committed attempt folder per batch id (a listing of folder names)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    chosen = {}
    for b in fs.listStatus(path):
        name = b.getPath().getName()
        if not name.startswith(f"{BATCH}="):
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                          if a.getPath().getName().startswith("attempt=")
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            chosen[int(name.split("=", 1)[1])] = attempts[0]
    return chosen


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All stored batches, one attempt each, with their ``batch_id`` (None
    when nothing was written)."""
    chosen = committed_attempts(spark, root)
    if not chosen:
        return None
    return spark.read.parquet(*chosen.values()).withColumn(
        BATCH, F.regexp_extract(F.input_file_name(), f"{BATCH}=([0-9]+)", 1).cast("int"))


def add_to_totals(increments: DataFrame, root: str, batch_id: int, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Store the whole table of running totals as of a batch, and return it.

    It adds the batch's increments to the totals of the batch before, so a batch that runs
    again gives the same totals, and :func:`read_totals` reads one small table.
    """
    spark = increments.sparkSession
    before = read_totals(spark, root, batch_id - 1)
    rows = increments.select(*keys, *measures)
    if before is not None:
        rows = before.select(*rows.columns).unionByName(rows)
    write_batch(rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]), root, batch_id)
    return read_totals(spark, root, batch_id)


def read_totals(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame | None:
    """The totals as of a batch (default: the newest); None before the first."""
    chosen = {b: path for b, path in committed_attempts(spark, root).items() if batch_id is None or b <= batch_id}
    return spark.read.parquet(chosen[max(chosen)]) if chosen else None


def latest_by_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the highest batch: the upserted table."""
    cols = [c for c in batches.columns if c != BATCH and c not in keys]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
