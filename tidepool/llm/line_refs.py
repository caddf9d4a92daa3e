"""Incremental line deduplication that can be taken back.

The state is an exact table of references, one row for each line key and document that holds
it, and cuckoo filters of the keys, one chain for each shard of the key range. Filters answer
whether a key may have been seen: keys that no filter knows are appended without reading the
table, and only the others are compared with it. A filter deletes a key when the table shows
that no document holds it any more, so removing documents restores the lines of the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import SPACES, free_name
from tidepool.session import work_dir

#: Keys with fewer characters are never removed.
MIN_CHARS = 10
SHARDS = 1024
#: In how many loads a whole table is added.
LOADS = 2
#: Buckets of a new filter, of four fingerprints each.
BUCKETS = 1 << 8

_STRIP = SPACES.decode()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LINE = "key binary, doc_id long, row_key long, at int"
_FILTER = "shard int, filters array<binary>"
_REF = "key binary, doc_id long"


class CuckooFilter:
    """16-bit fingerprints in buckets of four. A key has two buckets, each found from the
    other and the fingerprint, so stored fingerprints can move, and can be deleted."""

    def __init__(self, table: np.ndarray | None = None, buckets: int = BUCKETS):
        self.table = np.zeros((buckets, 4), np.uint16) if table is None else table
        self.mask = len(self.table) - 1

    def _home(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") or 1, int.from_bytes(key[2:8], "little") & self.mask

    def _other(self, mark: int, bucket: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, key: bytes) -> bool:
        mark, bucket = self._home(key)
        return mark in self.table[bucket].tolist() or mark in self.table[self._other(mark, bucket)].tolist()

    def insert(self, key: bytes) -> bool:
        """Whether there was room; if not, the filter is as before."""
        mark, bucket = self._home(key)
        moved = []
        for step in range(200):
            for b in (bucket, self._other(mark, bucket)):
                free = np.flatnonzero(self.table[b] == 0)
                if len(free):
                    self.table[b, free[0]] = mark
                    return True
            bucket = self._other(mark, bucket)
            moved.append((bucket, step % 4, int(self.table[bucket, step % 4])))
            mark, self.table[bucket, step % 4] = moved[-1][2], mark
        for b, slot, old in reversed(moved):
            self.table[b, slot] = old
        return False

    def delete(self, key: bytes) -> bool:
        mark, bucket = self._home(key)
        for b in (bucket, self._other(mark, bucket)):
            found = np.flatnonzero(self.table[b] == mark)
            if len(found):
                self.table[b, found[0]] = 0
                return True
        return False


class FilterChain:
    """Filters that together hold a growing set; each new one is twice the size of the last."""

    def __init__(self, tables: list[bytes]):
        self.filters = [CuckooFilter(np.frombuffer(t, np.uint16).reshape(-1, 4).copy()) for t in tables]

    def __contains__(self, key: bytes) -> bool:
        return any(key in f for f in self.filters)

    def insert(self, key: bytes) -> None:
        if not self.filters or not self.filters[-1].insert(key):
            self.filters.append(CuckooFilter(buckets=2 * len(self.filters[-1].table) if self.filters else BUCKETS))
            self.filters[-1].insert(key)

    def delete(self, key: bytes) -> None:
        any(f.delete(key) for f in self.filters)

    def tables(self) -> list[bytes]:
        return [f.table.tobytes() for f in self.filters]


class LineState(NamedTuple):
    """``refs``: key and doc_id; ``filters``: shard and its chain of filters."""

    refs: DataFrame
    filters: DataFrame


def empty_state(spark: SparkSession) -> LineState:
    return LineState(spark.createDataFrame([], _REF), spark.createDataFrame([], _FILTER))


def line_key(line: str) -> str:
    """What equal lines have in common: the line without white space around it, A-Z lowered."""
    return line.strip(_STRIP).translate(_LOWER)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(hashlib.blake2b(key.encode(), digest_size=16).digest(), doc, row, at)
                for row, doc, text in zip(*(c.to_pylist() for c in batch.columns))
                for at, line in enumerate((text or "").split("\n")) if len(key := line_key(line)) >= MIN_CHARS]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int32()))],
                                  names=["key", "doc_id", "row_key", "at"])


def keyed_lines(docs: DataFrame) -> DataFrame:
    """The lines of each row that may be removed: ``key``, ``doc_id``, ``row_key``, ``at``."""
    return docs.select(F.xxhash64("doc_id", "text"), F.col("doc_id").cast("long"), "text").mapInArrow(_lines, _LINE)


def _shard(key: str = "key") -> Column:
    return F.pmod(F.hash(key), F.lit(SHARDS)).alias("shard")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _filtered(keys: DataFrame, filters: DataFrame, forget: bool = False, surely_new: bool = False) -> DataFrame:
    """Insert the distinct ``keys`` into their shards' filters, or delete them. Returns rows
    of two kinds: the new ``filters`` of a shard, or a ``key`` that may have been there. Such a
    key is not inserted unless it is ``surely_new``."""
    names = ["shard", "key", "filters"]
    types = (pa.int32(), pa.binary(), pa.list_(pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, chain, out = None, FilterChain([]), []
        for batch in batches:
            for shard, key, tables in zip(*(batch.column(n).to_pylist() for n in names)):
                if shard != now:
                    if now is not None:
                        out.append((now, None, chain.tables()))
                    now, chain = shard, FilterChain(tables or [])
                if key is None:
                    continue
                if forget:
                    chain.delete(key)
                elif not surely_new and key in chain:
                    out.append((shard, key, None))
                else:
                    chain.insert(key)
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                out = []
        if now is not None:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((now, None, chain.tables()), types)], names=names)

    rows = keys.select(_shard(), "key", F.lit(None).cast("array<binary>").alias("filters")).unionByName(
        filters.select("shard", F.lit(None).cast("binary").alias("key"), "filters"))
    # a shard's filters come before its keys
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("key").isNotNull())
    return _stored(dealt.mapInArrow(run, "shard int, key binary, filters array<binary>"), "line-filters")


def add_documents(state: LineState, lines: DataFrame) -> LineState:
    """The state with the lines of more documents. Adding a document again changes nothing."""
    refs = lines.select("key", "doc_id").distinct()
    result = _filtered(refs.select("key").distinct(), state.filters, forget=False)
    seen = result.filter(F.col("key").isNotNull()).select("key")
    # only keys that a filter knows can have references already
    known = state.refs.join(seen, "key", "left_semi").select(F.col("key").alias("k"), F.col("doc_id").alias("d"))
    # a key like another one needs an entry of its own, or forgetting it would take the other's
    alike = seen.join(known.select(F.col("k").alias("key")), "key", "left_anti")
    filters = result.filter(F.col("key").isNull()).select("shard", "filters")
    if alike.limit(1).count():
        filters = _filtered(alike, filters, surely_new=True).select("shard", "filters")
    fresh = refs.join(known, (F.col("key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d")), "left_anti")
    return LineState(state.refs.unionByName(_stored(fresh, "line-refs")), filters)


def add_in_loads(state: LineState, lines: DataFrame, loads: int = LOADS) -> LineState:
    """The state with the lines of a whole table, added in several loads of rows. From the second
    on, the filters tell which keys need a look at the references of the loads before."""
    for load in range(loads):
        state = add_documents(state, lines.filter(F.pmod("row_key", F.lit(loads)) == load))
    return state


def remove_documents(state: LineState, doc_ids: DataFrame) -> LineState:
    """The state as if the documents in ``doc_ids`` (column ``doc_id``) had never been added."""
    gone = doc_ids.select(F.col("doc_id").alias("d")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("d"))
    left = state.refs.join(gone, same, "left_anti")
    unheld = state.refs.join(gone, same, "left_semi").select("key").distinct().join(left, "key", "left_anti")
    result = _filtered(unheld, state.filters, forget=True)
    return LineState(left, result.filter(F.col("key").isNull()).select("shard", "filters"))


def repeated_lines(state: LineState) -> DataFrame:
    """``key`` and ``keeper``, the smallest doc_id, of lines that several documents hold."""
    held = state.refs.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))
    return held.filter("n > 1").select("key", "keeper")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, dropped, sha = [], [], []
        for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, out = (text or "").split("\n"), set(gone or ())
            count.append(len(lines))
            dropped.append(len(out))
            sha.append(hashlib.sha256("\n".join(line for i, line in enumerate(lines) if i not in out).encode()).hexdigest())
        yield pa.record_batch([batch.column(0), pa.array(count, pa.int64()), pa.array(dropped, pa.int64()), pa.array(sha, pa.string())],
                              names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def line_report(docs: DataFrame, lines: DataFrame, state: LineState) -> DataFrame:
    """What each row keeps under ``state``: ``doc_id``, ``n_lines``, ``n_dropped`` and
    ``kept_sha256`` of the other lines. A null or empty text is one empty line. A null doc_id
    counts as one document, which keeps a line only if all its holders are null."""
    key = free_name(docs, "row_key")
    # read from a table, so Spark can split the join of a line with many copies
    found = lines.join(_stored(repeated_lines(state), "repeated-lines"), "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    gone = found.groupBy(F.col("row_key").alias(key)).agg(F.collect_set("at").alias("gone"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias(key)).join(gone.hint("shuffle_hash"), key, "left").select("doc_id", "text", "gone")
            .mapInArrow(_kept, f"doc_id {kind}, n_lines long, n_dropped long, kept_sha256 string"))


def line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lines = _stored(keyed_lines(docs), "lines")
    return line_report(docs, lines, add_in_loads(empty_state(spark), lines))
