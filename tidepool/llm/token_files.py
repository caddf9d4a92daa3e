"""Token files: one array of ids per shard, with document boundaries in Elias-Fano form.

A table of token files is a folder of Parquet files whose rows are shards of at most
``SHARD_IDS`` ids (or one longer document), ascending by doc_id:

``shard``: order of the shard (its file's number and its own within the file); ``earlier``:
ids in the file before it; ``doc_ids``; ``ids``: all ids end to end, little-endian, in
16 bits where the vocabulary allows it; ``id_bytes``; ``n_ids``; and the boundaries between
documents. A boundary b is split into ``low_bits`` low bits, packed in ``lows``, and the
rest, written in ``highs`` as a bit at position rest + number. That takes about two bits more
than ``low_bits`` for each document. ``marks`` has the position of every 64th of those bits,
so :func:`select` finds one document without reading the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tokens import END, encoder, tokenizer_file
from tidepool.session import work_dir

SHARD_IDS = 1 << 18
#: Small row groups, since a task reads and writes whole ones.
GROUP_BYTES = 16 << 20
_MARK = 64
_BOUNDS = "low_bits int, lows binary, highs binary, marks binary"


def elias_fano(bounds: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Non-decreasing numbers from 0 as (low bits, packed lows, highs, marks)."""
    count, top = len(bounds), int(bounds[-1])
    low = max(0, (top // count).bit_length() - 1)
    lows = (bounds[:, None] >> np.arange(low)) & 1
    at = (bounds >> low) + np.arange(count)
    highs = np.zeros(int(at[-1]) + 1, np.uint8)
    highs[at] = 1
    return (low, np.packbits(lows.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(highs, bitorder="little").tobytes(), at[::_MARK].astype("<u4").tobytes())


def select(i: int, low: int, lows: bytes, highs: bytes, marks: bytes) -> int:
    """The number at place ``i``, from its mark on; reads a few bytes."""
    at = int(np.frombuffer(marks, "<u4")[i // _MARK])
    left, byte = i % _MARK, at >> 3
    bits = highs[byte] & 0xFF << (at & 7)
    while (ones := bits.bit_count()) <= left:
        left -= ones
        byte += 1
        bits = highs[byte]
    for _ in range(left):
        bits &= bits - 1
    high = byte * 8 + (bits & -bits).bit_length() - 1 - i
    first = i * low
    window = int.from_bytes(lows[first >> 3:(first + low + 7) >> 3], "little") >> (first & 7)
    return (high << low) + (window & (1 << low) - 1)


def _shards(content: str, id_bytes: int):
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["shard", "earlier", "doc_ids", "ids", "id_bytes", "n_ids", "low_bits", "lows", "highs", "marks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        number = TaskContext.get().partitionId() << 32
        docs: list[int | None] = []
        parts: list[np.ndarray] = []
        size = earlier = 0

        def shard() -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
            row = (number, earlier, docs, np.concatenate(parts).tobytes(), id_bytes, size, *elias_fano(bounds))
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or "") + END, "<u4")
                if docs and size + len(ids) > SHARD_IDS:
                    yield shard()
                    number, earlier, docs, parts, size = number + 1, earlier + size, [], [], 0
                docs.append(doc)
                parts.append(ids.astype(f"<u{id_bytes}"))
                size += len(ids)
        if docs:
            yield shard()

    return run


def write_token_files(docs: DataFrame, content: str, path: str) -> None:
    """Encode every row, end each with id 0, and write token files in order of doc_id.

    A null text is empty and a null doc_id comes first. ``path`` must not exist.
    """
    id_bytes = 2 if encoder(content).tokenizer.get_vocab_size() <= 1 << 16 else 4
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_shards(content, id_bytes), f"shard long, earlier long, doc_ids array<long>, ids binary, id_bytes int, n_ids long, {_BOUNDS}"
                       ).write.option("parquet.block.size", GROUP_BYTES).parquet(path)


def _documents(before: dict[int, int], digest: bool):
    names = ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i] for name in batch.schema.names}
                docs = r["doc_ids"].values
                packed = [r[c].as_py() for c in ("low_bits", "lows", "highs", "marks")]
                bounds = np.array([select(k, *packed) for k in range(len(docs) + 1)])
                ids = np.frombuffer(r["ids"].as_buffer(), f"<u{r['id_bytes'].as_py()}").astype("<u4", copy=False)
                own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                last = pa.array([zlib.crc32(d) for d in own], pa.int64()) if digest else pa.array([d.tobytes() for d in own], pa.binary())
                start = before[r["shard"].as_py() >> 32] + r["earlier"].as_py()
                yield pa.record_batch([docs, pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)), last], names=names)

    return run


def _read(spark: SparkSession, path: str, digest: bool) -> DataFrame:
    shards = spark.read.parquet(path)
    files = shards.groupBy(F.shiftright("shard", 32).alias("file")).agg(F.sum("n_ids").alias("n")).collect()  # a number for each file
    before, total = {}, 0
    for r in sorted(files):
        before[r.file] = total
        total += r.n
    last = "ids_crc32 long" if digest else "ids binary"
    return shards.drop("n_ids").mapInArrow(_documents(before, digest), f"doc_id long, start long, n_tokens long, {last}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` (ids before it in all
    shards), ``n_tokens`` and ``ids`` (32-bit little-endian, the end id included)."""
    return _read(spark, path, digest=False)


def token_file_report(docs: DataFrame, content: str) -> DataFrame:
    """Write token files of ``docs`` below the checkpoint folder, and describe what they hold:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, content, path)
    return _read(docs.sparkSession, path, digest=True)


def token_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_file_report(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
