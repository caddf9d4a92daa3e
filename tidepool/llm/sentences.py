"""Repeated runs of sentences, removed everywhere but where they stand first.

Every run of ``RUN`` neighbouring sentences is hashed and met with all equal runs of the
corpus; white space within a sentence counts, between sentences it does not.
The first place is that with the smallest doc_id. Sentences that any other place of
a repeated run covers are removed, so a longer repeated passage goes as a whole.

A text with fewer sentences is one run. Where ``PASSAGE`` words in a row hold no full run, as
in long sentences, ``SPAN`` of them are hashed as well, chosen by their content alone: texts
that share such a passage share a span. Of a repeated span, only its own words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.text import Block, blocks, free_name, shingles, span_hash

#: Two sentences, such as thanks and a farewell, also close texts that share nothing else.
RUN = 3
#: Any shared passage of this many words is found, and no part of a sentence below SPAN words.
PASSAGE = 50
SPAN = 40

#: Places from here on are those of spans, counted in words; below, of runs, in sentences.
_SPANS_FROM = 1 << 30

_PLACE = np.dtype([("row_key", "<i8"), ("at", "<i4")])
_RUNS = "run long, doc_id long, row_key long, at int, more binary"
_ENDS = np.isin(np.arange(256), list(b".!?"))


def sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each sentence, and each text's first one. A sentence ends with a
    word that ends in ``.``, ``!`` or ``?``, or with a line; white space around it is left out."""
    starts, ends, first = block.words()
    breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
    last = _ENDS[block.data[ends - 1]] if len(ends) else np.zeros(0, bool)
    last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    closes = np.flatnonzero(last)
    opens = np.concatenate([[0], closes[:-1] + 1]).astype(np.int64)[:len(closes)]
    return starts[opens], ends[closes], np.searchsorted(closes, first)


def spans(block: Block, running: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word (within its text) of the spans of a block.

    Each passage without a full run gives the span in it that has the smallest hash.
    """
    _, closes, _ = sentences(block)
    starts, ends, first = block.words()
    text = np.repeat(np.arange(len(block)), np.diff(first))
    passage = np.flatnonzero(first[text + 1] - np.arange(len(starts)) >= PASSAGE)
    if not len(passage):
        return np.zeros(0, np.uint64), passage, passage
    # a run counts if the passage also shows where it begins and that it ends
    last = np.searchsorted(ends, closes)
    until = np.append(last[RUN:], len(starts) + PASSAGE)
    passage = passage[until[np.searchsorted(last[:-RUN], passage)] > passage + PASSAGE - 2]
    hashes = span_hash(running, starts[:len(starts) - SPAN + 1], ends[SPAN - 1:])
    least, chosen = hashes[passage], passage.copy()
    for k in range(1, PASSAGE - SPAN + 1):
        other = hashes[passage + k]
        chosen[other < least] = passage[other < least] + k
        least = np.minimum(least, other)
    chosen = np.unique(chosen)
    return hashes[chosen], text[chosen], chosen - first[text[chosen]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of a batch: one row for equal ones, at the first place, with the others packed."""
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        ids = batch.column(1).fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
        found = []
        for block in blocks(batch.column(2)):
            starts, ends, first = sentences(block)
            running = block.running()
            hashes, at = shingles(span_hash(running, starts, ends), first, RUN)
            text = np.repeat(np.arange(len(block)), np.diff(at))
            place = np.arange(len(hashes)) - at[text]
            found.append((hashes, ids[block.lo + text], keys[block.lo + text], place))
            hashes, text, word = spans(block, running)
            found.append((hashes, ids[block.lo + text], keys[block.lo + text], word + _SPANS_FROM))
        if not found:
            continue
        run, doc, key, at = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(run, kind="stable")
        run, doc, key, at = run[order], doc[order], key[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])[:len(run)])
        count = np.diff(np.append(first, len(run)))
        more: list[bytes | None] = [None] * len(first)
        lead = first.copy()
        for i in np.flatnonzero(count > 1):
            own = slice(first[i], first[i] + count[i])
            rank = np.lexsort((at[own], key[own], doc[own]))
            lead[i] = first[i] + rank[0]
            others = np.empty(count[i] - 1, _PLACE)
            others["row_key"], others["at"] = key[own][rank[1:]], at[own][rank[1:]]
            more[i] = others.tobytes()
        yield pa.record_batch([pa.array(run[lead].view(np.int64)), pa.array(doc[lead]), pa.array(key[lead]), pa.array(at[lead].astype(np.int32)),
                               pa.array(more, pa.binary())], names=["run", "doc_id", "row_key", "at", "more"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ats = [], []
        for is_first, key, at, more in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_first:
                keys.append([key])
                ats.append([at])
            if more:
                places = np.frombuffer(more, _PLACE)
                keys.append(places["row_key"])
                ats.append(places["at"])
        if keys:
            yield pa.record_batch([pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.concatenate(ats).astype(np.int32))],
                                  names=["row_key", "at"])


def later_runs(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and ``runs``, the places of each row's runs and spans that stand elsewhere first."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = Window.partitionBy("run").orderBy("doc_id", "row_key", "at")
    runs = rows.mapInArrow(_runs, _RUNS).withColumn("is_first", F.row_number().over(order) == 1)
    later = runs.filter(~F.col("is_first") | F.col("more").isNotNull()).select("is_first", "row_key", "at", "more")
    places = later.mapInArrow(_places, "row_key long, at int")
    return places.groupBy(F.col("row_key").alias(key)).agg(F.collect_set("at").alias("runs"))


def without_runs(text: str, runs: list[int]) -> tuple[str, int, int]:
    """The text without these runs and spans, its sentences, and those that lose words."""
    body = text.encode()
    block = Block(0, np.frombuffer(body, np.uint8), np.array([0, len(body)]))
    starts, ends, _ = sentences(block)
    gone = {r + k for r in runs if r < _SPANS_FROM for k in range(RUN) if r + k < len(starts)}
    upto = [*starts[1:].tolist(), len(body)]
    cuts = [(starts[s], upto[s]) for s in gone]
    if any(r >= _SPANS_FROM for r in runs):
        words = [*block.words()[0].tolist(), len(body)]
        for low, high in ((words[r - _SPANS_FROM], words[r - _SPANS_FROM + SPAN]) for r in runs if r >= _SPANS_FROM):
            cuts.append((low, high))
            gone.update(range(np.searchsorted(ends, low, side="right"), np.searchsorted(starts, high)))
    parts, at = [], 0
    for low, high in sorted(cuts):
        parts.append(body[at:low])
        at = max(at, high)
    return b"".join([*parts, body[at:]]).decode(), len(starts), len(gone)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [without_runs(text or "", runs or []) for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.record_batch([
            batch.column(0), pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.int64()),
            pa.array([hashlib.sha256(o[0].encode()).hexdigest() for o in out], pa.string())],
            names=["doc_id", "n_sentences", "n_removed", "kept_sha256"])


def sentence_report(docs: DataFrame) -> DataFrame:
    """What each row loses: ``doc_id``, ``n_sentences``, ``n_removed`` (sentences removed in
    whole or in part) and ``kept_sha256`` of the text that stays. A null text is empty. A null doc_id comes after all others. Rows
    that are the same twice are one document, and both keep what stands there first."""
    key = free_name(docs, "row_key")
    found = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias(key)).join(later_runs(docs, key).hint("shuffle_hash"), key, "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "runs").mapInArrow(_report, f"doc_id {kind}, n_sentences long, n_removed long, kept_sha256 string")


def sentence_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentence_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
