"""Repeated substrings of a corpus, from suffix arrays and their common-prefix interval trees.

A repeat is a byte string of at least ``LENGTH`` bytes that starts at two or more places.
Finding all of them needs no suffix array of the whole corpus:

1. Every window of ``LENGTH`` bytes has an anchor, its ``GRAM``-byte substring with the
   smallest hash. Equal windows have equal anchors at equal places, so only texts that share
   an anchor can share a window. Neighbouring windows with one anchor form a region.
2. Regions whose anchor stands at one place only are dropped. Equal regions are stored once,
   with the places where they stand.
3. The distinct regions of an anchor go to one task, which sorts their suffixes, and scans
   the common prefixes of neighbours with a stack. Each interval of suffixes that share
   ``LENGTH`` bytes or more, and are not all preceded by the same byte, is a maximal repeat
   within its regions; its suffixes are all of its occurrences.

A repeat longer than a region comes out as overlapping groups, whose occurrences join up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.exact import common_prefix
from tidepool.llm.text import Block, blocks, free_name, mix, span_hash
from tidepool.session import work_dir

LENGTH = 200
GRAM = 64
CHUNK_BYTES = 2 << 20
#: Stands for a doc_id that is null.
LAST = (1 << 63) - 1

_REGION = "anchor long, content long, size int, doc long, row_key long, start long, more binary"
_FIRST = "struct<doc: long, row_key: long, start: long>"
_BYTES = f"anchor long, content long, body binary, first {_FIRST}"
_FOUND = "anchor long, content long, groups array<struct<at: int, length: int, row_key: long, low: long>>"
#: In the order in which places count: by doc_id, then within the row.
_PLACE = np.dtype([("doc", "<i8"), ("row_key", "<i8"), ("start", "<i8")])


def regions(block: Block, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and end of every region of a block of texts."""
    n = len(block.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    running = block.running()
    grams = span_hash(running, np.arange(n + 1 - gram), np.arange(gram, n + 1))
    bits = np.uint64(max(20, n.bit_length()))
    places = (np.uint64(1) << bits) - np.uint64(1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & places).astype(np.int64)
    for end in block.offsets[1:-1]:
        anchor[max(0, end - length + 1):end] = -1
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.concatenate([starts[1:], [len(anchor)]]) + length - 1
    inside = anchor[starts] >= 0
    starts, ends = starts[inside], ends[inside]
    return grams[anchor[starts]], span_hash(running, starts, ends), starts, ends


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The regions of a batch, equal ones in one row."""
    for batch in batches:
        keys, docs = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
        found = []
        for block in blocks(batch.column(1)):
            anchor, content, start, end = regions(block)
            text = np.searchsorted(block.offsets, start, side="right") - 1
            found.append((anchor, content, end - start, docs[block.lo + text], keys[block.lo + text], start - block.offsets[text]))
        if not found:
            continue
        anchor, content, size, doc, key, start = (np.concatenate(c) for c in zip(*found))
        if not len(anchor):
            continue
        order = np.argsort(mix(anchor ^ (content << np.uint64(1))))
        anchor, content, size, doc, key, start = (c[order] for c in (anchor, content, size, doc, key, start))
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])]))
        count = np.diff(np.append(first, len(anchor)))
        more: list[bytes | None] = [None] * len(first)
        for i in np.flatnonzero(count > 1):
            a, b = first[i], first[i] + count[i]
            place = np.empty(b - a, _PLACE)
            place["doc"], place["row_key"], place["start"] = doc[a:b], key[a:b], start[a:b]
            place.sort()
            doc[a], key[a], start[a] = place[0]
            more[i] = place[1:].tobytes()
        yield pa.record_batch([
            pa.array(anchor[first].view(np.int64)), pa.array(content[first].view(np.int64)),
            pa.array(size[first].astype(np.int32)), pa.array(doc[first]), pa.array(key[first]), pa.array(start[first]),
            pa.array(more, pa.binary())], names=["anchor", "content", "size", "doc", "row_key", "start", "more"])


def shared_regions(rows: DataFrame) -> DataFrame:
    """Regions of (row_key, text, doc) whose anchor stands at two places or more.

    ``copied``: the whole region stands elsewhere too. ``mixed``: its anchor also has other
    regions. ``first``: the first place of all with this content. ``leads``: one row of those
    with this content, to fetch its bytes by.
    """
    by = Window.partitionBy("anchor").orderBy("content")
    whole = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = F.coalesce(F.lag("content").over(by) == F.col("content"), F.lit(False))
    again = F.coalesce(F.lead("content").over(by) == F.col("content"), F.lit(False))
    return (rows.mapInArrow(_regions, _REGION)
            .withColumn("first", F.min(F.struct("doc", "row_key", "start")).over(Window.partitionBy("anchor", "content")))
            .withColumns({"rows": F.count("*").over(whole), "low": F.first("content").over(whole),
                          "high": F.last("content").over(whole), "same": same, "again": again})
            .filter((F.col("rows") > 1) | F.col("more").isNotNull())
            .select("anchor", "content", "size", "row_key", "start", "more", "first", (F.col("low") != F.col("high")).alias("mixed"),
                    (F.col("same") | F.col("again") | F.col("more").isNotNull()).alias("copied"), (~F.col("same")).alias("leads")))


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            body = text.as_py().encode()
            for r in wanted.as_py():
                out.append((r["anchor"], r["content"], body[r["start"]:r["start"] + r["size"]], r["first"]))
        if out:
            anchor, content, piece, first = zip(*out)
            kind = pa.struct([(name, pa.int64()) for name in _PLACE.names])
            yield pa.record_batch([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(piece, pa.binary()), pa.array(first, kind)],
                                  names=["anchor", "content", "body", "first"])


def prefix_intervals(suffixes: list[bytes], before: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats among sorted suffixes: (common prefix, first, last suffix).

    Scans the common prefixes of neighbours with a stack of open intervals. An interval
    counts if its prefix has ``length`` bytes or more and its suffixes are not all preceded
    by the same byte (``before``; -1 where the byte is unknown, which differs from any).
    """
    stack: list[list[int]] = []  # common prefix, first suffix, byte before all of them or -1
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > shared:
            prefix, first, own = stack.pop()
            left = own if own == left else -1
            if left < 0:
                yield prefix, first, i - 1
        if shared >= length:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = left if stack[-1][2] == left else -1
            else:
                stack.append([shared, first, left])


def region_repeats(bodies: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """For each region: the maximal repeats in it, as (repeat id, place, length)."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in bodies]
    sizes = np.array([len(b) for b in bodies])
    base = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(bodies), np.uint8)
    running = Block(0, data, base).running()
    windows = sizes - length + 1
    region = np.repeat(np.arange(len(bodies)), windows)
    start = np.arange(len(region)) + np.repeat(base[:-1] - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows)
    key = span_hash(running, start, start + length)
    order = np.argsort(key)
    key, start, region = key[order], start[order], region[order]
    left = np.where(start == base[region], -1, data[start - 1].astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    several = np.diff(np.append(first, len(key))) > 1
    low, high = np.minimum.reduceat(left, first), np.maximum.reduceat(left, first)
    ends = np.append(first[1:], len(key))
    # suffixes that all follow the same byte belong to a longer repeat that starts before
    for a, b in zip(first[several & ((low != high) | (low < 0))].tolist(), ends[several & ((low != high) | (low < 0))].tolist()):
        members = sorted((bodies[r][s:], r, s, c) for r, s, c in
                         zip(region[a:b].tolist(), (start[a:b] - base[region[a:b]]).tolist(), left[a:b].tolist()))
        for prefix, i, j in prefix_intervals([m[0] for m in members], [m[3] for m in members], length):
            name = int.from_bytes(hashlib.blake2b(members[i][0][:prefix], digest_size=8).digest(), "little", signed=True)
            for _, r, s, _ in members[i:j + 1]:
                found[r].append((name, s, prefix))
    return found


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of the regions of whole anchors, each with its first place of all; the rows
    arrive ordered by anchor."""
    held: list[tuple[int, int, bytes, dict]] = []
    size = 0

    def solved() -> pa.RecordBatch:
        anchor, content, bodies, places = zip(*held)
        found = region_repeats(list(bodies))
        first: dict[int, tuple[int, int, int]] = {}
        for own, place in zip(found, places):
            for name, at, _ in own:
                here = (place["doc"], place["row_key"], place["start"] + at)
                first[name] = min(first.get(name, here), here)
        groups = [[{"at": at, "length": n, "row_key": first[name][1], "low": first[name][2]} for name, at, n in own] for own in found]
        kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("row_key", pa.int64()), ("low", pa.int64())]))
        return pa.record_batch([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(groups, kind)],
                               names=["anchor", "content", "groups"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > CHUNK_BYTES and row[0] != held[-1][0]:
                yield solved()
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield solved()


def _keyed(docs: DataFrame, key: str) -> DataFrame:
    return docs.withColumn(key, F.xxhash64("doc_id", "text"))


def _found_regions(docs: DataFrame, key: str) -> DataFrame:
    """Shared regions with the repeats in them, ``groups``; a copied region is also a repeat."""
    spark = docs.sparkSession
    path = work_dir(spark, "regions")
    texts = _keyed(docs, key).select(F.col(key).alias("row_key"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"))
    shared_regions(texts).write.parquet(path)
    shared = spark.read.parquet(path)
    wanted = (shared.filter("mixed and leads").groupBy("row_key")
              .agg(F.collect_list(F.struct("anchor", "content", "start", "size", "first")).alias("wanted")))
    bodies = (texts.join(wanted.hint("shuffle_hash"), "row_key").select("text", "wanted").mapInArrow(_cut_regions, _BYTES)
              .repartition("anchor").sortWithinPartitions("anchor"))
    repeats = bodies.mapInArrow(_repeats, _FOUND).filter(F.size("groups") > 0)
    whole = F.when(F.col("copied"), F.array(F.struct(F.lit(0).alias("at"), F.col("size").alias("length"),
                                                     F.col("first.row_key").alias("row_key"), F.col("first.start").alias("low"))))
    groups = F.concat(F.coalesce(whole, F.array()), F.coalesce("groups", F.array()))
    return (shared.join(repeats, ["anchor", "content"], "left").withColumn("groups", groups)
            .filter(F.size("groups") > 0).select("row_key", "start", "more", "groups"))


def _places(key: int, start: int, more: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and offsets of all places of a region."""
    rest = np.frombuffer(more or b"", _PLACE)
    return np.append(rest["row_key"], key), np.append(rest["start"], start)


def _joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


def _spans(later: bool):
    """The bytes that repeats cover, for every place where a region stands; with ``later``,
    only where the repeat has an earlier place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, ends = [], [], []
            for key, start, more, groups in zip(*(c.to_pylist() for c in batch.columns)):
                rows, at = _places(key, start, more)
                if later:  # within its first place's own row, a repeat may overlap or be that place
                    near = np.isin(rows, [g["row_key"] for g in groups])
                    for row, place in zip(rows[near].tolist(), at[near].tolist()):
                        own = []
                        for g in groups:
                            low, high = place + g["at"], place + g["at"] + g["length"]
                            if row == g["row_key"]:
                                low = high if low == g["low"] else max(low, g["low"] + LENGTH)
                            if low < high:
                                own.append((low, high))
                        for low, high in _joined(own):
                            keys.append([row])
                            starts.append([low])
                            ends.append([high])
                    rows, at = rows[~near], at[~near]
                for low, high in _joined([(g["at"], g["at"] + g["length"]) for g in groups]) if len(rows) else ():
                    keys.append(rows)
                    starts.append(at + low)
                    ends.append(at + high)
            if keys:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in (keys, starts, ends)], names=["row_key", "low", "high"])

    return run


def repeated_spans(docs: DataFrame, key: str, later: bool = False) -> DataFrame:
    """``key`` and ``spans``, the repeated bytes [low, high) of each row, unmerged.

    With ``later``, only those that repeat an earlier place. The first place of a repeat is
    that with the smallest doc_id (null comes last), then offset. Where a repeat overlaps its
    own first place, ``LENGTH`` bytes stay there.
    """
    places = _found_regions(docs, key).mapInArrow(_spans(later), "row_key long, low long, high long")
    return places.groupBy(F.col("row_key").alias(key)).agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def merged(spans: list[dict] | None) -> list[list[int]]:
    return _joined([(s["low"], s["high"]) for s in spans or ()])


def kept_bytes(body: bytes, spans: list[list[int]]) -> bytes:
    parts, at = [], 0
    for low, high in spans:
        parts.append(body[at:low])
        at = high
    return b"".join([*parts, body[at:]])


def kept_text(body: bytes, spans: list[list[int]]) -> str:
    """The text without the spans; characters that a span covers only in part stay."""
    def inner(low: int, high: int) -> list[int]:
        while low < high and low < len(body) and body[low] & 0xC0 == 0x80:
            low += 1
        while high > low and high < len(body) and body[high] & 0xC0 == 0x80:
            high -= 1
        return [low, high]

    return kept_bytes(body, [inner(*s) for s in spans]).decode()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            body, cut = (text.as_py() or "").encode(), merged(spans.as_py())
            out.append((len(body), sum(b - a for a, b in cut), len(cut), hashlib.sha256(kept_bytes(body, cut)).hexdigest()))
        n_bytes, removed, n_spans, sha = zip(*out) if out else ((), (), (), ())
        yield pa.record_batch([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(n_spans, pa.int64()), pa.array(sha, pa.string())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeat_report(docs: DataFrame) -> DataFrame:
    """What removing all repeated bytes leaves of each row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` of the remaining bytes.

    Matches never cross rows. A null text counts as empty; rows that are the same twice are
    repeats of each other.
    """
    key = free_name(docs, "row_key")
    found = _keyed(docs, key).select(key, "doc_id", "text").join(repeated_spans(docs, key).hint("shuffle_hash"), key, "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "spans").mapInArrow(
        _report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([t if not s else kept_text(t.encode(), merged(s)) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage only where it stands first; a row with nothing but
    white space left goes, and so do all but one of long rows that are the same twice.

    Characters are removed whole. ``n_chars``, where there is such a column, follows the new
    text; all other columns, and texts without repeats (null too), stay as they are.
    """
    key, spans = free_name(docs, "row_key"), free_name(docs, "spans")
    found = _keyed(docs, key).join(repeated_spans(docs, key, later=True).withColumnRenamed("spans", spans).hint("shuffle_hash"), key, "left")
    cut = F.arrow_udf(_without, "string").asNondeterministic()
    kept = found.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut("text", spans)))
    kept = kept.filter(F.col(spans).isNull() | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(length))
    # rows that are the same twice share a key, and so the places that count as first
    again = free_name(docs, "again")
    twice = _keyed(docs, key).filter(F.octet_length("text") >= LENGTH).groupBy(key).agg(F.count("*").alias(again)).filter(F.col(again) > 1)
    marked = kept.join(twice, key, "left")
    once = marked.filter(F.col(again).isNull()).unionByName(marked.filter(F.col(again).isNotNull()).dropDuplicates([key]))
    return once.select(*(F.col(f"`{c}`") for c in docs.columns))


def repeat_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
