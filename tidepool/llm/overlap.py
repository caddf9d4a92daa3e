"""Near duplicates: documents whose word shingles overlap, found by T-occurrence search.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least ``SIMILARITY``. The join is exact and compares few pairs:

1. More than a quarter of a text's shingles standing nowhere else rules out any partner.
   Shingles below a fixed hash bound are dealt out by hash and counted, which settles most
   texts without moving the rest of their shingles.
2. Of the texts left, equal sets become one. Each keeps its rarest shingles as its prefix;
   linked sets always share a prefix shingle. Sets joined by such shingles form a family.
3. A family's sets are indexed in blocks by inverted lists and searched with DivideSkip:
   short lists are merged by counting, long ones probed by binary search, and sets that
   reach the required overlap are compared exactly. The set with the fewest rare shingles is
   searched first; what it links needs no search among itself, so a large group of near
   copies costs one search for each member that differs from it, not one for each pair.
4. Sets with many shingles that no other set has are never linked with one another, only
   with others (see :func:`families`), so they are not compared among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.text import blocks, free_name, mix, shingles, span_hash
from tidepool.session import work_dir

#: Linked when at least this share, in per cent, of the union of two sets is shared.
SIMILARITY = 75
#: Shingles with a hash below this part of the range are counted in the first step.
COUNTED = 0.4
#: Sets of a family that are indexed together.
BLOCK_SETS = 2048

_NOBODY = np.uint32(0xFFFFFFFF)
_OWNER = np.dtype([("row_key", "<i8"), ("size", "<i4"), ("low", "<i8"), ("high", "<i8"), ("doc_id", "<i8"), ("known", "<i4")])
_ALONE = np.dtype([("owner", "<u4"), ("count", "<u4")])
_REQUEST = "part int, batch long, owners binary, hashes binary, owner binary"
_ANSWER = "batch long, owners binary, alone binary"
_COUNT = "row_key long, size int, low long, high long, doc_id long, unshared int"


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as lower case."""
    for block in blocks(column):
        starts, ends, first = block.words()
        runs, at = shingles(span_hash(block.running(lower=True), starts, ends), first)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            own = np.sort(runs[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own


def missing_limit(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles of a set that its partner may lack."""
    return size * (100 - SIMILARITY) // 100


def _requests(parts: int):
    bound = np.uint64(int(COUNTED * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            owners = np.zeros(len(batch), _OWNER)
            owners["row_key"] = batch.column(0).to_numpy(zero_copy_only=False)
            owners["known"] = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            owners["doc_id"] = batch.column(1).fill_null(0).to_numpy(zero_copy_only=False)
            counted = []
            for i, own in enumerate(shingle_sets(batch.column(2))):
                # two order-free digests, which equal sets share
                owners[i]["size"] = len(own)
                owners[i]["low"] = np.bitwise_xor.reduce(own).view(np.int64) if len(own) else 0
                owners[i]["high"] = mix(own * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).view(np.int64)
                counted.append(own[:np.searchsorted(own, bound)])
            hashes = np.concatenate([*counted, np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(counted), dtype=np.uint32), [len(c) for c in counted])
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            # what two texts of a batch share is asked for once, in nobody's name
            same = hashes[1:] == hashes[:-1]
            owner[1:][same] = _NOBODY
            owner[:-1][same] = _NOBODY
            keep = np.concatenate([[True], ~same]) if len(hashes) else np.zeros(0, bool)
            hashes, owner = hashes[keep], owner[keep]
            part = (hashes % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            hashes, owner = hashes[order], owner[order]
            at = np.searchsorted(part[order], np.arange(parts + 1))
            number += 1
            name = hashlib.blake2b(owners.tobytes() + b"%d,%d" % (task, number), digest_size=8).digest()
            rows = [(p, int.from_bytes(name, "little", signed=True), None if p else owners.tobytes(),
                     hashes[at[p]:at[p + 1]].tobytes(), owner[at[p]:at[p + 1]].tobytes())
                    for p in range(parts) if p == 0 or at[p] < at[p + 1]]
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "batch", "owners", "hashes", "owner"])

    return run


def _unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each request, which of its texts have shingles that stand nowhere else, and how many."""
    rows = [r for batch in batches for r in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3, 4)))]
    if not rows:
        return
    asked = np.concatenate([np.frombuffer(r[2], np.uint64) for r in rows])
    order = np.argsort(asked)
    same = asked[order][1:] == asked[order][:-1]
    alone = np.ones(len(asked), bool)
    alone[order[1:][same]] = alone[order[:-1][same]] = False
    at = 0
    for batch, owners, hashes, owner in rows:
        whose = np.frombuffer(owner, np.uint32)
        mine = whose[alone[at:at + len(whose)] & (whose != _NOBODY)]
        at += len(whose)
        count = np.bincount(mine)
        found = np.empty(np.count_nonzero(count), _ALONE)
        found["owner"], found["count"] = np.flatnonzero(count), count[count > 0]
        if owners is not None or len(found):
            yield pa.record_batch([pa.array([v], t) for v, t in zip((batch, owners, found.tobytes()), (pa.int64(), pa.binary(), pa.binary()))],
                                  names=["batch", "owners", "alone"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a batch of requests; the rows arrive ordered by batch."""
    answers = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(answers, key=lambda r: r[0]):
        own = list(group)
        owners = np.frombuffer(next(r[1] for r in own if r[1] is not None), _OWNER)
        count = np.zeros(len(owners), np.int32)
        for r in own:
            found = np.frombuffer(r[2], _ALONE)
            count[found["owner"]] += found["count"].astype(np.int32)
        yield pa.record_batch([*(pa.array(owners[c].copy()) for c in ("row_key", "size", "low", "high")),
                               pa.array(owners["doc_id"].copy(), mask=owners["known"] == 0), pa.array(count)],
                              names=["row_key", "size", "low", "high", "doc_id", "unshared"])


def counted_sets(rows: DataFrame) -> DataFrame:
    """One row per (row_key, doc_id, text): its set's ``size`` and digests, the number of
    equal rows, and how many of the counted shingles stand in no other row."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = rows.select("row_key", F.col("doc_id").cast("long"), "text").mapInArrow(_requests(parts), _REQUEST)
    answers = asked.repartitionById(parts, "part").mapInArrow(_unshared, _ANSWER)
    return (answers.repartition("batch").sortWithinPartitions("batch").mapInArrow(_summed, _COUNT).groupBy("row_key")
            .agg(F.max("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("low").alias("low"),
                 F.first("high").alias("high"), F.count("*").alias("rows"), F.sum("unshared").alias("unshared")))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([*sets, np.zeros(0, np.int64)])
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, values)], names=["node", "hashes"])


def divide_skip(lists: list[np.ndarray], need: int, weight: float = 10) -> Iterator[tuple[int, int]]:
    """Members (small numbers) of at least ``need`` of the sorted lists, with the number of lists.

    A member of ``need`` lists is in at least ``need`` minus the number of long lists of the
    short ones, so only those are merged; the long lists are probed for what is left. Merging
    is counting here, which is much cheaper than probing, so ``weight`` leaves few lists long.
    """
    if len(lists) < need:
        return
    lists = sorted(lists, key=len)
    left = min(need - 1, int(need / (weight * log2(len(lists[-1]) + 1) + 1)))
    short, rest = lists[:len(lists) - left], lists[len(lists) - left:]
    counts = np.bincount(np.concatenate(short))
    members = np.flatnonzero(counts >= need - left)
    counts = counts[members]
    for one in rest:
        left -= 1
        counts = counts + np.searchsorted(one, members, "right") - np.searchsorted(one, members)
        members, counts = members[counts >= need - left], counts[counts >= need - left]
    yield from zip(members.tolist(), counts.tolist())


def linked_pairs(sets: list[np.ndarray], queries: list[int], first: int | None, indexed: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Links that connect what similar sets connect: from each query to the sets it matches.

    Matches are looked for among ``indexed``, which holds no query, or else among all sets.
    ``first`` is searched first. Queries that it links are skipped, since all sets linked to
    it are already together, and so are pairs that earlier links joined.
    """
    held = range(len(sets)) if indexed is None else indexed
    hashes = np.concatenate([sets[i] for i in held])
    order = np.argsort(hashes, kind="stable")
    hashes, holders = hashes[order], np.repeat(held, [len(sets[i]) for i in held])[order]
    itself = indexed is None
    joined = list(range(len(sets)))

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return i

    done: set[int] = set()
    for q in ([] if first is None else [first]) + queries:
        if q in done:
            continue
        size = len(sets[q])
        need = size - missing_limit(size)
        bounds = (np.searchsorted(hashes, sets[q], side).tolist() for side in ("left", "right"))
        lists = [holders[low:high] for low, high in zip(*bounds) if high - low > itself]
        for other, shared in divide_skip(lists, need):
            if other != q and 100 * shared >= SIMILARITY * (size + len(sets[other]) - shared):
                if q == first:
                    done.add(other)
                a, b = root(q), root(other)
                if a != b:
                    joined[a] = b
                    yield q, other
        done.add(q)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block of a family; the rows arrive ordered by family and block."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            hashes = batch.column("hashes")
            for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("family", "block", "node", "role")))):
                yield *row, hashes[i].values.to_numpy()

    for _, group in groupby(rows(), key=lambda r: r[:2]):
        members = list(group)
        pivot = next((i for i, m in enumerate(members) if m[3] == "pivot"), None)
        asks = [i for i, m in enumerate(members) if m[3] != "indexed"]
        indexed = [i for i, m in enumerate(members) if m[3] == "indexed"] or None
        pairs = [(members[a][2], members[b][2]) for a, b in linked_pairs([m[4] for m in members], asks, pivot, indexed)]
        if pairs:
            a, b = zip(*pairs)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _searched(rows: DataFrame) -> DataFrame:
    return (rows.select("family", "block", "node", "role", "hashes").repartition("family", "block")
            .sortWithinPartitions("family", "block").mapInArrow(_search, "a long, b long"))


def families(sets: DataFrame) -> DataFrame:
    """``node``, ``family``, ``rare`` (shingles in no other set) and ``light`` of sets that may
    have a partner: those sharing one of their rarest shingles.

    What linked sets share is at least ``SIMILARITY / (100 + SIMILARITY)`` of their summed
    sizes. Without its rare shingles, a set that is not ``light`` has less than that part of
    twice its own size, so the smaller of two such sets can't share enough with the larger.
    """
    each = sets.select("node", F.explode("hashes").alias("hash"))
    often = each.groupBy("hash").agg(F.count("*").alias("df")).filter("df > 1")
    shared = each.join(often, "hash").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "hash"))).alias("shared"))
    sized = shared.join(sets.select("node", F.size("hashes").alias("size")), "node")
    rare = F.col("size") - F.size("shared")
    prefix = F.floor(F.col("size") * (100 - SIMILARITY) / 100).cast("int") + 1 - rare
    light = rare * (100 + SIMILARITY) <= F.col("size") * (100 - SIMILARITY)
    near = sized.select("node", rare.alias("rare"), light.alias("light"), F.slice("shared", 1, F.greatest(prefix, F.lit(0))).alias("prefix"))
    path = work_dir(sets.sparkSession, "prefixes")
    near.select("node", "rare", "light", F.explode("prefix.hash").alias("hash")).write.parquet(path)
    lists = sets.sparkSession.read.parquet(path)
    hub = lists.groupBy("hash").agg(F.min("node").alias("hub"))
    found = components(lists.join(hub, "hash").filter("node != hub").select("node", "hub").distinct(), "node", "hub")
    whole = found.select("node", F.col("component").alias("family")).unionByName(
        found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct())
    return whole.join(lists.select("node", "rare", "light").distinct(), "node")


def _cells(asks: DataFrame, indexed: DataFrame) -> DataFrame:
    """Asking and indexed sets of each ``family`` and ``kind``, dealt out so that every pair
    meets in one block, which has about ``BLOCK_SETS`` of either."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family", "kind").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias(name))

    grid = F.broadcast(parts(asks, "rows").join(parts(indexed, "columns"), ["family", "kind"]))

    def dealt(rows: DataFrame, role: str, own: str, other: str) -> DataFrame:
        place = {own: F.pmod(F.hash("node"), F.col(own)), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        placed = rows.drop("block").join(grid, ["family", "kind"]).withColumn(own, place[own]).withColumn(other, place[other])
        return placed.select("family", F.array("kind", "rows", "columns").alias("block"), "node", F.lit(role).alias("role"), "hashes")

    return dealt(asks, "asks", "rows", "columns").unionByName(dealt(indexed, "indexed", "columns", "rows"))


def set_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose sets (``node``, ``hashes``) are similar, enough
    to connect all that similarity connects."""
    spark = sets.sparkSession
    path = work_dir(spark, "families")
    found = families(sets)
    family = (found.groupBy("family").agg(F.count("*").alias("members"), F.min_by("node", F.struct("rare", "node")).alias("pivot"),
                                          F.bool_or("light").alias("linkable")).filter("linkable").drop("linkable"))
    block = F.pmod(F.hash("node"), F.ceil(F.col("members") / BLOCK_SETS).cast("int"))
    found.join(family, "family").join(sets, "node").withColumn("block", block).write.parquet(path)
    members = spark.read.parquet(path)
    small = members.filter(F.col("members") <= BLOCK_SETS).withColumn("role", F.when(F.col("node") == F.col("pivot"), "pivot").otherwise("asks"))
    # the pivot of a large family is searched in all of its blocks
    large = members.filter(F.col("members") > BLOCK_SETS)
    everywhere = F.explode(F.sequence(F.lit(0), F.ceil(F.col("members") / BLOCK_SETS).cast("int") - 1))
    pivots = large.filter("node = pivot").withColumn("block", everywhere).withColumn("role", F.lit("pivot"))
    path = work_dir(spark, "pivot-links")
    _searched(large.filter("node != pivot").withColumn("role", F.lit("indexed")).unionByName(pivots)).write.parquet(path)
    at_pivot = spark.read.parquet(path)
    # then what it doesn't link: light sets (kind 1) ask all others, the rest (kind 0) only
    # light sets that don't ask themselves
    near = at_pivot.select(F.col("b").alias("node"), F.lit(True).alias("near"))
    rest = large.filter("node != pivot").join(near, "node", "left").withColumn("near", F.col("near").isNotNull())
    asks = rest.filter("not near").withColumn("kind", F.col("light").cast("int"))
    indexed = rest.withColumn("kind", F.explode(F.when(F.col("near") & F.col("light"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))))
    return _searched(small).unionByName(at_pivot).unionByName(_searched(_cells(asks, indexed)))


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counted rows of ``docs``, and for each set that may have a partner its smallest
    doc_id and its component: ``size``, ``low``, ``high``, ``component``, ``least_id``."""
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    path = work_dir(spark, "set-counts")
    counted_sets(rows).write.parquet(path)
    counted = spark.read.parquet(path)
    limit = F.floor(F.col("size") * (100 - SIMILARITY) / 100)
    classes = (counted.filter((F.col("size") > 0) & (F.col("unshared") <= limit)).groupBy("size", "low", "high")
               .agg(F.min("row_key").alias("node"), F.min("doc_id").alias("least_id")))
    path = work_dir(spark, "sets")
    (rows.join(classes.select(F.col("node").alias("row_key")).hint("shuffle_hash"), "row_key").select("row_key", "text")
     .mapInArrow(_sets, "node long, hashes array<long>").write.parquet(path))
    sets = spark.read.parquet(path).dropDuplicates(["node"])
    joined = components(set_links(sets), "a", "b")
    return counted, classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")


def overlap_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest doc_id that links reach, its own included. A text with
    fewer than five words is one shingle; one without words (or null) has none and no links.
    A null doc_id never names a component that has another.
    """
    counted, classes = _classes(docs)
    least = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = classes.join(least, "component").select("size", "low", "high", "component_id")
    each = counted.join(groups, ["size", "low", "high"], "left")
    return each.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                       F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy")).drop("copy")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of linked texts, that with the smallest doc_id.

    Columns stay as they are. Texts without words are linked with nothing and stay.
    """
    counted, classes = _classes(docs)
    rows = counted.join(classes, ["size", "low", "high"])
    stays = rows.groupBy("component").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("stays"))
    key, gone = free_name(docs, "row_key"), rows.join(stays, "component").filter("row_key != stays")
    kept = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(gone.select(F.col("row_key").alias(key)).hint("shuffle_hash"), key, "left_anti")
    # rows that are the same twice share a key; all but one of them go
    twice = counted.filter("rows > 1 and size > 0").select(F.col("row_key").alias(key), F.lit(True).alias(again := free_name(docs, "again")))
    marked = kept.join(twice, key, "left")
    once = marked.filter(F.col(again).isNull())
    return once.unionByName(marked.filter(F.col(again)).dropDuplicates([key])).select(*(F.col(f"`{c}`") for c in docs.columns))


def overlap_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
