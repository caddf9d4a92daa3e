"""Packing token sequences of a fixed size, by best fit and a grouping genetic algorithm.

Documents are cut only where they exceed a sequence. Their pieces are dealt into districts
of a bounded number of pieces. Several islands evolve packings of each district from
best-fit starts: a crossover injects whole well-filled sequences of one packing into
another, drops the sequences that now hold a piece twice, and best-fits what they displaced.
Between epochs every island receives the best packing of its district's other islands.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tokens import END, encoder, tokenizer_file
from tidepool.session import work_dir

CAPACITY = 2048
DISTRICT = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4


class Packing:
    """Pieces in sequences, with the open sequences listed by the room they have left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self.by_room: dict[int, set[int]] = {}
        self.rooms = 0  # bit r is set while a sequence has room r
        self.next = 0

    def _list(self, b: int) -> None:
        r = self.room[b]
        self.by_room.setdefault(r, set()).add(b)
        self.rooms |= 1 << r

    def _unlist(self, b: int) -> None:
        r = self.room[b]
        self.by_room[r].discard(b)
        if not self.by_room[r]:
            self.rooms &= ~(1 << r)

    def add(self, pieces: list[int]) -> None:
        """A whole sequence."""
        b, self.next = self.next, self.next + 1
        self.bins[b] = list(pieces)
        self.room[b] = self.capacity - sum(self.lengths[p] for p in pieces)
        self._list(b)

    def drop(self, b: int) -> list[int]:
        self._unlist(b)
        del self.room[b]
        return self.bins.pop(b)

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, longest first, where it leaves the least room."""
        for p in sorted(pieces, key=lambda p: -self.lengths[p]):
            fits = self.rooms >> self.lengths[p]
            if not fits:
                self.add([p])
                continue
            b = next(iter(self.by_room[self.lengths[p] + (fits & -fits).bit_length() - 1]))
            self._unlist(b)
            self.bins[b].append(p)
            self.room[b] -= self.lengths[p]
            self._list(b)

    def cost(self) -> tuple[int, int]:
        """Sequences used; of as many, uneven filling is better, as it leaves usable room."""
        return len(self.bins), -sum(r * r for r in self.room.values())


def crossover(a: list[list[int]], b: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """``a`` with some of the fullest sequences of ``b`` injected."""
    full = sorted(b, key=lambda s: -sum(lengths[p] for p in s))[:max(1, len(b) // 2)]
    taken = rng.sample(full, max(1, len(full) // 3))
    inside = {p for s in taken for p in s}
    child, displaced = Packing(lengths, capacity), []
    for s in a:
        if inside.isdisjoint(s):
            child.add(s)
        else:
            displaced += [p for p in s if p not in inside]
    for s in taken:
        child.add(s)
    # the emptiest sequences are opened too, or nothing could close up
    for one in sorted(child.bins, key=lambda s: -child.room[s])[:max(1, len(child.bins) // 50)]:
        displaced += child.drop(one)
    child.best_fit(displaced)
    return child


def evolve(lengths: list[int], capacity: int, starts: list[list[list[int]]], seed: int) -> list[list[int]]:
    """The best packing after some generations from ``starts``; best-fit packings join them."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    people: list[Packing] = []
    for s in starts:
        people.append(p := Packing(lengths, capacity))
        for one in s:
            p.add(one)
    while len(people) < POPULATION:
        people.append(p := Packing(lengths, capacity))
        first = [] if len(people) == 1 else rng.sample(range(len(lengths)), len(lengths) // 8)
        p.best_fit(first)
        chosen = set(first)
        p.best_fit([i for i in range(len(lengths)) if i not in chosen])
        if len(p.bins) == least:
            break
    for _ in range(GENERATIONS):
        people.sort(key=Packing.cost)
        if len(people[0].bins) == least:
            break
        a, b = rng.sample(people, 2) if len(people) > 1 else (people[0], people[0])
        child = crossover(list(a.bins.values()), list(b.bins.values()), lengths, capacity, rng)
        if child.cost() < people[-1].cost():
            people[-1] = child
    return list(min(people, key=Packing.cost).bins.values())


def _pieces(content: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in batches:
            row, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            if rows:
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def token_pieces(docs: DataFrame, content: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each row's ids with an end id, cut where they exceed a sequence: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (32-bit little-endian)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(content, capacity, with_ids), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


_EVOLVED = "district long, island int, lengths array<int>, sequences array<array<int>>, used int"


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                best = evolve(r["lengths"], capacity, r["starts"] or [], 1000 * epoch + r["island"])
                yield pa.record_batch([pa.array([r["district"]], pa.int64()), pa.array([r["island"]], pa.int32()),
                                       pa.array([r["lengths"]], pa.list_(pa.int32())), pa.array([best], pa.list_(pa.list_(pa.int32()))),
                                       pa.array([len(best)], pa.int32())], names=["district", "island", "lengths", "sequences", "used"])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, at most ``capacity``) with the ``sequence_id`` each goes to
    and its ``offset`` there. Sequences are filled from 0 without gaps."""
    spark = pieces.sparkSession
    path = work_dir(spark, "pieces")
    pieces.write.parquet(path)
    saved = spark.read.parquet(path)
    whole = saved.filter(F.col("length") == capacity)
    part = saved.filter(F.col("length") < capacity)
    count = max(1, -(-part.count() // DISTRICT))
    places = part.select(F.pmod(F.xxhash64(*saved.columns), F.lit(count)).alias("district"), F.struct(*saved.columns).alias("own"))
    path = work_dir(spark, "districts")
    places.groupBy("district").agg(F.collect_list("own").alias("own")).write.parquet(path)
    districts = spark.read.parquet(path)

    islands = districts.select("district", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                               F.expr("transform(own, p -> cast(p.length as int))").alias("lengths"),
                               F.lit(None).cast("array<array<array<int>>>").alias("starts"))
    for epoch in range(EPOCHS):
        evolved = islands.repartition("district", "island").mapInArrow(_epoch(capacity, epoch), _EVOLVED)
        best = evolved.groupBy("district").agg(
            F.first("lengths").alias("lengths"), F.sort_array(F.collect_list(F.struct("used", "island", "sequences"))).alias("all"))
        # each island goes on with its own packing and the best of the others
        islands = best.select("district", "lengths", F.posexplode("all").alias("rank", "own"), "all").select(
            "district", F.col("own.island").alias("island"), "lengths",
            F.array("own.sequences", F.when(F.col("rank") == 0, F.get("all.sequences", F.lit(1))).otherwise(F.col("all.sequences")[0])).alias("starts"))
    chosen = best.select("district", F.posexplode(F.col("all")[0]["sequences"]).alias("number", "members"))
    sequences = chosen.join(districts, "district").select(
        (F.col("district") * (1 << 32) + F.col("number")).alias("sequence_id"), F.expr("transform(members, i -> own[i])").alias("placed"))
    placed = sequences.select("sequence_id", F.expr(
        "transform(placed, (p, i) -> struct(p as own, aggregate(slice(placed, 1, i), 0L, (t, q) -> t + q.length) as offset))").alias("placed"))
    packed = placed.select("sequence_id", F.explode("placed").alias("p")).select("p.own.*", "sequence_id", "p.offset")
    alone = whole.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def pack_documents(docs: DataFrame, content: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each row goes: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A null text is empty and has only its end id."""
    return pack(token_pieces(docs, content, capacity).drop("ids"), capacity)


def packed_ids(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from packed pieces that carry their ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.expr("aggregate(parts.ids, cast('' as binary), (all, one) -> concat(all, one))").alias("ids"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
