"""Exact deduplication with Patricia tries.

Texts are dealt out by length and content hash. Each task inserts their full bytes into one
compressed radix trie, whose terminal nodes keep the smallest identifier and the number of
copies. A first round of tries runs where the texts are read, so a text with millions of
copies reaches the second round once per task. When a trie holds more than ``SPILL_BYTES``,
its largest subtrees are handed on as partial results and cut off; partial results of one
text are merged at the end, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import free_name
from tidepool.session import work_dir

SPILL_BYTES = 64 << 20
#: What a node takes beside its label.
NODE_BYTES = 400
_ENTRY = "body binary, first_id long, first_rows long, copies long"
_OWNER = "text_sha256 string, keep_id long, keep_rows long, group_size long"
_BATCH = 16 << 20


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, and, where a
    text ends, [smallest id, rows with that id, copies]."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner: list | None = None):
        self.label, self.children, self.owner = label, {}, owner


def merge_owner(a: list | None, b: list) -> list:
    """Combine two terminal values; a null id is larger than any other."""
    if a is None:
        return b
    if a[0] == b[0]:
        return [a[0], a[1] + b[1], a[2] + b[2]]
    low = a if b[0] is None or a[0] is not None and a[0] < b[0] else b
    return [low[0], low[1], a[2] + b[2]]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    lo, hi = 0, min(len(a), len(b))
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[lo:mid] == b[lo:mid]:
            lo = mid
        else:
            hi = mid - 1
    return lo


class Trie:
    """A Patricia trie over byte strings."""

    def __init__(self):
        self.root = Node(b"")
        self.size = 0

    def insert(self, text: bytes, owner: list) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], owner)
                self.size += len(text) - at + NODE_BYTES
                return
            label = child.label
            if not text.startswith(label, at):
                shared = common_prefix(label, text[at:at + len(label)])
                fork = Node(label[:shared])
                node.children[text[at]] = fork
                child.label = label[shared:]
                fork.children[child.label[0]] = child
                child = fork
                self.size += NODE_BYTES
            node, at = child, at + len(child.label)
        node.owner = merge_owner(node.owner, owner)

    def terminals(self, top: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, list]]:
        """Every text below ``top`` (default: the root) with its terminal value."""
        stack = [(top or self.root, before)]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.owner is not None:
                yield text, node.owner
            stack.extend((c, text) for c in node.children.values())

    def spill(self, wanted: int) -> Iterator[tuple[bytes, list]]:
        """Cut off the largest subtrees of at most ``wanted`` bytes until as many are free, and
        yield what they held."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children.values())
        sizes = {}
        for node in reversed(nodes):
            sizes[id(node)] = len(node.label) + NODE_BYTES + sum(sizes[id(c)] for c in node.children.values())
        del nodes
        heap, order, goal = [], 0, self.size - wanted
        opened = [(self.root, b"")]
        while self.size > goal:
            for parent, text in opened:
                for child in parent.children.values():
                    order += 1
                    heapq.heappush(heap, (-sizes[id(child)], order, child, parent, text))
            if not heap:
                return
            size, _, node, parent, before = heapq.heappop(heap)
            if -size > wanted and node.children:
                opened = [(node, before + node.label)]
                continue
            opened = []
            del parent.children[node.label[0]]
            self.size += size
            yield from self.terminals(node, before)


def _grow(batches: Iterator[pa.RecordBatch], spill_bytes: int) -> Iterator[tuple[bytes, list]]:
    """Insert all entries into the task's trie; yield its terminals, a text more than once if
    its subtree was spilled in between."""
    trie = Trie()
    for batch in batches:
        for body, *owner in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(body, owner)
            if trie.size > spill_bytes:
                yield from trie.spill(spill_bytes // 2)
    yield from trie.terminals()


def _packed(rows: Iterator[tuple], names: list[str], first: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the first column is text or bytes, the others are numbers."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), (first, pa.int64(), pa.int64(), pa.int64()))], names=names)

    for row in rows:
        held.append(row)
        size += len(row[0]) + 64
        if size > _BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _combine(batches: Iterator[pa.RecordBatch], spill_bytes: int = SPILL_BYTES) -> Iterator[pa.RecordBatch]:
    rows = ((text, *owner) for text, owner in _grow(batches, spill_bytes))
    return _packed(rows, ["body", "first_id", "first_rows", "copies"], pa.binary())


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((hashlib.sha256(text).hexdigest(), *owner) for text, owner in _grow(batches, SPILL_BYTES))
    return _packed(rows, ["text_sha256", "keep_id", "keep_rows", "group_size"], pa.string())


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``keep_id`` (the smallest
    doc_id; null only if all are), ``keep_rows`` (rows with that id), ``group_size``."""
    one = F.lit(1).cast("long")
    entries = docs.select(normalised(F.col("text")).cast("binary").alias("body"), F.col("doc_id").cast("long").alias("first_id"),
                          one.alias("first_rows"), one.alias("copies"))
    distinct = entries.mapInArrow(_combine, _ENTRY).repartition(F.octet_length("body"), F.xxhash64("body"))
    return distinct.mapInArrow(_owners, _OWNER).groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.min_by("keep_rows", F.struct(F.col("keep_id").isNull(), "keep_id")).alias("keep_rows"),
        F.sum("group_size").alias("group_size"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. Of rows that share text and doc_id, one is marked as kept."""
    rows = docs.groupBy("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")).agg(F.count("*").alias("n"))
    path = work_dir(docs.sparkSession, "text-owners")
    text_owners(docs).write.parquet(path)  # read from a table, so Spark can split the join of a text with many copies
    found = rows.join(docs.sparkSession.read.parquet(path), "text_sha256")
    each = found.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("nth"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when equal texts are reduced to the smallest doc_id.

    All columns are kept as they are. Null texts count as empty, and all empty texts are
    one group.
    """
    sha, keep, rows = (free_name(docs, n) for n in ("sha", "keep", "rows"))
    owners = text_owners(docs).select(F.col("text_sha256").alias(sha), F.col("keep_id").alias(keep),
                                      F.col("keep_rows").alias(rows))
    marked = docs.withColumn(sha, F.sha2(normalised(F.col("text")), 256))
    # joined on both columns: copies that go are spread by their own ids
    found = marked.join(owners, [marked[sha] == owners[sha], marked["doc_id"].eqNullSafe(owners[keep])]).drop(owners[sha])
    once = found.filter(F.col(rows) == 1)
    tied = found.filter(F.col(rows) > 1).dropDuplicates([sha])
    return once.unionByName(tied).select(*(F.col(f"`{c}`") for c in docs.columns))


def exact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
