"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merges are taken in order of rank. Every rank has a bucket of positions in a linked list of
tokens, and a two-level bitmap of filled buckets gives the next rank by two find-first-set
steps. Positions whose tokens have changed since are stale and skipped. Each merge costs the
same however long the text is, so a pre-token of many megabytes takes time in proportion, and
all pre-tokens that a group of texts brings up for the first time go through one queue.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Pre-tokens whose ids a task keeps.
CACHE_PARTS = 500_000
#: How byte-level vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose pre-tokens are merged together.
GROUP_CHARS = 1 << 18
_WORD = 256


class RankQueue:
    """Positions by merge rank; the lowest rank comes first, and its positions from the left."""

    __slots__ = ("buckets", "filled", "words")

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}  # bit r % 256 of word r // 256: rank r has a bucket
        self.filled = 0  # bit w: word w isn't 0

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        word, bit = divmod(rank, _WORD)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.filled |= 1 << word

    def fill(self, rank: int, positions: list[int]) -> None:
        """Give a rank that has no bucket yet its positions."""
        self.add(rank, positions[0])
        self.buckets[rank] = positions

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank with its positions. Merging them adds higher ranks only, since a
        token's parts always have lower ranks than the token."""
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        self.words[word] = bits ^ low
        if bits == low:
            self.filled ^= 1 << word
        rank = word * _WORD + low.bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class BytePairs(dict):
    """Encoder and decoder for a rank file: lines of a base64 token and its rank.

    As a dictionary it holds the ids (little-endian, 32 bits) of the pre-tokens seen so far.
    """

    def __init__(self, content: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.names = [str(i) for i in range(len(self.tokens))]
        self.split = regex.compile(PATTERN).findall
        self.pairs = np.full(1 << 16, -1, np.int64)  # the rank of each two bytes
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token. All share one list of tokens and one queue; between them
        stands the byte 255, which UTF-8 never uses and no merge includes."""
        data = b"\xff".join(pieces)
        size, ranks, queue = len(data), self.ranks, RankQueue()
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        first = self.pairs[codes[:-1] << 8 | codes[1:]]
        places = np.flatnonzero(first >= 0)
        places = places[np.argsort(first[places], kind="stable")]
        cuts = np.flatnonzero(np.diff(first[places], prepend=-1)).tolist()
        for lo, hi in zip(cuts, [*cuts[1:], len(places)]):
            queue.fill(int(first[places[lo]]), places[lo:hi].tolist())
        pair = [*first.tolist(), -1]  # the rank of the token starting here joined to the next one
        after = list(range(1, size + 1))  # where each token ends and the next one starts
        before = list(range(-1, size - 1))
        while queue.filled:
            rank, positions = queue.take()
            for i in positions:
                if pair[i] != rank:
                    continue  # stale
                middle = after[i]
                end = after[i] = after[middle]
                pair[i] = pair[middle] = -1
                if end < size:
                    before[end] = i
                    new = ranks.get(data[i:after[end]])
                    if new is not None:
                        pair[i] = new
                        queue.add(new, i)
                left = before[i]
                if left >= 0:
                    new = ranks.get(data[left:end])
                    if new is None:
                        pair[left] = -1
                    else:
                        pair[left] = new
                        queue.add(new, left)
        merged, start = [], 0
        for piece in pieces:
            stop, ids = start + len(piece), []
            while start < stop:
                ids.append(ranks[data[start:after[start]]])
                start = after[start]
            merged.append(np.array(ids, "<u4").tobytes())
            start += 1
        return merged

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; pre-tokens not seen before are merged together."""
        if len(self) > CACHE_PARTS:
            self.clear()
        split = [self.split(text) for text in texts]
        unseen = list(set().union(*split) - self.keys())
        if unseen:
            self.update(zip(unseen, self.merge([piece.encode() for piece in unseen])))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(content: bytes) -> BytePairs:
    """The coder of a rank file, kept with its pre-tokens while the Python worker lives."""
    return BytePairs(content)


def _groups(column: pa.Array) -> Iterator[list[str]]:
    """A batch's texts in groups of about ``GROUP_CHARS`` characters (or one longer text)."""
    group, size = [], 0
    for text in column:
        text = text.as_py() or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def rank_file(name: str, folder: str | None = None) -> bytes:
    """A rank file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of each row; a null text is empty and has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(ranks).encode
        for batch in batches:
            ids = [np.frombuffer(own, "<i4") for group in _groups(batch.column(1)) for own in encode(group)]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))],
                                  names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each row's ids and what they decode to, as digests: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by a space) and ``decoded_sha256``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            count, ids_sha, decoded_sha = [], [], []
            for own in (own for group in _groups(batch.column(1)) for own in coder.encode(group)):
                ids = np.frombuffer(own, "<u4").tolist()
                count.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(coder.names.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(count, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file("byte_bpe_50k.tiktoken"))
