"""Language-model scores of documents by n-gram counts of all other documents, with backoff.

Counts are kept as one table per n-gram size, partitioned by hash. Documents are dealt into blocks,
and each block's distinct n-grams go to the tables with their counts, are joined there with those
of all other blocks, and come back with the counts found elsewhere. Then every word is scored and
summed per document. A document's own n-grams never count for it, so text unlike any other scores
low, also if it is long.

N-grams travel in sorted order as packed differences of their hashes, and counts come back in the
same order without the n-grams. So a frequent n-gram costs a block one entry, about four bytes.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import NOT_SPACE, blocks, find_words, read_table, utf8

#: Words in the longest n-grams, and what a word's share is multiplied by for each word of context given up.
ORDER, BACKOFF = 3, 0.4
#: Characters in a block of documents, and characters whose n-grams one part of a table counts, on average.
BLOCK_CHARS, TABLE_CHARS = 4_000_000, 8_000_000
#: Bits of a hash beyond those that number the characters: one n-gram in 16,000 at most shares its count.
SPARE_BITS = 14

_COUNTS = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("block", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte position, so that the zeros of small ones lie together and compress."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel().astype(np.int64)


@dataclass
class Grams:
    """All n-grams of one size in a block, sorted: the word each ends with, its number and its document's share.

    ``counts`` has the occurrences of each distinct n-gram.
    """

    ends: np.ndarray
    counts: np.ndarray
    number: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> Grams:
        # A stable sort keeps each document's share of an n-gram together.
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        number = np.cumsum(new) - 1
        new[1:] |= docs[1:] != docs[:-1]
        shares = np.diff(np.flatnonzero(new), append=len(new))
        return cls(ends[order], np.bincount(number), number, np.repeat(shares, shares))

    def in_other_documents(self, elsewhere: np.ndarray) -> np.ndarray:
        """Occurrences of each n-gram outside its document, given those of the distinct ones in other blocks."""
        return (self.counts + elsewhere)[self.number] - self.own


def block_grams(table: pa.Table, order: int, bits: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Words per document of a block, and the hash, last word and document of its n-grams of each size."""
    data, offsets = utf8(table.column("text").combine_chunks())
    n_words, found, begin = np.zeros(len(table), np.int64), defaultdict(list), 0
    for a, b in blocks(offsets):
        words = find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], NOT_SPACE)
        n_words[a:b] = np.diff(words.first)
        for size in range(1, order + 1):
            at, hashes = words.windows(size)
            found[size].append((hashes >> np.uint64(64 - bits), (at + size - 1 + begin).astype(np.int32), (words.text_of[at] + a).astype(np.int32)))
        begin += len(words.hashes)
    none = (np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32))
    return n_words, [tuple(map(np.concatenate, zip(none, *found[size], strict=True))) for size in range(1, order + 1)]


def word_scores(n_words: np.ndarray, grams: list[tuple], elsewhere: list[np.ndarray], words_elsewhere: int) -> np.ndarray:
    """Natural log of the score of every word of a block.

    That is the share of the word after its context in other documents, with the longest context
    after which it occurs there, times BACKOFF for each word of context given up. A word that
    occurs nowhere else scores BACKOFF times one seen once.
    """
    total = int(n_words.sum())
    others = np.repeat(np.maximum(total + words_elsewhere - n_words, 1), n_words)  # words of other documents
    seen = [others]
    for own, found in zip(grams, elsewhere, strict=True):
        g = Grams.of(*own)
        seen.append(np.full(total, -1))
        seen[-1][g.ends] = g.in_other_documents(found)
    scores, penalty = np.full(total, np.nan), np.zeros(total)
    for size in range(len(grams), 0, -1):
        before = others if size == 1 else np.append(-1, seen[size - 1][:-1])
        hit = np.isnan(scores) & (seen[size] > 0)
        scores[hit] = np.log(seen[size][hit] / np.maximum(before, seen[size])[hit]) + penalty[hit]
        penalty += (seen[size] == 0) * np.log(BACKOFF)
    return np.where(np.isnan(scores), penalty - np.log(others), scores)


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score documents (``doc_id``, ``text``) with the n-gram counts of all others.

    Returns per row doc_id, n_words and log_score, the sum over its words. A text without words,
    or null, scores 0. Repeated rows are documents of their own and know each other.
    """
    chars = docs.select(F.sum(F.length("text"))).first()[0] or 0
    n_blocks, parts = 1 + chars // BLOCK_CHARS, 1 + chars // TABLE_CHARS
    bits = min(SPARE_BITS + chars.bit_length(), 63)
    edges = np.array([(p << bits) // parts for p in range(parts + 1)], np.uint64)
    blocked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"),
    )

    def count(key: tuple, table: pa.Table) -> pa.Table:
        n_words, grams = block_grams(table, order, bits)
        # The number of words is the count of the empty n-gram.
        rows = [(0, 0, key[0].as_py(), _pack(np.zeros(1)), _pack(n_words.sum(keepdims=True)))]
        for size, (hashes, _, _) in enumerate(grams, 1):
            keys, counts = np.unique(hashes, return_counts=True)
            cuts = np.searchsorted(keys, edges)
            rows += [
                (size, part, key[0].as_py(), _pack(np.diff(keys[a:b], prepend=edges[part])), _pack(counts[a:b]))
                for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
            ]
        return pa.table(dict(zip(_COUNTS.names, map(list, zip(*rows, strict=True)), strict=True)), schema=_COUNTS)

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(p)) for p in table.column("grams").to_pylist()]
        own = np.concatenate([_unpack(p) for p in table.column("counts").to_pylist()])
        _, number = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(number, own).astype(np.int64)
        elsewhere = np.split(total[number] - own, np.cumsum([len(k) for k in keys])[:-1])
        back = table.set_column(4, "counts", pa.array([_pack(x) for x in elsewhere], pa.binary()))
        return back.set_column(3, "grams", pa.nulls(len(table), pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        n_words, grams = block_grams(table, order, bits)
        found = defaultdict(list)
        for row in answers.sort_by([("size", "ascending"), ("part", "ascending")]).to_pylist():
            found[row["size"]].append(_unpack(row["counts"]))
        elsewhere = [np.concatenate(found[size] or [np.empty(0, np.int64)]) for size in range(1, order + 1)]
        scores = word_scores(n_words, grams, elsewhere, int(found[0][0][0]) if found[0] else 0)
        sums = np.bincount(np.repeat(np.arange(len(table)), n_words), scores, len(table)).astype(float)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": n_words, "log_score": sums})

    kind = "size int, part int, block int, grams binary, counts binary"
    counts = blocked.groupBy("block").applyInArrow(count, kind)
    answers = counts.groupBy("size", "part").applyInArrow(add_up, kind)
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document under the counts of all other documents."""
    return backoff_scores(read_table(spark, tables_dir, "documents")).withColumn(
        "mean_log_score", F.try_divide("log_score", "n_words")
    )
