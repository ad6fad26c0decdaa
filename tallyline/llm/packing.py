"""Packing of tokenised documents into sequences of fixed length, as few as possible.

The plan is made from the histogram of lengths, whose size depends on the capacity and not
on the number of documents (a linear grouping scheme):

1. Large lengths are dealt into groups of equal cardinality and rounded up to the group's
   largest, which leaves few sizes.
2. For these sizes, configurations that fill a sequence best are each used as often as the
   remaining pieces allow.
3. The actual lengths take the places of the rounded ones, which frees some room.
4. Small lengths go, longest first, where they leave the least room.

Sequences that hold the same lengths are planned as one run. Each piece then finds its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.texts import map_texts, read_table, stored
from tallyline.llm.word_ids import WordEncoder

CAPACITY = 4096
END_OF_TEXT = 1
#: Lengths over this share of the capacity are grouped and placed by configurations.
LARGE = 1 / 3
GROUPS = 20
#: Pieces of one length are ranked in so many parts, so that a very common length is no hot key.
PARTS = 64


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT
) -> DataFrame:
    """Token ids of each text and an end id, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length, and ids as little-endian
    unsigned 32-bit numbers. A null or empty text has the end id alone.
    """
    encoder = WordEncoder(tokenizer)
    last = np.uint32(end).tobytes()

    def encode(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        out = defaultdict(list)
        texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
            ids += last
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                cut = ids[at : at + 4 * capacity]
                for name, value in zip(
                    ("doc_id", "piece", "start", "length", "ids"), (doc_id, piece, at // 4, len(cut) // 4, cut), strict=True
                ):
                    out[name].append(value)
        return out

    return map_texts(
        docs.select("doc_id", "text"), encode, "doc_id long, piece int, start long, length long, ids binary"
    )


@dataclass
class Run:
    """``count`` sequences from number ``first`` on that hold pieces of the same lengths.

    ``places`` has (length, rank of the piece in the first sequence, offset).
    """

    first: int
    count: int
    room: int
    places: list[tuple[int, int, int]] = field(default_factory=list)

    def split(self, count: int) -> Run:
        """Keep the first ``count`` sequences and return the others."""
        rest = Run(self.first + count, self.count - count, self.room, [(n, r + count, o) for n, r, o in self.places])
        self.count = count
        return rest


class Plan:
    """Places for all pieces of a length histogram."""

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences = capacity, 0
        self.used: dict[int, int] = defaultdict(int)  # pieces of each length that have a place
        self.by_room: dict[int, list[Run]] = defaultdict(list)
        limit = int(capacity * LARGE)
        self._place_large([(n, c) for n, c in sorted(histogram.items(), reverse=True) if n > limit])
        for length, count in sorted(histogram.items(), reverse=True):
            if length <= limit:
                self._best_fit(length, count)

    def _open(self, count: int) -> Run:
        self.sequences += count
        return Run(self.sequences - count, count, self.capacity)

    def _put(self, run: Run, length: int) -> None:
        """One piece of the length into each sequence of the run."""
        run.places.append((length, self.used[length], self.capacity - run.room))
        self.used[length] += run.count
        run.room -= length

    def _place_large(self, lengths: list[tuple[int, int]]) -> None:
        total = sum(c for _, c in lengths)
        groups: list[list[list[int]]] = [[]]  # of [length, count], longest first
        size = max(1, -(-total // GROUPS))
        for length, count in lengths:
            while count:
                if sum(c for _, c in groups[-1]) == size:
                    groups.append([])
                take = min(count, size - sum(c for _, c in groups[-1]))
                groups[-1].append([length, take])
                count -= take
        left = [sum(c for _, c in g) for g in groups]
        rounded = [g[0][0] if g else 0 for g in groups]
        while any(left):
            chosen = fullest(rounded, left, self.capacity)
            times = min(left[g] // n for g, n in chosen.items())
            for g, n in chosen.items():
                left[g] -= n * times
            self._substitute([groups[g] for g, n in chosen.items() for _ in range(n)], times)

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Fill ``times`` sequences with the next actual lengths of each slot's group."""
        while times:
            # Slots of one group share its next length; each needs ``count`` pieces of it.
            wanted = defaultdict(int)
            for group in slots:
                wanted[id(group)] += 1
            count = min(times, *(max(1, g[0][1] // wanted[id(g)]) for g in slots))
            run = self._open(count)
            for group in slots:
                # At the end of a length, slots of one sequence take different lengths.
                self._put(run, group[0][0])
                group[0][1] -= count
                if not group[0][1]:
                    del group[0]
            self.by_room[run.room].append(run)
            times -= count

    def _best_fit(self, length: int, count: int) -> None:
        for room in range(length, self.capacity):
            runs = self.by_room.get(room)
            while runs and count:
                run = runs.pop()
                each = min(room // length, count)
                if count // each < run.count:
                    runs.append(run.split(count // each))
                for _ in range(each):
                    self._put(run, length)
                count -= run.count * each
                self.by_room[run.room].append(run)
        while count:
            each = min(count, self.capacity // length)
            run = self._open(count // each)
            for _ in range(each):
                self._put(run, length)
            count -= run.count * each
            self.by_room[run.room].append(run)

    def table(self) -> np.ndarray:
        """Rows of (length, first rank, first sequence, offset), sorted; ranks run on within a row."""
        rows = [(n, r, run.first, o) for runs in self.by_room.values() for run in runs for n, r, o in run.places]
        return np.array(sorted(rows), np.int64).reshape(-1, 4)


def fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill the capacity best, with no more than ``left`` of each."""
    item = np.full(capacity + 1, -1)  # the size that first reached each sum
    item[0] = len(sizes)
    for g, (size, n) in enumerate(zip(sizes, left, strict=True)):
        for _ in range(min(n, capacity // size) if size else 0):
            new = np.flatnonzero(item[:-size] >= 0) + size
            item[new[item[new] < 0]] = g
    chosen: dict[int, int] = defaultdict(int)
    at = int(np.flatnonzero(item >= 0)[-1])
    while at:
        chosen[int(item[at])] += 1
        at -= sizes[item[at]]
    return chosen


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (which has ``doc_id``, ``piece`` and ``length``) its place.

    Adds ``sequence_id`` and ``offset``: the pieces of a sequence follow each other from 0
    without gaps. The driver sees counts by length only. ``pieces`` is read twice, so pass
    a stored table.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    counts = np.zeros((capacity + 1, PARTS), np.int64)
    for row in pieces.groupBy("length", "part").count().collect():
        counts[row["length"], row["part"]] = row["count"]
    before = np.cumsum(counts, axis=1) - counts
    plan = Plan({n: int(c) for n, c in enumerate(counts.sum(axis=1)) if c}, capacity).table()
    shift = np.int64(2**48)  # ranks stay below
    keys = plan[:, 0] * shift + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rank = before[length, part] + nth.to_numpy() - 1
        row = plan[np.searchsorted(keys, length.to_numpy() * shift + rank, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 3]})

    ranked = pieces.withColumn("nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    return ranked.withColumn("place", place("length", "part", "nth")).select(
        *[c for c in pieces.columns if c != "part"], "place.sequence_id", "place.offset"
    )


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in the packed sequences."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
