"""Words and word-window hashes of many texts at once, with numpy.

Spark hands Python tasks Arrow batches whose text column is one UTF-8 buffer.
The functions here find words and hash them with array operations over that
buffer, so no Python object is made per word. Work goes in blocks of bounded
bytes; a single text longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.session import shared_dir

BLOCK_BYTES = 1_000_000

_ascii = np.arange(256)
#: Bytes that belong to words when words are separated by white space only.
NOT_SPACE = ~np.isin(_ascii, list(b" \t\n\x0b\f\r"))
#: Bytes of ASCII digits and lower-case letters, and of every non-ASCII character.
ALPHANUMERIC = (
    ((_ascii >= 0x30) & (_ascii <= 0x39)) | ((_ascii >= 0x61) & (_ascii <= 0x7A)) | (_ascii >= 0x80)
)
_LOWER = np.where((_ascii >= 0x41) & (_ascii <= 0x5A), _ascii + 32, _ascii).astype(np.uint8)

# One fixed random 64-bit value per byte, and an odd base with its inverse modulo 2^64.
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder, by its name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of the hash base and its inverse, extended when a longer block comes."""

    size = 0

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > cls.size:
            cls.size = max(n, BLOCK_BYTES)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(_INVERSE, cls.size)
        return cls.up[:n], cls.down[:n]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (splitmix64)."""
    z = values + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, where there are so many."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _PowerTables.upto(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up)))
    return (sums[size:] - sums[:n]) * down[:n]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data`` and a hash each.

    ``first[d]:first[d + 1]`` are the words of text d, ``offsets`` the texts' byte ranges.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + self.hashes[k : k + n]
        left = np.repeat(self.first[1:], np.diff(self.first))[:n] - np.arange(n)
        at = np.flatnonzero(left >= size)
        return at, mix(total[at], size)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[d]:offsets[d + 1]]``, A-Z lower-cased."""
    data = _LOWER[data]
    inside = word_bytes[data]
    n = len(data)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a text's first byte follows nothing
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    after[offsets] = False  # nor does its last byte precede anything
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    if len(starts):
        up, down = _PowerTables.upto(n)
        sums = np.add.reduceat(np.where(inside, _BYTE_VALUES[data] * up, np.uint64(0)), starts)
        hashes = mix(sums * down[starts])
    else:
        hashes = np.empty(0, np.uint64)
    return Words(data, offsets, starts, ends, first, hashes)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte buffer and the offsets of the texts in it; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together, or one longer text."""
    begin, n = 0, len(offsets) - 1
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, min(end, n)
        begin = end


def _as_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the checkpoint folder that all executors share."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict],
    schema: str,
    text: str = "text",
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``work(rows, data, offsets)`` over blocks of rows; it returns the columns of ``schema``.

    ``data`` and ``offsets`` are the UTF-8 texts of the block's rows, ``limit`` bytes at most or one text.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            for a, b in blocks(offsets, limit):
                columns = work(
                    batch.slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                )
                yield pa.record_batch([_as_array(columns[f.name], f.type) for f in target], schema=target)

    return docs.mapInArrow(run, schema)
