"""Benchmark decontamination: find and cut test passages out of training text.

Benchmark items are normalised to words and cut into windows of ten words (an
item with fewer is one window). The distinct windows form a hash set that every
task holds while it scans its documents once; a hash hit is confirmed on the
words themselves. The set goes out in blocks of bounded size, so a benchmark
too large for one block costs further passes and not more memory.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import ALPHANUMERIC, Words, find_words, map_texts, read_table, stored

WINDOW = 10
#: Benchmark windows that one pass over the documents looks for; about 150 bytes each.
WINDOWS_PER_PASS = 500_000


def _phrase(words: Words, begin: int, size: int) -> bytes:
    return b" ".join(
        words.data[a:b].tobytes()
        for a, b in zip(words.starts[begin : begin + size], words.ends[begin : begin + size], strict=True)
    )


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: size, hash, phrase, and the ids of the items that hold them.

    Items without a word or without text have no window.
    """

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        words = find_words(data, offsets, ALPHANUMERIC)
        out = defaultdict(list)
        text_of, counts = words.text_of, np.diff(words.first)
        for size in sorted({min(window, int(n)) for n in counts if n}):
            at, hashes = words.windows(size)
            keep = (counts[text_of[at]] == size) | (size == window)
            for i, h in zip(at[keep].tolist(), hashes[keep].view(np.int64).tolist(), strict=True):
                out["size"].append(size)
                out["hash"].append(h)
                out["phrase"].append(_phrase(words, i, size))
                out["item"].append(str(rows.column("item_id")[int(text_of[i])].as_py()))
        return {k: out[k] for k in ("size", "hash", "phrase", "item")}

    found = map_texts(
        items.select(F.col("item_id").cast("string").alias("item_id"), "text"),
        cut, "size int, hash long, phrase binary, item string",
    )
    return found.groupBy("size", "hash", "phrase").agg(F.collect_set("item").alias("items"))


def _scanner(windows: list):
    """The scan of one pass: adds the hits of ``windows`` to those of earlier passes."""
    phrases: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
    for w in windows:
        phrases[w["hash"]][bytes(w["phrase"])] = w["items"]
    wanted = {
        size: np.unique(np.array([w["hash"] for w in windows if w["size"] == size], np.int64)).view(np.uint64)
        for size in {w["size"] for w in windows}
    }

    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        words = find_words(data, offsets, ALPHANUMERIC)
        hit = np.zeros(len(words.starts) + 1, np.int64)
        text_of = words.text_of
        items = [set(x or ()) for x in rows.column("items").to_pylist()]
        for size, hashes in wanted.items():
            at, found = words.windows(size)
            sorted_hashes = np.sort(hashes)
            near = np.minimum(np.searchsorted(sorted_hashes, found), len(sorted_hashes) - 1)
            for k in np.flatnonzero(sorted_hashes[near] == found).tolist():
                begin = int(at[k])
                holders = phrases[int(found[k : k + 1].view(np.int64)[0])].get(_phrase(words, begin, size))
                if holders is not None:
                    items[text_of[begin]].update(holders)
                    hit[begin] += 1
                    hit[begin + size] -= 1
        covered = np.cumsum(hit[:-1]) > 0
        spans = []
        for d, earlier in enumerate(rows.column("hits").to_pylist()):
            a, b = words.first[d], words.first[d + 1]
            now = np.flatnonzero(covered[a:b])
            spans.append(np.union1d(now, earlier).astype(np.int32) if earlier else now.astype(np.int32))
        return {
            "row": rows.column("row"), "text": rows.column("text"), "n_words": np.diff(words.first),
            "hits": pa.array([s.tolist() for s in spans], pa.list_(pa.int32())), "items": [sorted(x) for x in items],
        }

    return scan


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """Scan whole documents for benchmark windows.

    Takes a ``text`` column and returns every row with its columns in a struct ``row`` and
    ``text``, ``n_words``, ``hits`` (positions of the words inside a benchmark window) and
    ``items`` (ids of the items found, sorted as strings). A null text has no words.
    Repeated rows stay, each with its own result.
    """
    windows = stored(benchmark_windows(items, window))
    passes = -(-windows.count() // per_pass) or 1
    columns = "text string, n_words int, hits array<int>, items array<string>"
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(0).alias("none")])
    out = docs.select(
        row.alias("row"), "text", F.lit(0).alias("n_words"),
        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    schema = f"row {out.schema['row'].dataType.simpleString()}, {columns}"
    for part in range(passes):
        block = windows.where(F.pmod("hash", F.lit(passes)) == part).collect()
        out = map_texts(out, _scanner(block), schema)
        if part + 1 < passes:
            out = stored(out)  # passes in one stage would hold all their windows at the same time
    return out


def cut_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without their benchmark passages, in the columns they came with.

    Cuts each run of hit words with what stands between them. Documents left without any
    word are dropped; documents without a hit stay as they are.
    """
    found = find_benchmark_text(docs, items, window)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    clean = found.where(F.size("hits") == 0)

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        words = find_words(data, offsets, ALPHANUMERIC)
        texts = []
        for d, hits in enumerate(rows.column("hits").to_pylist()):
            hits = np.asarray(hits) + words.first[d]
            runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
            edges = [offsets[d], *(x for r in runs for x in (words.starts[r[0]], words.ends[r[-1]])), offsets[d + 1]]
            texts.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)).decode())
        return {"row": rows.column("row"), "text": texts}

    dirty = found.where((F.size("hits") > 0) & (F.size("hits") < F.col("n_words"))).select("row", "text", "hits")
    schema = f"row {found.schema['row'].dataType.simpleString()}, text string"
    return clean.select(*columns).unionByName(map_texts(dirty, cut, schema).select(*columns))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    found = find_benchmark_text(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
