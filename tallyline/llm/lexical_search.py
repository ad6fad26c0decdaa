"""Documents ranked for many word queries at once, sharing what the queries have in common.

Queries (items) of one subject repeat each other's terms. The terms of each item are put in one
order, and runs that several items share are found by pairing neighbours again and again. Each
such pair is a node of a graph: the sum of its two parts. A task weighs every term in every
document once, adds up each shared node once, and sums the nodes of each item. Only each item's
best documents leave a task.

Items go out in groups of bounded size, so many items cost further passes and not more memory.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row
from pyspark.sql.window import Window

from tallyline.llm.texts import ALPHANUMERIC, Words, blocks, find_words, read_table, utf8
from tallyline.llm.totals import array_totals

#: Characters of items that one pass over the documents answers, and documents weighed together.
CHARS_PER_PASS, TOGETHER = 100_000, 256


@dataclass
class QueryGraph:
    """Items as sums over shared nodes. Nodes below ``len(terms)`` are terms, in hash order.

    ``levels`` are arrays of (node, part, part), each level built from those before it; ``nodes``
    has the nodes of all items one after the other, beginning at ``first``.
    """

    terms: np.ndarray
    levels: list[np.ndarray]
    nodes: np.ndarray
    first: np.ndarray
    size: int


def shared_terms(items: list[np.ndarray]) -> QueryGraph:
    """The graph of items given as the hashes of their terms, repeats included; none is empty."""
    terms, numbers = np.unique(np.concatenate(items), return_inverse=True)
    ends = np.cumsum([len(x) for x in items])
    lists = [x.tolist() for x in np.split(numbers, ends[:-1])]
    frequency = Counter(t for own in lists for t in set(own))
    # Terms of many items come first, so that items with common terms have common neighbours.
    lists = [sorted(own, key=lambda t: (-frequency[t], t)) for own in lists]
    levels, size = [], len(terms)
    while True:
        pairs = Counter(pair for own in lists for pair in set(pairwise(own)))
        named: dict[tuple[int, int], int] = {}
        for k, own in enumerate(lists):
            at, new = 0, []
            while at < len(own):
                pair = tuple(own[at : at + 2])
                if len(pair) == 2 and pairs[pair] > 1:
                    new.append(named.setdefault(pair, size + len(named)))
                    at += 2
                else:
                    new.append(own[at])
                    at += 1
            lists[k] = new
        if not named:
            break
        levels.append(np.array([(node, *pair) for pair, node in named.items()]))
        size += len(named)
    first = np.cumsum([0, *(len(own) for own in lists)])[:-1]
    return QueryGraph(terms, levels, np.concatenate(lists).astype(np.int64), first, size)


def _postings(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term number, occurrences) of the given terms in each text, by text."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = terms[at] == words.hashes
    found, counts = np.unique(words.text_of[hit] * len(terms) + at[hit], return_counts=True)
    return found // len(terms), found % len(terms), counts


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for a, b in blocks(offsets):
            yield batch.slice(a, b - a), find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)


def corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, list[int]]:
    """Documents with a word, words in all of them, and the number of documents with each term."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(len(terms) + 2, np.int64)
        for _, words in _texts([batch]):
            _, term, _ = _postings(words, terms)
            totals[:-2] += np.bincount(term, minlength=len(terms))
            totals[-2:] += np.count_nonzero(np.diff(words.first)), len(words.hashes)
        return totals

    *holders, n_docs, n_words = array_totals(docs.select("text"), count) or [0] * (len(terms) + 2)
    return n_docs, n_words, holders


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _ranked(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """(item, doc_id, score): for each of ``items``, at least its k best documents."""
    texts = pa.array([i["text"] for i in items], pa.string())
    words = find_words(*utf8(texts), ALPHANUMERIC)
    with_words = np.flatnonzero(np.diff(words.first))
    names = [items[i]["item"] for i in with_words]
    schema = "item string, doc_id long, score long"
    if not names:
        return docs.sparkSession.createDataFrame([], schema)
    graph = shared_terms([words.hashes[words.first[i] : words.first[i + 1]] for i in with_words])
    n_docs, n_words, holders = corpus_counts(docs, graph.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, found = np.zeros((len(names), k), np.int64), np.zeros((len(names), k), np.int64)
        for rows, words in _texts(batches):
            ids = rows.column("doc_id").to_numpy()
            # Python's numbers don't overflow, however large the corpus is.
            lengths = np.array([25 + 75 * n * n_docs // max(n_words, 1) for n in np.diff(words.first).tolist()])
            text, term, times = _postings(words, graph.terms)
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[text]))
            for a in range(0, len(ids), TOGETHER):
                own = slice(*np.searchsorted(text, (a, a + TOGETHER)))
                sums = np.zeros((graph.size, min(TOGETHER, len(ids) - a)), np.int64)
                sums[term[own], text[own] - a] = value[own]
                for level in graph.levels:
                    sums[level[:, 0]] = sums[level[:, 1]] + sums[level[:, 2]]
                new = np.add.reduceat(sums[graph.nodes], graph.first, axis=0)
                better = np.flatnonzero((new.max(axis=1) >= scores[:, -1]) & (new.max(axis=1) > 0))
                here = np.broadcast_to(ids[a : a + TOGETHER], (len(better), new.shape[1]))
                scores[better], found[better] = _best(
                    np.hstack((scores[better], new[better])), np.hstack((found[better], here)), k
                )
        item, place = np.nonzero(scores)
        yield pa.record_batch(
            [pa.array([names[i] for i in item], pa.string()), pa.array(found[item, place]), pa.array(scores[item, place])],
            ["item", "doc_id", "score"],
        )

    return docs.dropna(subset=["doc_id"]).select("doc_id", "text").mapInArrow(rank, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each item's text: item_id, rank, doc_id, score.

    A term counts more the fewer documents hold it, the more often a document has it and the
    shorter the document is; a term that an item repeats counts as often. Documents without any
    of the terms, or whose terms weigh nothing, are not listed. Equal scores go to the smaller doc_id.
    Null texts have no terms. Documents without doc_id count as part of the corpus, but are not
    listed; repeated ones are, each time. Items are told apart by item_id, which can be null; of
    several texts under one item_id, the first in their order counts.
    """
    kind = items.schema["item_id"].dataType
    items = items.groupBy(F.col("item_id").cast("string").alias("item")).agg(F.min("text").alias("text"))
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).collect()
        ranked = _ranked(docs, own, k)
        found = ranked if found is None else found.unionByName(ranked)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").cast(kind).alias("item_id"), "rank", "doc_id", "score"
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
