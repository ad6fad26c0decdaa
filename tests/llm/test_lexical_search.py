import math
import re
from collections import Counter

import pytest
from odd_texts import made_up_texts
from pyspark.sql import functions as F

from tallyline.llm import lexical_search
from tallyline.llm.lexical_search import documents_for_items, rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    """Every document scored for every item, term by term."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    found = set()
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            length = 25 + (75 * bag.total() * n_docs) // max(n_words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 8 * length)) for t in terms(text)
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_ranks_equal_scoring_every_document(spark, tmp_path):
    texts = made_up_texts(400)
    docs = list(enumerate(texts))
    # Items share phrases with each other, repeat terms, or have none.
    items = [(i, f"{texts[40 + i]} {texts[60 + i % 3]} One one") for i in range(12)] + [(90, None), (91, " .,"), (92, "neverseen")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = documents_for_items(spark, str(tmp_path)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(docs, items)


@pytest.mark.parametrize("chars", [1, 200])
def test_further_passes_change_nothing(spark, monkeypatch, chars):
    monkeypatch.setattr(lexical_search, "CHARS_PER_PASS", chars * 100)
    monkeypatch.setattr(lexical_search, "TOGETHER", 7)
    docs, items = list(enumerate(made_up_texts(60, seed=8))), list(enumerate(made_up_texts(30, seed=8)[20:]))
    got = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 3
    )
    assert set(map(tuple, got.collect())) == plain(docs, items, 3)


def test_odd_rows(spark):
    docs = [(None, "a b"), (2, "a b"), (2, "a b"), (1, "b b"), (5, None), (6, ""), (3, "c"), (4, "c " * 50)]
    items = [(None, "A"), (7, "b"), (7, "b"), (8, "C c")]
    frames = [spark.createDataFrame(docs, "doc_id int, text string").withColumn("score", F.lit("x")), spark.createDataFrame(items, "item_id int, text string")]
    got = [tuple(r) for r in rank_documents(*frames).collect()]
    distinct = {(i, r, d, s) for i, r, d, s in got}
    assert len(got) == len(distinct) and distinct == plain(docs, [items[0], *items[2:]])
    assert rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert rank_documents(frames[0], frames[1].limit(0)).count() == 0
