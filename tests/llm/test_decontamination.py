import re

import pytest
from odd_texts import made_up_texts

from tallyline.llm.decontamination import cut_benchmark_text, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(10, len(own))
        for j in range(len(own) - size + 1) if own else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[j : j + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [1_000_000, 40])
def test_hits_equal_brute_force_in_one_pass_or_several(spark, per_pass):
    texts = made_up_texts(120)
    items = [(i * 7, t) for i, t in enumerate(made_up_texts(60)) if i % 3 == 0] + [(0, "A, B!"), (5, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["row"]["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in find_benchmark_text(docs, benchmark, per_pass=per_pass).collect()}
    assert got == {i: brute_force(t, items) for i, t in enumerate(texts)}


def test_cut_removes_passages_and_nothing_else(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"Before. {passage.upper()}! After, é."), (2, "Clean text."), (3, passage), (4, None), (5, ""),
        (6, f"{passage} x {passage}"), (6, f"{passage} x {passage}"),
    ]
    docs = spark.createDataFrame(rows, "row long, text string")
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    got = sorted(map(tuple, cut_benchmark_text(docs, items).collect()))
    assert got == sorted([(1, "Before. ! After, é."), (2, "Clean text."), (4, None), (5, ""), (6, " x "), (6, " x ")])
    assert cut_benchmark_text(docs, items.limit(0)).count() == len(rows)
    assert cut_benchmark_text(docs.limit(0), items).count() == 0
