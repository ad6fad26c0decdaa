import math
import random
import re
from collections import Counter

import pytest
from odd_texts import made_up_texts

from tallyline.llm import lm_scoring


def brute_force(texts, order):
    documents = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    bags = [Counter(tuple(d[i : i + n]) for n in range(order + 1) for i in range(len(d) - n + (n > 0))) for d in documents]
    total = sum(bags, Counter())

    def log_score(words, own, i, n):
        gram = tuple(words[i - n + 1 : i + 1])
        if not n:
            return -math.log(max(total[()] - own[()], 1))
        if i + 1 < n:
            return log_score(words, own, i, n - 1)
        if seen := total[gram] - own[gram]:
            return math.log(seen / (total[gram[:-1]] - own[gram[:-1]]))
        return math.log(0.4) + log_score(words, own, i, n - 1)

    return [(len(d), sum(log_score(d, own, i, order) for i in range(len(d)))) for d, own in zip(documents, bags, strict=True)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force_over_several_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BLOCK_CHARS", 5_000)
    monkeypatch.setattr(lm_scoring, "TABLE_CHARS", 9_000)
    texts = made_up_texts(150)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    got = {r["doc_id"]: r for r in lm_scoring.backoff_scores(docs, order).collect()}
    for i, (n_words, log_score) in enumerate(brute_force(texts, order)):
        assert got[i]["n_words"] == n_words
        assert got[i]["log_score"] == pytest.approx(log_score)


def test_only_other_documents_count(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c d"), (3, "x x x")], "doc_id long, text string")
    got = {r["doc_id"]: r["log_score"] for r in lm_scoring.backoff_scores(docs).collect()}
    # a: 1 of 7 words of others; b always follows it there, and c follows both.
    assert got[1] == pytest.approx(math.log(1 / 7))
    assert got[2] == pytest.approx(math.log(1 / 6 * 0.4**3 / 6))
    assert got[3] == pytest.approx(math.log(0.4 / 7 * 0.4**2 / 7 * 0.4**3 / 7))


def test_random_letters_rank_below_prose(spark):
    # Made-up prose of common phrases, and strings of random letters, which nothing repeats.
    rng = random.Random(6)
    phrases = ["the cat sat", "on the mat", "and then it", "went to sleep", "in the sun", "all day long"]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(60)]
    texts += [" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(200)) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranked = sorted(lm_scoring.backoff_scores(docs).collect(), key=lambda r: r["log_score"] / r["n_words"])
    assert {r["doc_id"] for r in ranked[:5]} == set(range(60, 65))


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    got = lm_scoring.backoff_scores(docs).collect()
    assert sorted((r["n_words"], round(r["log_score"], 9)) for r in got) == [(0, 0), (0, 0), (2, round(math.log(1 / 2), 9)), (2, round(math.log(1 / 2), 9))]
    assert lm_scoring.backoff_scores(docs.where("doc_id < 3")).count() == 2
    assert lm_scoring.backoff_scores(docs.limit(0)).count() == 0
