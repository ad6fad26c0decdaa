import os
import random
from collections import Counter

import numpy as np
import pytest
from odd_texts import made_up_texts

from tallyline.llm import suffix_dedup
from tallyline.llm.suffix_dedup import common_prefixes, documents_without_repeats, heads, remove_repeats, suffix_array
from tallyline.llm.texts import byte_hashes


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), len(d), sum(gone), spans))
    return out


def test_suffix_array_and_common_prefixes():
    rng = random.Random(2)
    for _ in range(60):
        texts = [bytes(rng.choices(b"\x00ab", k=rng.randint(1, 40))) * rng.randint(1, 3) for _ in range(rng.randint(1, 6))]
        head, offsets = heads(texts)
        order = suffix_array(head)
        where = {int(a) + k: t[k:] for a, t in zip(offsets, texts, strict=False) for k in range(len(t) + 1)}
        assert sorted(order.tolist()) == sorted(where)
        assert [where[i] for i in order.tolist()] == sorted(where.values())
        shared = common_prefixes(head, order, offsets, np.array([len(t) for t in texts]), 30)
        for a, b in zip(order.tolist(), order.tolist()[1:], strict=False):
            same = len(os.path.commonprefix([where[a], where[b]]))
            assert shared[b] == min(same, 30)


@pytest.mark.parametrize("per_shard", [4000, 100])
def test_removed_bytes_equal_brute_force_in_few_shards_and_many(spark, monkeypatch, per_shard):
    monkeypatch.setattr(suffix_dedup, "SHARD_CHUNKS", per_shard)
    monkeypatch.setattr(suffix_dedup, "LONGEST_RUN", 50)
    texts = made_up_texts(220, copies=0.6)
    texts += ["ab" * 60, "q" + "abc" * 40 + "r", "é" * 90, "\x00" * 80, texts[-1], texts[-1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs, length=40, gram=8).collect()}
    for i, row in enumerate(brute_force(texts, 40)):
        assert (bytes(got[i][0]), *got[i][1:]) == row, i


def test_shards_of_long_chunks_stay_small(spark, monkeypatch, tmp_path):
    search_shard = suffix_dedup._search_shard

    def noting_sizes(length):
        search = search_shard(length)

        def search_and_note(table):
            size = sum(map(len, table.column("text").to_pylist()))
            (tmp_path / f"{os.getpid()}-{random.random()}").write_text(str(size))
            return search(table)

        return search_and_note

    monkeypatch.setattr(suffix_dedup, "_search_shard", noting_sizes)
    monkeypatch.setattr(suffix_dedup, "SHARD_CHUNKS", 20)
    # Made-up texts of random letters. All hold one string of low hash, again and again, so all their starts share a key.
    letters = np.random.default_rng(3).integers(97, 123, 1_000_000, dtype=np.uint8)
    at = int(byte_hashes(letters, suffix_dedup.GRAM).argmin())
    common, fill = letters[at : at + suffix_dedup.GRAM].tobytes().decode(), letters.tobytes().decode()
    texts = ["".join(common + fill[200 * k : 200 * k + 200] for k in range(9 * i, 9 * i + 9)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["n_removed"] for r in remove_repeats(docs).collect()} == {0}
    sizes = [int(p.read_text()) for p in tmp_path.iterdir()]
    assert sum(sizes) > 100_000 and max(sizes) < 30_000


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 399), (2, None), (3, "ab" * 250), (3, "ab" * 250), (4, "")], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(docs).collect())
    assert got == [(1, 399, 0, 0), (2, 0, 0, 0), (3, 500, 500, 1), (3, 500, 500, 1), (4, 0, 0, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents_come_with_the_text_that_is_left(spark, tmp_path):
    # Made-up texts, of which two share a passage.
    shared = "".join(chr(0x4E00 + i) for i in range(200))
    rows = [(1, "before " + shared + " after"), (2, chr(0xE9) + shared + "!"), (3, "alone"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["text"] for r in documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {1: "before  after", 2: chr(0xE9) + "!", 3: "alone", 4: ""}
