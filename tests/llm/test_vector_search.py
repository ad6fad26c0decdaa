import numpy as np
import pytest

from tallyline.llm import vector_search
from tallyline.llm.vector_search import nearest_embeddings, nearest_vectors


def plain(queries, vectors, k):
    found = set()
    for query_id, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, x, strict=True)), vec_id) for vec_id, x in vectors if vec_id != query_id)
        found |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scored[:k], 1)}
    return found


def test_query_of_embeddings(spark, tmp_path):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.1 * rng.normal(size=8)).tolist()) for i in range(600)]
    rows[7], rows[150] = (7, None), (150, [None] + [0.5] * 7)
    rows[8], rows[100] = (8, [float("nan")] + [0.5] * 7), (100, [float("inf")] * 8)
    rows[51:60] = [(i, rows[50][1]) for i in range(51, 60)]  # ties
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = [(i, [int(np.floor(np.float64(np.float32(c)) * 256)) for c in v]) for i, v in rows if i not in (7, 8, 100, 150)]
    got = nearest_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 50 and set(map(tuple, got)) == plain([r for r in whole if r[0] % 50 == 0], whole, 5)


@pytest.mark.parametrize("largest", [3, 2**28])
def test_many_blocks_and_shards(spark, monkeypatch, largest):
    for name, size in (("BLOCK", 4), ("SHARD", 90), ("TOGETHER", 9)):
        monkeypatch.setattr(vector_search, name, size)
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-largest, largest, 3).tolist()) for i in range(300)]
    queries = [(1000 + i, rng.integers(-largest, largest, 3).tolist()) for i in range(20)] + vectors[:5]
    frames = [spark.createDataFrame(x, "vec_id int, x array<long>") for x in (queries, vectors)]
    assert set(map(tuple, nearest_vectors(*frames, 7).collect())) == plain(queries, vectors, 7)


def test_blocks_are_skipped_when_vectors_lie_in_groups():
    rng = np.random.default_rng(3)
    x = (1000 * np.eye(16, dtype=int)[rng.integers(0, 16, 4096)] + rng.integers(0, 20, (4096, 16))).astype(np.int64)
    ordered = x[vector_search.side_by_side(x)]
    starts = np.arange(0, len(x), vector_search.BLOCK)
    high = np.maximum.reduceat(ordered, starts)
    assert (high[:, 0] > 500).mean() < 0.25


def test_few_and_odd_rows(spark):
    rows = [(1, [1, 0]), (2, [0, 1]), (2, [0, 1]), (None, [5, 5])]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>")
    got = sorted(map(tuple, nearest_vectors(df.where("vec_id = 1 OR vec_id IS NULL"), df, 5).collect()))
    assert got == [(1, 1, 2, 0), (1, 2, 2, 0)]
    assert nearest_vectors(df.limit(0), df, 5).count() == nearest_vectors(df, df.limit(0), 5).count() == 0
