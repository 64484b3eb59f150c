"""The search gives the same as comparing every query with every vector."""

import numpy as np

from kassa.llm import vector_search


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 300)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (900, 8)) + draw.integers(-2, 3, (900, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(950, None, "x"), (1000, [], "x"), (1050, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x"),
           (1100, [None] * 8, "x"), (1150, [float("inf")] * 8, "x"), (1200, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 900, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)]
    for per_pass in (65_536, 7):
        monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", per_pass)
        assert sorted(map(tuple, vector_search.nearest(frame, "vec_id % 50 = 0").collect())) == want
    assert vector_search.nearest(frame.limit(0), "vec_id % 50 = 0").count() == 0
