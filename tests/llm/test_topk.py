import random

from realign.llm import topk

SCHEMA = "vec_id long, v array<long>, near string"


def test_neighbours_equal_brute_force(spark):
    pick = random.Random(1)
    rows = {i: [pick.randint(-3, 3) for _ in range(4)] for i in range(120)}
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + [(3, rows[3], "x"), (None, [1] * 4, "x"), (500, None, "x")], SCHEMA)
    found = topk.nearest(vectors, "vec_id % 10 = 0", k=5, pivots=3, query_block=5, row_block=25).collect()
    want = []
    for q in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == want


def test_few_rows_and_lengths(spark):
    vectors = spark.createDataFrame([(0, [1, 2], ""), (1, [3, 4], ""), (2, [1], "")], SCHEMA)
    assert sorted(map(tuple, topk.nearest(vectors, "true").collect())) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert topk.nearest(vectors.limit(0), "true").count() == 0
