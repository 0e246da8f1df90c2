"""Recall of the graph search against all inner products, and odd vectors."""

import os

import numpy as np
import pyarrow as pa

from cytospark.llm import vector_search
from cytospark.llm.vector_search import nearest, nearest_embeddings


def recall(got, ids, vectors, asked, k=20):
    """Share of the truly nearest found; also checks order, scores and ranks."""
    rows = {i: [] for i in asked}
    for r in got:
        rows[r.query_id].append(r)
    hits = 0
    place = {v: i for i, v in enumerate(ids)}
    for q, found in rows.items():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, min(k, len(ids) - 1) + 1))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        scores = vectors @ vectors[place[q]]
        assert all(abs(r.score - scores[place[r.vec_id]]) < 1e-9 and r.vec_id != q for r in found)
        scores[place[q]] = -np.inf
        hits += len({r.vec_id for r in found} & set(np.array(ids)[np.lexsort((ids, -scores))[:k]].tolist()))
    return hits / sum(map(len, rows.values()))


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    assert recall(nearest_embeddings(spark, folder).collect(), ids, vectors, [i for i in ids if i % 20 == 0]) >= 0.95


def test_copies_lengths_and_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (900, 16)) * rng.uniform(0.1, 3, (900, 1))
    vectors[:300] = vectors[0]
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, rank int")
    for held in (1, 2, 9):  # graphs that a task may hold
        room = held * 100 * (12 * 16 + 4 * vector_search.LINKS + 32)
        got = nearest(docs, docs.where("vec_id % 30 = 0"), shard_rows=100, task_bytes=room).collect()
        assert recall(got, list(range(900)), vectors, range(0, 900, 30)) >= 0.95


def test_queries_stream_past_graphs():
    rng = np.random.default_rng(2)
    taken = []

    def vectors(shard):
        columns = [pa.array(np.arange(50) + 50 * shard), vector_search._lists(rng.normal(0, 1, (50, 4)), pa.float64())]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(np.full(50, x)) for x in (4, shard))], ["vec_id", "embedding", "length", "shard"])

    graphs = list(vector_search._build_graphs(vectors(shard) for shard in range(4)))
    assert [g.num_rows for g in graphs] == [50] * 4

    def batches():  # two tasks, each with two graphs and then three batches of queries
        for n in range(10):
            taken.append(n)
            task, step = divmod(n, 5)
            rows = graphs[2 * task + step] if step < 2 else graphs[0]
            flags = {"task": task, "is_query": step >= 2}
            yield pa.RecordBatch.from_pydict({c: rows.column(c) for c in rows.schema.names} | {k: pa.array([v] * 50) for k, v in flags.items()})

    seen = [(len(taken), out.num_rows) for out in vector_search._search_graphs(5, 64)(batches())]
    assert seen == [(n, 250) for n in (3, 4, 5, 8, 9, 10)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0, 1.0]), (None, [9.0, 9.0]), (9, [1.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest(docs, docs).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 8, 1.0), (1, 1, 8, 2.0), (1, 2, 0, 1.0), (8, 1, 1, 2.0), (8, 2, 0, 1.0)]
    assert nearest(docs.limit(0), docs.limit(0)).count() == 0
