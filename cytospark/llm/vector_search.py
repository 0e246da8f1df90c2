"""Nearest vectors by inner product, over pruned neighbour graphs.

Rows are dealt at random into shards of bounded size. Each shard links every vector to a few others:
a greedy search for the vector proposes neighbours, and pruning keeps those that no kept neighbour is
clearly closer to, which leaves links in every direction. The graphs are written down once. A query
walks each shard's graph from a fixed start, always on from the best vectors seen, and the shards'
best rows are merged.

A searching task holds as many graphs as fit in ``TASK_BYTES``, and queries stream past them. So each
query is sent once to a whole group of graphs. In return a group is searched by several tasks, each
with a share of the queries; there are about as many tasks as graphs.

Vectors get one more coordinate that makes all of them equally long; the largest inner product is
then the smallest distance, whatever the lengths were. Equal vectors are one point of the graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.tables import read_table, saved

SHARD_ROWS = 16_384
#: Memory for the graphs of one searching task.
TASK_BYTES = 256 << 20
LINKS = 32
#: A candidate is dropped if a kept neighbour is this much closer to it (squared) than the vector itself.
RELAX = 1.2
BEAM = 64
SEARCH_BEAM = 160


def _search(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for many queries at once: the ``beam`` nearest points met, and their distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    best = np.full((n, beam), -1)
    away = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    met = np.zeros((n, len(points) + 1), bool)
    best[:, 0], done[:, 0], met[:, start] = start, False, True
    met[:, -1] = True  # where missing links lead
    away[:, 0] = 1 - queries @ points[start]
    active = np.arange(n)
    while len(active):
        step = np.argmin(np.where(done[active], np.inf, away[active]), 1)
        done[active, step] = True
        near = links[best[active, step]]
        new = ~met[active[:, None], near]
        met[active[:, None], near] = True
        far = np.full(near.shape, np.inf, np.float32)
        who, which = np.nonzero(new)
        far[who, which] = 1 - np.einsum("ij,ij->i", points[near[who, which]], queries[active[who]])
        all_away = np.concatenate((away[active], far), 1)
        keep = np.argpartition(all_away, beam - 1, 1)[:, :beam]
        line = rows[: len(active)]
        away[active] = all_away[line, keep]
        best[active] = np.concatenate((best[active], near), 1)[line, keep]
        done[active] = np.concatenate((done[active], ~new), 1)[line, keep]
        active = active[(~done[active]).any(1)]
    return best, away


def _pruned(points: np.ndarray, who: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Choose up to ``LINKS`` of the proposed neighbours ``near`` (-1: none) for each of ``who``."""
    order = np.argsort(near, 1)
    near = np.take_along_axis(near, order, 1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == who[:, None]] = -1
    them = points[near]
    away = np.where(near < 0, np.inf, 1 - np.einsum("ijk,ik->ij", them, points[who]))
    out = np.full((len(who), LINKS), -1)
    rows = np.arange(len(who))
    for i in range(LINKS):
        pick = np.argmin(away, 1)
        open_ = np.isfinite(away[rows, pick])
        if not open_.any():
            break
        out[open_, i] = near[rows, pick][open_]
        between = 1 - np.einsum("ijk,ik->ij", them, them[rows, pick])
        away[open_[:, None] & (RELAX * between <= away)] = np.inf
        away[rows, pick] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """Links of every point (``len(points)``: none) and the point where searches start."""
    n = len(points)
    rng = np.random.default_rng(seed)
    start = int(np.argmax(points @ points.mean(0)))
    links = np.full((n, LINKS), n)
    order = np.concatenate(([start], rng.permutation(np.delete(np.arange(n), start))))
    at, size = 1, 1
    while at < n:  # each batch is linked to all points before it
        batch = order[at : at + size]
        found, _ = _search(points, links, start, points[batch], BEAM)
        links[batch] = np.where((chosen := _pruned(points, batch, found)) < 0, n, chosen)
        # Links go both ways; who has too many chooses anew.
        here, there = np.repeat(batch, LINKS), links[batch].ravel()
        here, there = here[there < n], there[there < n]
        by = np.argsort(there, kind="stable")
        there, here = there[by], here[by]
        who, first, count = np.unique(there, return_index=True, return_counts=True)
        nth = np.arange(len(there)) - np.repeat(first, count)
        for lo in range(0, nth.max(initial=-1) + 1, LINKS):
            some = (nth >= lo) & (nth < lo + LINKS)
            more = np.full((len(who), LINKS), -1)
            more[np.searchsorted(who, there[some]), nth[some] - lo] = here[some]
            rows = np.flatnonzero((more >= 0).any(1))
            old = links[who[rows]]
            both = np.concatenate((np.where(old == n, -1, old), more[rows]), 1)
            for part in np.array_split(np.arange(len(rows)), len(rows) // 2048 + 1):
                chosen = _pruned(points, who[rows[part]], both[part])
                links[who[rows[part]]] = np.where(chosen < 0, n, chosen)
        at, size = at + len(batch), min(2 * size, 1024, max(64, at // 8))
    return links, start


_GRAPHS = pa.schema(
    [("length", pa.int32()), ("shard", pa.int32()), ("point", pa.int32()), ("is_start", pa.bool_())]
    + [("ids", pa.list_(pa.int64())), ("embedding", pa.list_(pa.float64())), ("links", pa.list_(pa.int32()))]
)

_GRAPH_TYPES = "length int, shard int, point int, is_start boolean, ids array<long>, embedding array<double>, links array<int>"


def _runs(batch: pa.RecordBatch, *keys: str) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """The stretches of rows with equal ``keys``."""
    values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in keys])
    cuts = np.flatnonzero((np.diff(values, axis=0) != 0).any(1)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(values)], strict=True) if len(values) else ():
        yield tuple(values[lo].tolist()), batch.slice(lo, hi - lo)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _lists(rows: np.ndarray, item: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), item))


def _even(points: np.ndarray) -> np.ndarray:
    """``points`` with a further coordinate that makes all of them one long."""
    squares = (points**2).sum(1)
    most = squares.max()
    return (np.column_stack((points, np.sqrt(np.maximum(most - squares, 0)))) / np.sqrt(most)).astype(np.float32)


def _graph_rows(key: tuple[int, int], ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A shard's graph: a row for each distinct vector, with the ids that have it, smallest first."""
    order = np.argsort(ids, kind="stable")
    points, copy_of = np.unique(vectors[order], axis=0, return_inverse=True)
    owners = ids[order][np.argsort(copy_of.ravel(), kind="stable")]
    at = np.concatenate(([0], np.cumsum(np.bincount(copy_of.ravel())))).astype(np.int32)
    links, start = build_graph(_even(points))
    n = np.arange(len(points), dtype=np.int32)
    keys = [pa.array(np.full(len(n), k, np.int32)) for k in key]
    columns = [*keys, pa.array(n), pa.array(n == start), pa.ListArray.from_arrays(at, pa.array(owners)), _lists(points, pa.float64())]
    graph = pa.RecordBatch.from_arrays([*columns, _lists(links, pa.int32())], schema=_GRAPHS)
    yield from (graph.slice(lo, 2048) for lo in range(0, len(n), 2048))


def _build_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Graphs of shards whose vectors come one shard after another."""
    at, parts = (0, 0), []
    for batch in batches:
        for key, run in _runs(batch, "length", "shard"):
            if parts and key != at:
                yield from _graph_rows(at, *map(np.concatenate, zip(*parts, strict=True)))
                parts = []
            at = key
            parts.append((run.column("vec_id").to_numpy().copy(), _matrix(run.column("embedding")).copy()))
    if parts:
        yield from _graph_rows(at, *map(np.concatenate, zip(*parts, strict=True)))


class _Graph:
    """A shard's graph, put together from its rows."""

    def __init__(self, rows: pa.Table) -> None:
        ids, self.points = rows["ids"].combine_chunks(), _matrix(rows["embedding"].combine_chunks())
        self.ids, self.count = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        self.first = np.cumsum(self.count) - self.count
        self.even, self.links = _even(self.points), _matrix(rows["links"].combine_chunks())
        self.start = int(np.argmax(rows["is_start"].to_numpy()))

    def best(self, asked: np.ndarray, queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to ``k`` rows for each query: the query's place in ``asked``, the row's id and the score."""
        wanted = np.column_stack((queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries)))).astype(np.float32)
        found, _ = _search(self.even, self.links, self.start, wanted, max(beam, k + 1))
        out = []
        for q, near in enumerate(found):
            near = near[near >= 0]
            scores = self.points[near] @ queries[q]
            # No more than k + 1 copies of a point can be among the k best rows.
            taken = np.concatenate([self.ids[self.first[p] : self.first[p] + min(self.count[p], k + 1)] for p in near])
            score = np.repeat(scores, np.minimum(self.count[near], k + 1))
            other = taken != asked[q]
            taken, score = taken[other], score[other]
            top = np.lexsort((taken, -score))[:k]
            out.append((np.full(len(top), q), taken[top], score[top]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))


def _search_graphs(k: int, beam: int):
    """The ``k`` best rows of a group of graphs for each query. The graphs come before the queries."""

    def answers(graphs: list[_Graph], run: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lo in range(0, len(run) if graphs else 0, 1024):
            part = run.slice(lo, 1024)
            asked, queries = part.column("ids").flatten().to_numpy(), _matrix(part.column("embedding"))
            found = [g.best(asked, queries, k, beam) for g in graphs]
            q, ids, score = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((ids, -score, q))
            q, ids, score = q[order], ids[order], score[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            yield pa.RecordBatch.from_arrays([pa.array(asked[q[keep]]), pa.array(ids[keep]), pa.array(score[keep])], ["query_id", "vec_id", "score"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, graph_at = None, None
        graphs: list[_Graph] = []
        rows: list[pa.RecordBatch] = []
        for batch in batches:
            for (*task, asks, shard), run in _runs(batch, "length", "task", "is_query", "shard"):
                if rows and (task != at or shard != graph_at or asks):
                    graphs.append(_Graph(pa.Table.from_batches(rows)))
                    rows = []
                if task != at:
                    at, graphs = task, []
                if asks:
                    yield from answers(graphs, run)
                else:
                    graph_at = shard
                    rows.append(run)

    return work


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS, beam: int = SEARCH_BEAM, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, best first
    and equal scores by the smaller id; a query doesn't find the row with its own id. All rows are
    indexed and the search is approximate. Vectors that are null, empty, all zeros or hold nulls,
    NaN or infinity take no part, nor do rows without an id. Vectors are compared with those of the
    same length. With fewer rows than ``k`` all are returned. A row of ``vectors`` that repeats an
    id is a row of its own; of queries with the same id one is answered. Other columns are not read.
    """
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    columns = "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    vectors, queries = (df.select(*columns).withColumn("vec_id", F.col("vec_id").cast("long")).where(usable) for df in (vectors, queries))
    length = F.size("embedding").alias("length")
    size = vectors.agg(F.count("*"), F.coalesce(F.max(length), F.lit(1))).first()
    shards = max(1, -(-size[0] // shard_rows))
    held = max(1, min(shards, task_bytes // (shard_rows * (12 * size[1] + 4 * LINKS + 32))))
    groups = -(-shards // held)

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    dealt = vectors.select("vec_id", "embedding", length, shard).repartitionById(shards, F.col("shard"))
    graphs = saved(dealt.sortWithinPartitions("length", "shard").mapInArrow(_build_graphs, _GRAPH_TYPES), "vector-graphs")

    # Task number: the group of graphs, then the share of the queries.
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(held)).cast("int")
    group = F.floor(F.col("shard") / held).cast("int")
    searched = graphs.select("*", F.explode(F.sequence(group * held, group * held + (held - 1))).alias("task"), F.lit(False).alias("is_query"))
    queries = queries.dropDuplicates(["vec_id"]).select("embedding", F.array("vec_id").alias("ids"), length, share.alias("share"))
    asked = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("is_query"))
    asked = asked.withColumns({"task": F.col("group") * held + F.col("share"), "shard": F.lit(0)}).drop("group", "share")
    sent = searched.unionByName(asked, allowMissingColumns=True).repartitionById(groups * held, F.col("task"))
    sent = sent.sortWithinPartitions("length", "task", "is_query", "shard", "point")
    found = sent.mapInArrow(_search_graphs(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = saved(found, "vector-results").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth id of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
