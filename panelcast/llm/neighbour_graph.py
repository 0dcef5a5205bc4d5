"""Approximate nearest neighbours by largest inner product: neighbour graphs and greedy search on them.

Vectors are dealt by hash into parts, each small enough for one task, and every part
gets a graph of its own that links each vector to those in the most similar
direction. A search starts in each part from the best of an upper layer: a quarter
of its vectors and the longest ones. It follows the links of the best
vectors found so far until none of them has links left to follow. The best of
all parts are then scored on the original vectors in double precision.

With n vectors there are about sqrt(n / 1000) parts, so the work for linking and
for searching grows as n ** 1.5. Equal vectors are one node.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize

#: Links from each vector to those most like it, and links in the other direction that a search may follow as well.
DEGREE, BACK = 32, 16
#: Vectors in a query's pool, and how many of them are expanded at once.
POOL, STEP = 128, 8
#: One of so many vectors is in the upper layer, and one of so many is there for its length.
LAYER, LONGEST = 4, 32
#: Rows scored at once, which bounds the memory of a task.
ROWS = 64


def usable_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """id and vector (doubles) of the rows that can take part, one for each id.

    Left out are rows without id, vectors that are NULL, zero or hold NULL or
    non-finite components, and vectors of another length than most.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), v.alias("vector")).where(F.col("id").isNotNull())
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = materialize(rows, "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _compact(nodes: DataFrame) -> DataFrame:
    """part, node, code (the vector in single precision, on one scale for all) and asked (as a query, on a scale of its own)."""
    size = F.array_max(F.transform("vector", F.abs))
    count, largest = nodes.agg(F.count("*"), F.max(size)).first()
    parts = max(1, round(math.sqrt(count / 1000)))
    scaled = lambda by: F.transform("vector", lambda x: (x / by).cast("float"))
    # A query's scale doesn't change which scores are largest.
    return nodes.select(F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part"), "node", scaled(F.lit(largest)).alias("code"), scaled(size).alias("asked"))


def _matrix(codes: pd.Series) -> np.ndarray:
    """Vectors as rows: floats, or bytes that hold 8-bit integers."""
    return np.stack([np.frombuffer(c, np.int8) if isinstance(c, bytes) else c for c in codes]).astype(np.float32)


def _best(scores: np.ndarray, limit: int) -> np.ndarray:
    """The columns of the `limit` largest values of each row."""
    limit = min(limit, scores.shape[-1])
    return np.argpartition(-scores, limit - 1, axis=-1)[..., :limit]


def _place(rows: np.ndarray) -> np.ndarray:
    """The place of each element among the equal ones of the ascending `rows`."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def build_graph(points: DataFrame) -> DataFrame:
    """node, near and score (the cosine): the vectors of its part that each of `points`(part, node, code) is linked to."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        x, nodes = _matrix(part["code"]), part["node"].to_numpy()
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(np.float32).tiny)
        near, score = (np.empty((len(x), min(DEGREE, len(x) - 1)), t) for t in (np.int64, np.float32))
        for a in range(0, len(x) if near.size else 0, ROWS):
            scores = x[a : a + ROWS] @ x.T
            scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
            near[a : a + ROWS] = found = _best(scores, near.shape[1])
            score[a : a + ROWS] = np.take_along_axis(scores, found, 1)
        return pd.DataFrame({"node": np.repeat(nodes, near.shape[1]), "near": nodes[near.ravel()], "score": score.ravel()})

    return points.groupBy("part").applyInPandas(run, "node long, near long, score float")


def _ways(nodes: np.ndarray, nears: pd.Series) -> np.ndarray:
    """Where each node's links lead, best first, then up to BACK links the other way; -1 fills up rows.

    No vector may count an outlying one among its best neighbours; without a way
    back from the outlier's own, a search would never reach it.
    """
    sizes = nears.map(len, na_action="ignore").fillna(0).to_numpy(np.int64)
    of = np.repeat(np.arange(len(nodes)), sizes)
    to = np.searchsorted(nodes, np.concatenate([np.empty(0, np.int64), *nears[sizes > 0]]))
    rank = _place(of)
    ways = np.full((len(nodes), int(sizes.max(initial=0)) + BACK), -1)
    ways[of, rank] = to
    order = np.lexsort((rank, to))
    back, place = to[order], _place(to[order])
    ways[back[place < BACK], place[place < BACK] - BACK] = of[order][place < BACK]
    return ways


def _search(x: np.ndarray, ways: np.ndarray, layer: np.ndarray, asked: np.ndarray, pool: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the pool that each row of `asked` ends with."""
    seen, row = np.zeros((len(asked), len(x) + 1), bool), np.arange(len(asked))[:, None]
    seen[:, layer] = seen[:, -1] = True
    scores = asked @ x[layer].T
    first = _best(scores, pool)
    at, score, ahead = layer[first], np.take_along_axis(scores, first, 1), np.ones(first.shape, bool)
    while ahead.any():
        step = _best(np.where(ahead, score, -np.inf), STEP)
        led = np.where(ahead[row, step][:, :, None], ways[at[row, step]], -1).reshape(len(asked), -1)
        ahead[row, step] = False
        of, column = np.nonzero(~seen[row, led])
        of, node = np.divmod(np.unique(of * len(x) + led[of, column]), len(x))
        if not len(of):
            continue
        seen[of, node] = True
        place = _place(of)
        more, ids = np.full((len(asked), place.max() + 1), -np.inf, np.float32), np.zeros((len(asked), place.max() + 1), np.int64)
        more[of, place], ids[of, place] = np.einsum("nd,nd->n", asked[of], x[node]), node
        at, score, ahead = np.hstack([at, ids]), np.hstack([score, more]), np.hstack([ahead, more > -np.inf])
        kept = _best(score, pool)
        at, score, ahead = (np.take_along_axis(v, kept, 1) for v in (at, score, ahead))
    return at, score


def search_graph(links: DataFrame, points: DataFrame, queries: DataFrame, pool: int = POOL, limit: int | None = None) -> DataFrame:
    """query, near and score: the best of each part, up to `limit` or the whole pool, for each of `queries`(query), which are nodes.

    `points` without the column part are one part.
    """
    points = points if "part" in points.columns else points.withColumn("part", F.lit(0))

    def run(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": np.empty(0, np.int64), "near": np.empty(0, np.int64), "score": np.empty(0, np.float32)})]
        graph = graph.sort_values("node")
        nodes = graph["node"].to_numpy()
        if len(graph):
            x, ways = _matrix(graph["code"]), _ways(nodes, graph["nears"])
            longest = _best((x.astype(np.float64) ** 2).sum(axis=1), -(-len(x) // LONGEST))
            layer = np.union1d(longest, np.random.default_rng(5).permutation(len(x))[: max(pool, len(x) // LAYER)])
        for a in range(0, len(asked) if len(graph) else 0, ROWS):
            rows = asked.iloc[a : a + ROWS]
            at, score = _search(x, ways, layer, _matrix(rows["asked"]), pool)
            query = np.broadcast_to(rows["query"].to_numpy()[:, None], at.shape)
            score[(nodes[at] == query)] = -np.inf
            kept = _best(score, limit or pool)
            at, score, query = (np.take_along_axis(v, kept, 1).ravel() for v in (at, score, query))
            real = score > -np.inf
            found.append(pd.DataFrame({"query": query[real], "near": nodes[at[real]], "score": score[real]}))
        return pd.concat(found)

    nears = links.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("score", "near")), asc=False)["near"].alias("nears"))
    graph = points.select("part", "node", "code").join(nears, "node", "left")
    asked = queries.join(points.select(F.col("node").alias("query"), "asked"), "query").join(F.broadcast(points.select("part").distinct()))
    return graph.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(run, "query long, near long, score float")


def nearest_vectors(vectors: DataFrame, asked, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the k nearest rows of `vectors` for each of its rows where `asked` (a condition on the id) holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; the row itself is left out and ties go to the smaller id.
    All rows are found if there are at most 128. See `usable_vectors` for rows
    that take no part.
    """
    rows = usable_vectors(vectors, id, vector)
    nodes = rows.groupBy("vector").agg(F.min("id").alias("node"))
    nodes = materialize(nodes, "nodes")
    points = materialize(_compact(nodes), "points")
    links = build_graph(points)

    # Of equal vectors, only the k + 1 smallest ids can be in an answer.
    same = materialize(rows.join(nodes, "vector").select("id", "node"), "same")
    first = same.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("n") <= k + 1).select("id", "node")
    queries = materialize(same.where(asked(F.col("id"))).select(F.col("node").alias("query")).distinct(), "queries")
    # Single precision may misplace a few at the end.
    near = k + k // 2 + 1
    pools = search_graph(links, points, queries, max(POOL, 3 * k), near)
    close = pools.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "near"))).where(F.col("n") <= near)
    close = close.select("query", "near").unionByName(queries.select("query", F.col("query").alias("near")))

    def exact(frames):
        for f in frames:
            score = [float(np.dot(a, b)) for a, b in zip(f["a"], f["b"])]
            yield pd.DataFrame({"query": f["query"], "near": f["near"], "score": score})

    side = lambda name, v: nodes.select(F.col("node").alias(name), F.col("vector").alias(v))
    scored = close.join(side("query", "a"), "query").join(side("near", "b"), "near").mapInPandas(exact, "query long, near long, score double")
    found = scored.join(first.toDF("vec_id", "near"), "near")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("query", "vec_id", "score")
    found = same.where(asked(F.col("id"))).toDF("query_id", "query").join(found, "query").where("vec_id <> query_id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
