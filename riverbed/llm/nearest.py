"""Nearest neighbours by inner product, with a vantage-point tree in each shard."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

#: Vectors in a shard, queries in a block, and vectors in a leaf.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_000, 16_000, 256

#: Squared distances that differ by less count as equal while trees are searched.
TIE = 1e-11


class VantageTree:
    """Vectors halved again and again by their distance to a vantage point.

    Each half knows how near and how far its vectors lie from that point. By the triangle inequality
    nothing in a half is nearer to a query than the gap between the query's own distance and that
    range; a half is skipped if the gap exceeds ``factor`` times the distance of the query's worst
    hit. At factor 1 the search is exact; below it more is skipped.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        """``ids`` must ascend; ``points`` have length 1."""
        self.order = np.arange(len(ids))
        self.nodes: list = []
        self._build(points, 0, len(ids))
        self.ids, self.points = ids[self.order], points[self.order]

    def _build(self, points: np.ndarray, start: int, end: int) -> int:
        number = len(self.nodes)
        self.nodes.append(None)
        if end - start <= LEAF_ROWS:
            self.order[start:end].sort()
            self.nodes[number] = (start, end)
            return number
        own = self.order[start:end]
        # far from an arbitrary point, so that the distances spread
        first = points[own[0]]
        vantage = points[own[np.argmax(((points[own] - first) ** 2).sum(axis=1))]]
        away = np.sqrt(((points[own] - vantage) ** 2).sum(axis=1))
        by_distance = np.argsort(away, kind="stable")
        self.order[start:end], away = own[by_distance], away[by_distance]
        half = (end - start) // 2
        near = self._build(points, start, start + half)
        far = self._build(points, start + half, end)
        self.nodes[number] = (vantage, (near, away[0], away[half - 1]), (far, away[half], away[-1]))
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """Places of the ``k`` nearest for all queries of length 1 at once, -1 where there are fewer. A query skips its own id."""
        self.best = np.full((len(queries), k), np.inf)
        self.hits = np.full((len(queries), k), -1, np.int64)
        self._descend(0, np.arange(len(queries)), query_ids, queries, k, factor)
        return np.where(np.isfinite(self.best), self.hits, -1)

    def _descend(self, number, rows, query_ids, queries, k, factor):
        if not len(rows):
            return
        node = self.nodes[number]
        if len(node) == 2:
            ids, places, points = self.ids[node[0]:node[1]], self.order[node[0]:node[1]], self.points[node[0]:node[1]]
            apart = np.maximum(2 - 2 * queries[rows] @ points.T, 0)
            apart[ids[None, :] == query_ids[rows][:, None]] = np.inf
            better = apart.min(axis=1) <= self.best[rows, -1] + TIE
            rows, apart = rows[better], apart[better]
            # a leaf's ids ascend, so a whole number of distance and place puts ties in order of id
            ranked = (np.minimum(apart, 8) / TIE).astype(np.int64) * LEAF_ROWS + np.arange(len(ids))
            if len(ids) > k:
                first = np.argpartition(ranked, k - 1, axis=1)[:, :k]
                apart, places = np.take_along_axis(apart, first, 1), places[first]
            else:
                places = np.broadcast_to(places, apart.shape)
            apart = np.concatenate([self.best[rows], apart], axis=1)
            places = np.concatenate([self.hits[rows], places], axis=1)
            first = np.lexsort((places, (np.minimum(apart, 8) / TIE).astype(np.int64)), axis=1)[:, :k]
            self.best[rows], self.hits[rows] = np.take_along_axis(apart, first, 1), np.take_along_axis(places, first, 1)
            return
        vantage, near, far = node
        away = np.sqrt(((queries[rows] - vantage) ** 2).sum(axis=1))
        inside = away <= (near[2] + far[1]) / 2
        for (child, low, high), chosen in ((near, inside), (far, ~inside), (far, inside), (near, ~inside)):
            gap = np.maximum(away - high, low - away)
            open_ = chosen & (gap <= factor * np.sqrt(self.best[rows, -1]) + 1e-6)
            self._descend(child, rows[open_], query_ids, queries, k, factor)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors with the largest inner product.

    Both tables hold ``vec_id`` and ``embedding``. Candidates are all vectors of the query's length
    but those with its own id; ties go to the smaller id. Vectors that are null, all zero, or hold a
    null or non-finite component take no part, nor do rows without an id. Repeated candidate rows
    count once.

    Vectors are dealt into shards of similar length, each with its own tree. In a shard they shrink
    by the longest one's length, one more component brings each to length 1, and queries are scaled
    to length 1; the largest inner product is then the smallest distance. Queries are dealt into
    blocks. Every block visits every shard, and the shards' nearest are merged per query by exact
    score. What a task holds is bounded by the sizes of a shard and a block.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))

    def clean(table: DataFrame) -> DataFrame:
        return (table.where(good).select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("length"),
                                         F.col("embedding").cast("array<double>").alias("embedding")).distinct())

    candidates, asked = clean(vectors), clean(queries)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    # lengths of one octave differ by a factor of 2 at most; length 1 lies in the middle of its own
    octave = F.round(F.log2(F.greatest(squares, F.lit(1e-300))) / 2).cast("int").alias("octave")
    shards, firsts = 0, []
    for row in candidates.groupBy(octave).count().orderBy("octave").collect():
        own = -(-row["count"] // SHARD_ROWS)
        firsts += [F.lit(row.octave), F.struct(F.lit(shards).alias("first"), F.lit(own).alias("shards"))]
        shards += own
    shards, blocks = max(shards, 1), -(-max(asked.count(), 1) // BLOCK_ROWS)
    place = F.create_map(*firsts)[octave] if firsts else F.lit(None).cast("struct<first int, shards int>")

    # of equal vectors only the first k besides the query's own can be hits
    among_equal = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    dealt = (candidates.withColumn("place", among_equal).where(F.col("place") <= k + 1).drop("place")
             .withColumn("shard", (place["first"] + F.pmod(F.xxhash64("vec_id"), place["shards"])).cast("int")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        whole = np.stack(rows["embedding"].to_numpy())
        points = whole / np.sqrt((whole**2).sum(axis=1).max())
        points = np.hstack([points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))[:, None]])
        ids = rows["vec_id"].to_numpy()
        return pd.DataFrame({"length": rows["length"].iloc[:1], "shard": rows["shard"].iloc[:1],
                             "tree": [pickle.dumps((VantageTree(ids, points), ids, whole))]})

    def search(trees: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(trees) and len(block):
            tree, ids, whole = pickle.loads(trees["tree"].iloc[0])
            own = block["vec_id"].to_numpy()
            exact = np.stack(block["embedding"].to_numpy())
            scaled = np.hstack([exact / np.sqrt((exact**2).sum(axis=1))[:, None], np.zeros((len(exact), 1))])
            hits = tree.search(own, scaled, k, factor)
            row, column = np.nonzero(hits >= 0)
            place = hits[row, column]
            found = [pd.DataFrame({"query_id": own[row], "vec_id": ids[place], "score": (exact[row] * whole[place]).sum(axis=1)})]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    trees = (dealt.groupBy("length", "shard").applyInPandas(build, "length int, shard int, tree binary")
             .withColumn("block", everywhere(blocks)))
    visits = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", everywhere(shards)))
    keys = ["length", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
