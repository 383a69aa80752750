"""Approximate nearest neighbours by largest inner product, with a small-world graph per shard.

Vectors are dealt into shards of bounded size, by length first: among vectors of about one length the
nearest has the largest inner product, while long ones would hide short ones from a graph. Each shard gets a hierarchy of navigable graphs,
stored as flat arrays of neighbours: the upper layers hold ever fewer vectors and lead a search
close to its goal, the lowest holds all. Blocks of queries visit every shard, and the shards'
results are merged. Equal vectors are indexed once, with as many ids as a result can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.tables import written


@dataclass(frozen=True)
class Settings:
    """``shard`` vectors make a graph, in which each has up to ``links`` neighbours by layer, twice
    as many in the lowest. A search keeps the ``width`` best vectors seen; ``block`` queries go
    together. Lengths fall into ``bands`` classes between each and its double, with shards of their own."""

    shard: int = 8192
    links: int = 16
    width: int = 96
    block: int = 4096
    bands: int = 4


def usable(vector: str) -> Column:
    """Whether a vector has numbers only, and not just zeros."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_layer(points: np.ndarray, links: int, most: int) -> np.ndarray:
    """Up to ``most`` neighbours of each point, -1 where there are fewer.

    From the nearest points, those are linked that are nearer to the point than to one linked
    before, which leads searches in different directions; links hold in both directions.
    """
    count, near = len(points), min(3 * links, len(points) - 1)
    if near < 1:
        return np.full((count, most), -1, np.int32)
    pairs = []
    for start in range(0, count, 1024):
        own = points[start:start + 1024]
        closeness = own @ points.T
        closeness[np.arange(len(own)), np.arange(start, start + len(own))] = -np.inf
        nearest = np.argpartition(-closeness, near - 1, axis=1)[:, :near]
        to_own = np.take_along_axis(closeness, nearest, axis=1)
        order = np.argsort(-to_own, axis=1)
        nearest, to_own = np.take_along_axis(nearest, order, axis=1), np.take_along_axis(to_own, order, axis=1)
        among = points[nearest] @ points[nearest].transpose(0, 2, 1)
        chosen = np.zeros(nearest.shape, bool)
        for at in range(near):
            nearer = np.where(chosen, among[:, at], -np.inf).max(axis=1) < to_own[:, at]
            chosen[:, at] = (nearer | (at < links // 4)) & (chosen.sum(axis=1) < links)
        row, column = np.nonzero(chosen)
        pairs.append((row + start, nearest[row, column], to_own[row, column]))
    one, other, closeness = map(np.concatenate, zip(*pairs))
    one, other, closeness = np.append(one, other), np.append(other, one), np.append(closeness, closeness)
    _, first = np.unique(one * count + other, return_index=True)
    first = first[np.lexsort((-closeness[first], one[first]))]
    one, other = one[first], other[first]
    place = np.arange(len(one)) - np.searchsorted(one, one)
    neighbours = np.full((count, most), -1, np.int32)
    neighbours[one[place < most], place[place < most]] = other[place < most]
    return neighbours


class Graph:
    """The layers over one shard's vectors: for each, its members and their neighbours' numbers."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int) -> Graph:
        # With one more component all vectors are equally long, and the largest inner product with
        # a query, which has a zero there, is the nearest vector.
        squares = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
        height = np.floor(-np.log(np.random.default_rng(len(vectors)).random(len(vectors))) / np.log(links))
        layers = []
        for level in range(int(height.max()) + 1):
            members = np.flatnonzero(height >= level).astype(np.int32)
            own = link_layer(points[members], links, links * (1 if level else 2))
            layers.append((members, np.where(own < 0, -1, members[own]).astype(np.int32)))
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``width`` best vectors found and their inner products; -1 where fewer.

        Upper layers hand on several vectors, so that a query finds its way into separate clusters.
        """
        found = np.full((len(queries), 1), self.layers[-1][0][0])
        score = queries @ self.vectors[found[0]].T
        for members, neighbours in self.layers[:0:-1]:
            found, score = self._search_layer(queries, found, score, members, neighbours, -(-width // 4))
        return self._search_layer(queries, found, score, *self.layers[0], width)

    def _search_layer(self, queries: np.ndarray, found: np.ndarray, score: np.ndarray, members: np.ndarray,
                      neighbours: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best vectors met on the way from those ``found``, until none has new neighbours."""
        every, more = np.arange(len(queries)), ((0, 0), (0, width - found.shape[1]))
        found, score = np.pad(found, more, constant_values=-1), np.pad(score, more, constant_values=-np.inf)
        done = found < 0
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[every[:, None], found], seen[:, -1] = True, True
        active = every
        while len(active):
            next_up = np.where(done[active], -np.inf, score[active]).argmax(axis=1)
            done[active, next_up] = True
            near = neighbours[np.searchsorted(members, found[active, next_up])]
            new = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            closeness = np.where(new, np.einsum("qd,qnd->qn", queries[active], self.vectors[near]), -np.inf)
            scores = np.concatenate([score[active], closeness], axis=1)
            keep = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            score[active] = np.take_along_axis(scores, keep, axis=1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(new, near, -1)], axis=1), keep, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), keep, axis=1)
            active = active[~done[active].all(axis=1)]
        return found, score


def _length_band(vector: str, bands: int) -> Column:
    """The class of a vector's length; lengths whose square is no normal number fall into the outermost."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    band = F.coalesce(F.log2(square) * (bands / 2) + 0.5, F.lit(-2048.0 * bands))
    return F.floor(F.least(band, F.lit(2048.0 * bands))).cast("int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _build(table: pa.Table, links: int) -> pa.Table:
    graph = Graph.build(_matrix(table["vector"]), links)
    ids = table["ids"].to_pylist()
    return pa.table({"shard": table["shard"][:1], "vectors": pa.array([graph.vectors.tobytes()], pa.binary()),
                     "ids": pa.array([[id for own in ids for id in own]], pa.list_(pa.int64())),
                     "ends": pa.array([np.cumsum([len(own) for own in ids]).tolist()], pa.list_(pa.int32())),
                     "members": pa.array([[members.tobytes() for members, _ in graph.layers]], pa.list_(pa.binary())),
                     "neighbours": pa.array([[own.tobytes() for _, own in graph.layers]], pa.list_(pa.binary()))})


def _search(index: pa.Table, queries: pa.Table, most: int, width: int) -> pa.Table:
    """Each query's best ids in one shard."""
    rows: list[tuple[int, int, float]] = []
    if len(index) and len(queries):
        shard = index.to_pylist()[0]
        wanted = _matrix(queries["vector"])
        layers = []
        for members, neighbours in zip(shard["members"], shard["neighbours"]):
            members = np.frombuffer(members, np.int32)
            layers.append((members, np.frombuffer(neighbours, np.int32).reshape(len(members), -1)))
        graph = Graph(np.frombuffer(shard["vectors"]).reshape(-1, wanted.shape[1]), layers)
        ids, ends = np.array(shard["ids"]), np.array([0, *shard["ends"]])
        query_ids = queries["id"].to_pylist()
        for start in range(0, len(wanted), 512):
            found, scores = graph.search(wanted[start:start + 512], max(width, 2 * most))
            for query, own, score in zip(query_ids[start:], found, scores):
                best = [(-value, int(id)) for node, value in zip(own[score > -np.inf], score[score > -np.inf])
                        for id in ids[ends[node]:ends[node + 1]] if id != query]
                rows.extend((query, id, -value) for value, id in sorted(best)[:most])
    query, id, score = zip(*rows) if rows else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(id, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def nearest(vectors: DataFrame, id: str, vector: str, is_query: Column, most: int = 20,
            settings: Settings = Settings()) -> DataFrame:
    """For every row that ``is_query`` marks, the ``most`` other rows with the largest inner product.

    Columns: ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties going to the smaller id.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
    of another length than most. Rows that share id and vector count once.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    rows = rows.filter(usable("vector") & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("vector") == (length["length"] if length else 0))
    # A result can't hold more than the smallest ids of equal vectors, besides the query's own.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = written(rows.select("id", "vector").withColumn("place", smallest).filter(F.col("place") <= most + 1)
                        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "different-vectors")
    banded = different.withColumn("band", _length_band("vector", settings.bands))
    bands, shards = [], 0  # at most a few thousand, as numbers have bounded exponents
    for row in banded.groupBy("band").count().collect():
        own = row["count"] // settings.shard + 1
        bands.append((row["band"], shards, own))
        shards += own
    shards = max(shards, 1)
    of_band = F.broadcast(vectors.sparkSession.createDataFrame(bands, "band int, first int, own int"))
    index = written(banded.join(of_band, "band")
                    .withColumn("shard", (F.col("first") + F.pmod(F.xxhash64("vector"), F.col("own"))).cast("int"))
                    .groupBy("shard").applyInArrow(lambda table: _build(table, settings.links),
                                                   "shard int, vectors binary, ids array<long>, ends array<int>, "
                                                   "members array<binary>, neighbours array<binary>"), "vector-index")
    queries = rows.filter("is_query").select("id", "vector").distinct()
    blocks = queries.count() // settings.block + 1
    dealt = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    visited = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = visited.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(
        lambda shard, block: _search(shard, block, most, settings.width), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "id", "score")
