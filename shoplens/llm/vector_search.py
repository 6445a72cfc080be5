"""Nearest vectors by an inverted multi-index.

Each vector's two halves are quantised apart, so that few centroids span many cells. The vectors are dealt evenly
into blocks, and each block lists its vectors by cell. A query walks through a block's cells, the pair of centroids
with the least summed distance first, until it has seen its share of the block, and ranks what it met by the exact
distance. The share is measured on the sample that the centroids are fitted on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that centroids and the share are fitted on, at most; every row is indexed.
SAMPLE_ROWS = 20_000
CENTROIDS = 16
# Recall to reach on the sample, as a margin above the 0.9 that callers may count on.
WANTED_RECALL = 0.96
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of a block that a query looks at."""

    first: np.ndarray
    second: np.ndarray
    share: float

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _squares(vectors[:, :half], self.first), _squares(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.distances(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)


def usable(vector: Column) -> Column:
    """Neither null, empty nor all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, seed: int = 0) -> MultiIndex | None:
    """An index for the usable rows of ``vectors`` (vec_id, embedding); None if there are none.

    Fitted on at most ``SAMPLE_ROWS`` rows of the most frequent length, chosen by a hash of their id.
    """
    rows = vectors.where(usable(F.col("embedding"))).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow().column(0).to_pylist()
    if not rows:
        return None
    lengths = np.bincount([len(r) for r in rows])
    sample = np.array([r for r in rows if len(r) == lengths.argmax()], float)
    half = (sample.shape[1] + 1) // 2
    random = np.random.default_rng(seed)
    index = MultiIndex(_centroids(sample[:, :half], random), _centroids(sample[:, half:], random), 1.0)
    queries = sample[random.choice(len(sample), min(len(sample), 200), replace=False)]
    # How much of the sample a query had to see before it met nine and more tenths of its nearest rows.
    cells = index.cells(sample)
    counts = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for query, near in zip(queries, _squares(queries, sample), strict=True):
        walked = np.array(list(walk(*(d[0] for d in index.distances(query[None])))))
        seen = np.empty(len(walked))
        seen[walked] = np.cumsum(counts[walked]) - counts[walked]
        needed.append(seen[cells[np.argsort(near, kind="stable")[1:11]]])
    met = np.sort(np.concatenate(needed)) if len(sample) > 1 else np.zeros(1)
    index.share = min(1.0, (met[min(len(met) - 1, int(WANTED_RECALL * len(met)))] + 1) / len(sample))
    return index


def nearest(vectors: DataFrame, queries: DataFrame, index: MultiIndex | None, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows found for each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Both tables have (vec_id, embedding). A row with the query's own id is no candidate; ties go to the smaller id.
    Rows that are not usable, have no id, or differ in length from the index take no part. Of rows that repeat a vec_id
    the nearest counts. Without an index the result is empty.
    """
    if index is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    held, asked = ((t.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") == index.width)).select("vec_id", "embedding")) for t in (vectors, queries))
    blocks, groups = (-(-max(1, t.count()) // n) for t, n in ((held, BLOCK_ROWS), (asked, BLOCK_QUERIES)))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    held = held.select("vec_id", "embedding", block.alias("block"), _all(groups).alias("grp"))
    asked = asked.select("vec_id", "embedding", group.alias("grp"), _all(blocks).alias("block"))
    met = held.groupBy("block", "grp").cogroup(asked.groupBy("block", "grp")).applyInArrow(lambda a, b: _search(a, b, index, count), "query_id long, vec_id long, score double")
    met = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All cells by rising sum of the distances to their two centroids; a heap holds the border of those walked."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[one].tolist(), second[two].tolist()
    border = [(a[0] + b[0], 0, 0)]
    while border:
        _, i, j = heapq.heappop(border)
        yield int(one[i]) * len(b) + int(two[j])
        if j + 1 < len(b):
            heapq.heappush(border, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(border, (a[i + 1] + b[0], i + 1, 0))


def _search(held: pa.Table, asked: pa.Table, index: MultiIndex, count: int) -> pa.Table:
    found: list[tuple[np.ndarray, ...]] = []
    if held.num_rows and asked.num_rows:
        ids, vectors = held.column("vec_id").to_numpy(), _matrix(held)
        cells = index.cells(vectors)
        order = np.lexsort((ids, cells))
        ids, vectors = ids[order], vectors[order]
        borders = np.searchsorted(cells[order], np.arange(len(index.first) * len(index.second) + 1)).tolist()
        queries = _matrix(asked)
        wanted = max(index.share * len(ids), count + 1)
        for own, query, first, second in zip(asked.column("vec_id").to_pylist(), queries, *index.distances(queries), strict=True):
            lists, seen = [], 0
            for cell in walk(first, second):
                if seen >= wanted:
                    break
                lists.append(np.arange(borders[cell], borders[cell + 1]))
                seen += borders[cell + 1] - borders[cell]
            rows = np.concatenate(lists)
            rows = rows[ids[rows] != own]
            scores = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], scores))
            best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])[:count]]
            found.append((np.full(len(best), own), ids[rows][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _all(count: int) -> Column:
    """A row for each block, or each group of queries."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(table.num_rows, -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _centroids(points: np.ndarray, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means of one half."""
    distinct = np.unique(points, axis=0)
    centres = distinct[random.choice(len(distinct), min(CENTROIDS, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest_centre = _squares(points, centres).argmin(axis=1)
        for k in range(len(centres)):
            own = points[nearest_centre == k]
            if len(own):
                centres[k] = own.mean(axis=0)
    return centres
