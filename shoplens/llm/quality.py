"""A quality score for documents: kernel ridge regression on document statistics.

Random Fourier features turn a few statistics of a text into an approximation of a Gaussian kernel. Each
partition sums its part of the normal equations, Spark adds the parts up, and an isotonic curve over the
fitted values makes probabilities of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import row_key, small_side, stored
from shoplens.llm.words import shingle_sets, slices, word_hashes

FEATURES = 160
KERNEL_WIDTH = 3.0
RIDGE = 1e-2
BINS = 400

# Shares of these characters in the text, beside upper-case letters, digits and bytes beyond ASCII.
MARKS = ["!", "?", "|", ".", ",", "#$%&*@^~", "<>{}[]\\/=_", "\n", " "]

# Text whose statistics are taken at a time; the arrays over its characters take many times as much.
PART_BYTES = 1 << 20
STATISTICS = len(MARKS) + 9


@dataclass
class QualityModel:
    """Means and deviations of the statistics, the ridge weights and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(0)
        directions, shifts = random.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH, random.uniform(0, 2 * np.pi, FEATURES)
        return np.sqrt(2 / FEATURES) * np.cos(np.clip((statistics - self.mean) / self.deviation, -6, 6) @ directions + shifts)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights[:-1] + self.weights[-1]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.at, self.share), 0.0, 1.0)


def statistics_table(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics, row_key) of every row, stored."""
    texts = documents.select("doc_id", "text", row_key().alias("row_key"))
    return stored(texts.mapInArrow(_statistics, "doc_id long, statistics array<double>, row_key long"), "text-statistics")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on all rows of ``statistics`` whose doc_id has a non-null label in ``labels`` (doc_id, label 0/1).

    Of contradicting labels the larger holds. Without any labelled row every score is 0.5.
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    rows = statistics.join(known, "doc_id").select("statistics", "label")
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    if not moments:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    mean, deviation = (np.array([r[k] for r in sorted(moments)]) for k in (1, 2))
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    width = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([model.features(_matrix(batch.column(0))), np.ones(batch.num_rows), batch.column(1).to_numpy()])
                total += x.T @ x
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    total = np.zeros(width * width)
    for cell, value in rows.mapInArrow(equations, "cell long, value double").groupBy("cell").sum("value").collect():
        total[cell] = value
    total = total.reshape(width, width)
    count = total[-2, -2]
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * count / FEATURES * np.diag([1.0] * FEATURES + [0.0]) + 1e-9 * np.eye(width - 1), total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.floor(np.clip(model.raw(_matrix(batch.column(0))), -0.5, 1.5) * BINS / 2).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], names=["bin", "label"])

    curve = rows.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(F.count("*"), F.sum("label")).collect()
    bins, counts, positive = np.array(sorted(curve), float).T
    model.at, model.share = isotonic((bins + 0.5) * 2 / BINS, counts, positive)
    return model


def isotonic(at: np.ndarray, counts: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the shares: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for x, n, p in zip(at, counts, positive, strict=True):
        blocks.append([x * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums, sizes, hits = np.array(blocks).T
    return sums / sizes, hits / sizes


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``statistics``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=["doc_id", "score"])

    return statistics.mapInArrow(scored, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3, statistics: DataFrame | None = None) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, all columns as they are. Null texts count as empty.

    ``statistics`` is the ``statistics_table`` of these documents, if there is one: taking the statistics is most of the work.
    """

    def poor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["row_key"]).filter(pa.array(~(model.score(_matrix(batch.column(1))) >= threshold)))

    statistics = statistics_table(documents) if statistics is None else statistics
    rejected = stored(statistics.mapInArrow(poor, "row_key long").distinct(), "poor-documents")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), row_key().alias("row_key"))
    return rows.join(small_side(rejected), "row_key", "left_anti").select(*(F.col(f"row.`{c}`") for c in documents.columns))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            rows = text_statistics(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), lists, part.column("row_key")], names=["doc_id", "statistics", "row_key"])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: size, shares of kinds of characters, and how much its words and word pairs repeat."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends, kinds = ends - ends[0], np.zeros(256, np.uint8)
    for k, marks in enumerate(MARKS):
        kinds[list(marks.encode())] = k + 1
    kinds[65:91], kinds[48:58], kinds[128:] = len(MARKS) + 1, len(MARKS) + 2, len(MARKS) + 3
    classes = len(MARKS) + 4
    counts = np.array([np.bincount(kinds[raw[a:b]], minlength=classes) for a, b in zip(ends[:-1], ends[1:], strict=True)]).reshape(len(texts), classes)
    words, borders = word_hashes(texts)
    sizes = np.diff(borders)
    repeats = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)])])
    distinct = [np.diff(shingle_sets(texts, k)[1]) for k in (1, 2)]
    size, some = np.maximum(np.diff(ends), 1), np.maximum(sizes, 1)
    root = np.sqrt(some)  # vocabulary grows with about the root of a text's length
    return np.column_stack([
        np.log1p(np.diff(ends)), np.sqrt(counts[:, 1:] / size[:, None]), np.diff(ends) / some, (repeats[borders[1:]] - repeats[borders[:-1]]) / some,
        distinct[0] / some, np.log1p(distinct[0] / root), distinct[1] / some,
    ])
