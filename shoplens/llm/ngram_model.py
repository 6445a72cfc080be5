"""An interpolated modified Kneser-Ney bigram model, counted in Spark and scored from memory-mapped arrays.

Tasks count the word pairs of their texts and send them, sorted and packed, to the shard of the pair's first
word. A shard adds the counts up and writes them as sorted hash arrays to the shared folder; a second round
does the same for single words. Scoring tasks map the arrays into memory, so a worker reads only
the pages it needs and the workers of a machine share them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.words import mix, slices, word_hashes
from shoplens.session import new_workspace

# Text bytes whose word pairs one shard holds, and pairs a task gathers before it sends them.
SHARD_BYTES = 32 << 20
HELD_PAIRS = 4_000_000

# Words are kept as 48-bit hashes. Every text begins with START, which is no token, and ends with END, which is one.
START, END = np.uint64(1), np.uint64(2)

PACKED = "shard int, first binary, runs binary, low binary, high binary, counts binary"
WORDS = "shard int, words binary, counts binary, contexts binary, ones array<long>"


@dataclass
class NgramModel:
    """Where the arrays lie, and the totals and discounts that go with them."""

    folder: str
    shards: int
    tokens: int
    distinct: int
    followed: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float


def fit_ngrams(documents: DataFrame) -> NgramModel:
    """Counts all texts of ``documents``. Null texts count as empty: their only token is the end.

    ``spark.checkpoint.dir`` must be a folder that every machine has mounted, as workers map files in it.
    """
    texts = documents.select("text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 << max(2, int(np.ceil(np.log2(max(1, size / SHARD_BYTES)))))
    folder = local_folder(new_workspace(documents.sparkSession, "ngram-model"))
    os.makedirs(folder, exist_ok=True)
    pairs = texts.mapInArrow(lambda batches: _count(batches, shards), PACKED)
    words = stored(pairs.groupBy("shard").applyInArrow(lambda table: _merge_pairs(table, folder, shards), WORDS), "ngram-words")
    ones = np.array([r[0] for r in words.select(F.posexplode("ones")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").select("n").collect()] or [0] * 4, float)
    merged = words.groupBy("shard").applyInArrow(lambda table: _merge_words(table, folder), "tokens long, distinct long, followed long, ones array<long>").collect()
    word_ones = np.sum([r["ones"] for r in merged] or [[0] * 4], axis=0).astype(float)
    tokens, distinct, followed = (sum(r[k] for r in merged) for k in range(3))
    discounts = kneser_ney_discounts(word_ones)
    rest = float(discounts[1:] @ np.array([word_ones[0], word_ones[1], distinct - word_ones[:2].sum()])) / max(1, followed)
    return NgramModel(folder, shards, tokens, distinct, followed, kneser_ney_discounts(ones), discounts, rest)


def score_ngrams(documents: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, n_tokens, n_known (long), train_tokens (long), base_score and score (double) of every row.

    ``score`` is the log10 probability of the whole text under the model, its end included; ``base_score``
    that of single words with one added to each count. n_known counts tokens that the training texts have.
    Rows that repeat are scored alike.
    """
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, model), schema)


def kneser_ney_discounts(ones: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and of 3 or more, from how many entries have a count of 1, 2, 3 and 4.

    Counts too few for the estimate take off a half, so that probabilities stay proper.
    """
    n = np.append(ones, 0.0)
    if not n[:4].all():
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    return np.clip([0] + [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def local_folder(uri: str) -> str:
    """The path of a ``file:`` address or a plain path."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder, as workers map the model's files into memory; it is {uri}")
    return unquote(parts.path)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's word before it and itself, and the border of each text; the end is a token."""
    words, borders = word_hashes(texts)
    count = len(borders) - 1
    ends = borders[1:] + np.arange(1, count + 1)
    tokens = np.insert(words >> np.uint64(16), borders[1:], END)
    before = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
    before[np.concatenate([[0], ends[:-1]])[: len(ends)]] = START
    return before, tokens, np.concatenate([[0], ends])


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (mix(words) & np.uint64(shards - 1)).astype(np.int64)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before) ^ words)


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row of each key, in the keys' order, and the rows' number or summed weight."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(starts, len(keys))) if weights is None else np.add.reduceat(weights[order], starts) if len(keys) else weights
    return order[starts], sums


def _count(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(_tokens(part.column("text"))[:2])
            if sum(len(b) for b, _ in held) >= HELD_PAIRS:
                yield _packed(held, shards)
                held = []
    if held:
        yield _packed(held, shards)


def _packed(held: list[tuple[np.ndarray, np.ndarray]], shards: int) -> pa.RecordBatch:
    """The distinct pairs, by shard and first word; a first word stands once for all its pairs."""
    before, words = (np.concatenate(x) for x in zip(*held, strict=True))
    at, counts = _counted(_pair(before, words))
    before, words = before[at], words[at]
    order = np.argsort((_shard(before, shards).astype(np.uint64) << np.uint64(48)) | before)
    before, words, counts = before[order], words[order], counts[order].astype(np.uint32)
    groups = np.searchsorted(_shard(before, shards), np.arange(shards + 1))
    rows = []
    for shard, (a, b) in enumerate(zip(groups[:-1], groups[1:], strict=True)):
        if b > a:
            starts = np.flatnonzero(np.concatenate([[True], before[a + 1 : b] != before[a : b - 1]]))
            runs = np.diff(np.append(starts, b - a)).astype(np.uint32)
            own = words[a:b]
            rows.append((shard, before[a:b][starts].tobytes(), runs.tobytes(), own.astype(np.uint32).tobytes(), (own >> np.uint64(32)).astype(np.uint16).tobytes(), counts[a:b].tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["shard", "first", "runs", "low", "high", "counts"])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """A task that runs twice writes the same file twice; readers only ever see a whole one."""
    part = f"{folder}/{name}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, f"{folder}/{name}.npy")


def _merge_pairs(table: pa.Table, folder: str, shards: int) -> pa.Table:
    """Writes a shard's pair counts and its first words' totals; returns the second words' counts."""
    shard = table.column("shard")[0].as_py()
    before = np.repeat(_joined(table, "first", np.uint64), _joined(table, "runs", np.uint32))
    words = _joined(table, "low", np.uint32) | (_joined(table, "high", np.uint16).astype(np.uint64) << np.uint64(32))
    keys = _pair(before, words)
    at, counts = _counted(keys, _joined(table, "counts", np.uint32).astype(np.int64))
    _save(folder, f"pairs-{shard}", keys[at])
    _save(folder, f"pair-counts-{shard}", counts.astype(np.min_scalar_type(int(counts.max()))))  # as wide as the largest count needs
    before, words = before[at], words[at]
    first, _ = _counted(before)
    order = np.argsort(before, kind="stable")
    starts = np.searchsorted(before[order], before[first])
    totals = [np.add.reduceat(x[order].astype(np.int64), starts) for x in (counts, counts == 1, counts == 2, counts >= 3)]
    _save(folder, f"firsts-{shard}", before[first])
    _save(folder, f"first-counts-{shard}", np.column_stack(totals))

    second, sums = _counted(words, counts)
    contexts = _counted(words)[1]
    second = words[second]
    order = np.argsort(_shard(second, shards), kind="stable")
    second, sums, contexts = second[order], sums[order], contexts[order]
    groups = np.searchsorted(_shard(second, shards), np.arange(shards + 1))
    ones = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    rows = [(k, second[a:b].tobytes(), sums[a:b].astype(np.int64).tobytes(), contexts[a:b].astype(np.int64).tobytes()) for k, (a, b) in enumerate(zip(groups[:-1], groups[1:], strict=True)) if b > a]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 3], strict=True)]
    return pa.table([*columns, pa.array([ones] + [[0] * 4] * (len(rows) - 1), pa.list_(pa.int64()))], names=["shard", "words", "counts", "contexts", "ones"])


def _merge_words(table: pa.Table, folder: str) -> pa.Table:
    """Writes a shard's words with their count and the number of different words before them."""
    words = _joined(table, "words", np.uint64)
    at, counts = _counted(words, _joined(table, "counts", np.int64))
    contexts = _counted(words, _joined(table, "contexts", np.int64))[1]
    shard = table.column("shard")[0].as_py()
    _save(folder, f"words-{shard}", words[at])
    _save(folder, f"word-counts-{shard}", np.column_stack([counts, contexts]))
    ones = [int((contexts == k).sum()) for k in (1, 2, 3, 4)]
    return pa.table({"tokens": [int(counts.sum())], "distinct": [len(at)], "followed": [int(contexts.sum())], "ones": pa.array([ones], pa.list_(pa.int64()))})


def _look_up(model: NgramModel, keys: str, values: str, sought: np.ndarray, shard: np.ndarray, width: int) -> np.ndarray:
    """The stored rows of the sought hashes, zeros where there is none. Each distinct hash is looked up once, in order."""
    order = np.lexsort((sought, shard))
    found = np.zeros((len(sought), width), np.int64)
    groups = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for k, (a, b) in enumerate(zip(groups[:-1], groups[1:], strict=True)):
        path = f"{model.folder}/{keys}-{k}.npy"
        if b > a and os.path.exists(path):
            held, rows = np.load(path, mmap_mode="r"), np.load(f"{model.folder}/{values}-{k}.npy", mmap_mode="r")
            own = order[a:b]
            at = np.minimum(np.searchsorted(held, sought[own]), len(held) - 1)
            there = held[at] == sought[own]
            found[own[there]] = rows[at[there]].reshape(-1, width)
    return found


def _score(batches: Iterator[pa.RecordBatch], model: NgramModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            before, words, borders = _tokens(part.column("text"))
            distinct, places = np.unique(words, return_inverse=True)
            known = _look_up(model, "words", "word-counts", distinct, _shard(distinct, model.shards), 2)
            contexts, seats = np.unique(before, return_inverse=True)
            totals = _look_up(model, "firsts", "first-counts", contexts, _shard(contexts, model.shards), 4)
            keys = _pair(before, words)
            first, copies = np.unique(keys, return_index=True, return_inverse=True)[1:]
            counts = _look_up(model, "pairs", "pair-counts", keys[first], _shard(before[first], model.shards), 1)[copies, 0]

            uniform = 1 / (model.distinct + 1)
            if model.followed:
                lower = (known[:, 1] - model.word_discounts[np.minimum(known[:, 1], 3)]) / model.followed + model.word_rest * uniform
            else:
                lower = np.full(len(distinct), uniform)
            rest = np.where(totals[:, 0] > 0, totals[:, 1:] @ model.pair_discounts[1:] / np.maximum(totals[:, 0], 1), 1.0)
            chance = (counts - model.pair_discounts[np.minimum(counts, 3)]) / np.maximum(totals[seats, 0], 1) + rest[seats] * lower[places]
            base = np.log10((known[:, 0] + 1) / (model.tokens + model.distinct + 1))[places]

            def sums(values: np.ndarray, starts: np.ndarray = borders[:-1]) -> pa.Array:
                return pa.array(np.add.reduceat(values, starts))

            columns = [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(borders)), sums((known[:, 0] > 0)[places].astype(np.int64)), pa.array(np.full(len(part), model.tokens)), sums(base), sums(np.log10(chance))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
