"""Ranked lexical search: the documents that share the most telling words with each query.

Each document becomes a bag: how often it has each word of the queries. Documents with the same bag and the same length
factor score alike for every query, so they form one class. A class is scored once, and only the best classes
are expanded into their members, by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.words import slices

# Queries that are answered in one pass over the documents: so many, with so many bytes of text.
PASS_QUERIES, PASS_BYTES = 2000, 1 << 20

# Cells of a block of classes by words (32 MB).
CELLS = 4_000_000

# The length factor: 100 for a text of mean length, of which a share follows the length.
LENGTH_SHARE = 25

_TERM = frozenset(range(128, 256)) | frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz")
_FOLD = bytes(c if c in _TERM else c + 32 if c + 32 in _TERM and 65 <= c <= 90 else 32 for c in range(256))

RESULT = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class QuerySet:
    """Queries as the number of times each (column) has each word (row) of their vocabulary."""

    item_ids: list
    vocabulary: pa.Array
    counts: np.ndarray


def search(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` best ``documents`` for each of ``items`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. A word's weight falls
    with the number of documents that have it, and repeats count for less and less, the sooner the shorter the text.
    Only documents with a score above 0 are listed, equal scores by ascending doc_id, a null doc_id last. Null, empty
    and wordless texts match nothing. Each row of ``documents`` is a document, also if it repeats another; repeated rows of
    ``items`` are one query. Other columns are ignored.
    """
    spark = documents.sparkSession
    queries = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = queries.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    passes = max(-(-size["n"] // PASS_QUERIES), -(-size["bytes"] // PASS_BYTES))
    found = spark.createDataFrame([], RESULT)
    for number in range(passes):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        query_set = read_queries([r["item_id"] for r in own], [r["text"] for r in own])
        if len(query_set.vocabulary):
            found = found.union(_search(documents, query_set, top))
    return found


def read_queries(item_ids: list, texts: list[str]) -> QuerySet:
    words, borders = term_lists(pa.array(texts, pa.string()))
    coded = words.dictionary_encode()
    counts = np.zeros((len(coded.dictionary), len(texts)))
    np.add.at(counts, (coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(borders))), 1)
    return QuerySet(item_ids, coded.dictionary, counts)


def term_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the border of each text (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return pa.array([], pa.string()), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    folded = data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes().translate(_FOLD) if data else b""
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(folded))
    lists = pc.ascii_split_whitespace(plain)
    words, borders = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    filled = pc.not_equal(words, "")  # splitting leaves empty strings beside leading and trailing blanks
    return words.filter(filled), np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[borders]


def _search(documents: DataFrame, queries: QuerySet, top: int) -> DataFrame:
    vocabulary = queries.vocabulary
    bags = stored(documents.select("doc_id", "text").mapInArrow(lambda batches: _bags(batches, vocabulary), "doc_id long, n long, bag binary"), "search-bags")
    total = bags.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    filled = bags.where(F.octet_length("bag") > 0)
    held = filled.select("bag").mapInArrow(lambda batches: _holders(batches, len(vocabulary)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    holders = dict(held)
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    factor = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {total['documents']}L) div {max(1, total['terms'])}L")
    members = filled.select("doc_id", "bag", factor.alias("m"))
    classes = members.groupBy("m", "bag").agg(F.min("doc_id").alias("first"))
    schema = "item int, score long, first long, m long, bag binary"
    scored = classes.mapInArrow(lambda batches: _best_classes(batches, weights, queries.counts, top), schema)
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("first"))
    best = stored(scored.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= top).drop("place", "first"), "search-classes")

    # At most ``top`` classes of each query and ``top`` members of each class can be among a query's best. Their keys,
    # so many longs at most, find the members; the bags themselves are compared afterwards.
    keys = best.select(F.xxhash64("m", "bag").alias("key")).distinct()
    by_id = Window.partitionBy("m", "bag").orderBy(F.asc_nulls_last("doc_id"))
    first = members.withColumn("key", F.xxhash64("m", "bag")).join(F.broadcast(keys), "key", "left_semi").drop("key")
    first = first.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top).drop("place")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.join(first, ["m", "bag"]).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    item_ids = documents.sparkSession.createDataFrame(list(enumerate(queries.item_ids)), "item int, item_id long")
    return ranked.join(F.broadcast(item_ids), "item").select("item_id", "rank", "doc_id", "score")


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and its bag: 32-bit pairs of a word's place in the vocabulary and its count, in order."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, borders = term_lists(part.column("text"))
            places = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            rows = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(borders))
            known = places >= 0
            keys, counts = np.unique((rows[known] << 32) | places[known], return_counts=True)
            pairs = np.column_stack([keys & 0xFFFFFFFF, counts]).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(np.bincount(keys >> 32, minlength=len(part)))]) * 8
            bags = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pairs.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(np.diff(borders)), bags], names=["doc_id", "n", "bag"])


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, word and count of every pair in the bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8), pairs[:, 0], pairs[:, 1]


def _holders(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each word."""
    held = np.zeros(words, np.int64)
    for batch in batches:
        held += np.bincount(_unpacked(batch.column("bag"))[1], minlength=words)
    there = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(held[there])], names=["term", "n"])


def _best_classes(batches: Iterator[pa.RecordBatch], weights: np.ndarray, queries: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """The task's ``top`` classes for each query."""
    # Sums of whole numbers below 2^53 are exact in doubles, whose products are much faster.
    exact = np.float64 if int(weights.max()) * 1_000_000 * int(queries.sum(axis=0).max()) < 1 << 53 else np.int64
    queries = queries.astype(exact)
    least, best = np.ones(queries.shape[1], np.int64), None
    step = max(1, CELLS // len(weights))
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            rows, words, counts = _unpacked(part.column("bag"))
            factors = part.column("m").to_numpy(zero_copy_only=False)[rows]
            cells = np.zeros((len(part), len(weights)), exact)
            cells[rows, words] = weights[words] * ((1_000_000_000 * counts) // (1000 * counts + 12 * factors))
            scores = (cells @ queries).astype(np.int64)
            at, items = np.nonzero(scores >= least)
            if not len(at):
                continue
            chosen = part.take(pa.array(at))
            columns = [pa.array(items.astype(np.int32)), pa.array(scores[at, items]), *(chosen.column(c) for c in ("first", "m", "bag"))]
            found = pa.Table.from_arrays(columns, names=["item", "score", "first", "m", "bag"])
            best = pa.concat_tables([best, found]) if best else found
            best = best.take(pc.sort_indices(best, [("item", "ascending"), ("score", "descending"), ("first", "ascending")])).combine_chunks()
            items = best.column("item").to_numpy()
            best = best.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < top))
            items, scores = best.column("item").to_numpy(), best.column("score").to_numpy()
            full = np.flatnonzero(np.arange(len(items)) - np.searchsorted(items, items) == top - 1)
            least[items[full]] = scores[full]
    if best:
        yield from best.to_batches()
