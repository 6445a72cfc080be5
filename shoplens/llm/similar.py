"""Exact Jaccard verification of candidate groups, and the components it leaves."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import small_side, stored
from shoplens.llm.words import mix, slices

# Tokens of one group that a task holds at a time (32 MB); larger groups are compared block by block.
# A set counts as LEAST_SIZE tokens at least, which bounds the sets in a block as well.
BLOCK_TOKENS = 4_000_000
LEAST_SIZE = 200

# Groups of so many sets at most are compared pair by pair, without an index of their tokens.
FEW = 6

# Token orders under which two sets must share a prefix token before their sets are compared.
ORDERS = 2

LINKS = "a long, b long"


def packed_sets(column: pa.Array) -> list[np.ndarray]:
    """Sets stored as the bytes of sorted 64-bit integers."""
    return [np.frombuffer(tokens, np.int64) for tokens in column.to_pylist()]


def linked_components(
    members: DataFrame, percent: int, block_tokens: int = BLOCK_TOKENS, sets_of: Callable[[pa.Array], list[np.ndarray]] = packed_sets, orders: int = ORDERS,
    exact_sizes: bool = False,
) -> DataFrame:
    """Components of the sets in ``members`` whose Jaccard similarity is at least ``percent`` %.

    ``members`` has (grp long, id long, n long, tokens): candidate groups, set ids, set sizes (or more)
    and what ``sets_of`` turns into the sets, sorted 64-bit integers: their bytes, or a text, which takes less
    room than its shingles. Only sets of one group are compared, in full once they share a prefix token under
    each of ``orders`` token orders. A group too large for
    a task is dealt into blocks, and each pair of blocks is compared in a task of its own, so no link is lost.
    With ``exact_sizes``, where n is the very size of a set, only sets of like sizes meet there (``dealt_members``).
    Returns (node, component) as ``components`` does.
    """
    dealt = dealt_members(members, percent, block_tokens, exact_sizes)
    key = ["grp", "pair"]
    ordered = dealt.repartition(*key).sortWithinPartitions(*key).select(F.xxhash64(*key).alias("grp"), "id", "tokens")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _groups(batches, sets_of):
            found = spanning_links(ids, sets, percent, orders)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return components(ordered.mapInArrow(link, LINKS))


def dealt_members(members: DataFrame, percent: int, block_tokens: int = BLOCK_TOKENS, exact_sizes: bool = False) -> DataFrame:
    """(grp, id, tokens, pair): every set once for each part of its group that it is compared in.

    Small groups are one part. In a large one, the sets are parted by size into bands so wide that sets similar enough are in
    the same or the next band. Each band meets the one below, so a set goes to two parts however large the group is; only bands
    that are still too large are dealt into blocks. Without ``exact_sizes`` a group is a single band.
    """
    width = max(math.log(100 / percent), 0.01) * (1 + 1e-9)  # a little wider than need be, as logarithms are rounded
    band = F.floor(F.log(F.greatest("n", F.lit(1))) / width) if exact_sizes else F.lit(0).cast("long")
    members = members.withColumn("band", band)
    sizes = members.groupBy("grp", "band").agg(F.sum(F.greatest("n", F.lit(LEAST_SIZE))).alias("held"))
    whole, below = Window.partitionBy("grp"), Window.partitionBy("grp").orderBy("band").rangeBetween(-1, 0)
    sizes = sizes.select("grp", "band", F.sum("held").over(whole).alias("all"), F.ceil(F.sum("held").over(below) / block_tokens).alias("blocks"))
    parts = sizes.where(F.col("all") > block_tokens).select("grp", F.explode(F.array("band", F.col("band") - 1)).alias("band"), F.struct(F.col("band").alias("part"), "blocks").alias("part"))
    # Only the few large groups are listed, so that the sets move once.
    large = small_side(stored(parts.groupBy("grp", "band").agg(F.collect_list("part").alias("parts")), "large-groups"))
    whole_group = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("blocks")))
    placed = members.join(large, ["grp", "band"], "left").select("grp", "id", "tokens", F.explode(F.coalesce("parts", whole_group)).alias("at"))
    own, part, blocks = F.pmod(F.xxhash64("id"), F.col("at.blocks")), F.col("at.part").alias("part"), F.col("at.blocks")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(part, F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    return placed.select("grp", "id", "tokens", F.explode(pairs).alias("pair"))


def _groups(batches: Iterator[pa.RecordBatch], sets_of: Callable[[pa.Array], list[np.ndarray]]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The rows of each group, which stand together."""
    current, ids, sets = None, [], []
    for part in (part for batch in batches for part in slices(batch, "tokens")):
        for group, row_id, tokens in zip(part.column("grp").to_pylist(), part.column("id").to_pylist(), sets_of(part.column("tokens")), strict=True):
            if group != current:
                if len(ids) > 1:
                    yield np.array(ids), sets
                current, ids, sets = group, [], []
            ids.append(row_id)
            sets.append(tokens)
    if len(ids) > 1:
        yield np.array(ids), sets


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, orders: int = ORDERS) -> np.ndarray:
    """Pairs of ids that join all sets connected by links (100 * intersection >= percent * union): at most one a set."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= FEW:
        return _few_links(ids, sets, percent)
    tokens = np.unique(np.concatenate(sets), return_inverse=True)
    prefixes = [_prefixes(mix(tokens[0].astype(np.uint64) + np.uint64(k + 1))[tokens[1]], tokens[1], sizes, percent) for k in range(orders)] if len(sets) > 2 else []
    tokens, borders = tokens[1], np.concatenate([[0], np.cumsum(sizes)])
    marks, root, found = np.zeros(int(tokens.max()) + 1, bool), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        # A partner in order of size is at most 100 / percent times as large.
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        others = np.arange(i + 1, last)
        others = others[root[others] != root[i]]
        for held, ends in prefixes:
            if len(others):
                others = others[_shared(marks, held[ends[i] : ends[i + 1]], held, ends, others) > 0]
        if len(others):
            common = _shared(marks, tokens[borders[i] : borders[i + 1]], tokens, borders, others)
            alike = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            joined, first = np.unique(root[alike], return_index=True)
            root[np.isin(root, joined)] = root[i]
            found += [(ids[i], ids[j]) for j in alike[first]]
            if len(found) == len(ids) - 1:
                break
    return np.array(found, np.int64).reshape(-1, 2)


def _few_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """``spanning_links`` of a few sets in order of size."""
    root, found = list(range(len(ids))), []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[i + 1 :], i + 1):
            if root[i] == root[j] or 100 * len(a) < percent * len(b):
                continue
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * common >= percent * (len(both) - common):
                root = [root[i] if r == root[j] else r for r in root]
                found.append((ids[i], ids[j]))
    return np.array(found, np.int64).reshape(-1, 2)


def _prefixes(ranks: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each set's first tokens by ``ranks``: so many that sets similar enough must share one."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((ranks, rows))
    places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lengths = prefix_length(sizes, percent)
    return tokens[order][places < np.repeat(lengths, sizes)], np.concatenate([[0], np.cumsum(lengths)])


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """A set of n tokens shares at least percent % of them with a partner, so one of the first n - that + 1 in any order."""
    return np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)


def _shared(marks: np.ndarray, own: np.ndarray, tokens: np.ndarray, borders: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many of ``own`` tokens each of the ``others`` has. ``marks`` is scratch space, returned clean."""
    marks[own] = True
    starts, ends = borders[others], borders[others + 1]
    lengths = ends - starts
    where = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    sums = np.concatenate([[0], np.cumsum(marks[tokens[where]])])
    marks[own] = False
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]
