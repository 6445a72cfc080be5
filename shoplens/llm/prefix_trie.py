"""The prefix trie of conversations: which turns many of them begin with, and what storing shared turns once saves.

Turns become position-tagged hashes whose running sums name every prefix, so nodes are found by grouping, without
building a tree. Nodes with the same conversations below them follow each other without a branch; each such run is one
branch. Branches pass their subtree totals upwards by time-forward processing: they are sorted by reverse level
order, and each sends its total to its parent through a priority queue that spills to disk. This happens within shards of
whole subtrees first, and then across the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import small_side, stored
from shoplens.operators.ordering import number_rows, running_totals

# Turns of a conversation, or nodes of a branch, that are numbered and summed in one task.
SLICE = 1000

# A branch with more than one in so many of all conversations is a trunk; what grows on trunks is dealt into shards.
SHARDS = 256

# Messages that a priority queue holds in memory.
QUEUE = 500_000

# Ids that are joined to one piece of text before a node's digest reads it.
PIECE = 5_000

_ROOT = bytearray(16)
_LIMBS = ("a", "b", "c", "d")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int = SHARDS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0 on.

    ``turns`` has (conv_id, turn, role, text). A conversation's turns are ordered by ``turn``, null first, and rows with an equal
    ``turn`` by a hash of what they say. Null roles and texts count as empty. ``conversations`` (conv_id) adds conversations
    that may have no turns. Rows without a conv_id are left out; other columns are ignored.
    Columns, all long but the last: conv_id, the least of the n_convs conversations that begin so; depth; parent_conv_id; n_children;
    n_leaves and saved_tokens of the subtree, the latter being the characters that storing each node's last text once saves;
    ends_sha256, the digest of the ids, ascending and joined by commas, of the conversations that end here. Without any
    conversation there is no row.
    """
    rows = stored(_prefixes(turns, conversations), "prefixes")
    grouped = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("chars").alias("chars")
    )
    nodes = stored(grouped, "prefix-nodes")
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    nodes = nodes.join(children, "node", "left").join(parents, "parent", "left").fillna(0, ["n_children"])
    nodes = stored(nodes.withColumn("saving", (F.col("n_convs") - 1) * F.col("chars")), "prefix-family")

    totals = _branch_totals(nodes, rows, shards)
    # Within a branch a node's subtree lacks what the nodes above it save.
    summed = running_totals(nodes.where("n_convs > 1"), ["conv_id", "n_convs"], ["depth"], {"upto": F.col("saving")}, F.floor(F.col("depth") / SLICE))
    shared = summed.join(totals, ["conv_id", "n_convs"]).withColumn("saved_tokens", F.col("saved") - F.col("upto") + F.col("saving"))
    single = nodes.where("n_convs = 1").withColumns({"n_leaves": F.lit(1).cast("long"), "saved_tokens": F.lit(0).cast("long")})
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nothing = hashlib.sha256().hexdigest()
    both = shared.select(*columns).union(single.select(*columns))
    return both.join(_end_digests(rows.where("ends").select("node", "conv_id")), "node", "left").select(*columns[1:], F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, ends): every prefix of every conversation; a node's name is a hash of its turns."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(said[1]).cast("long").alias("chars"), F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2")
    )
    numbered = number_rows(hashed, ["conv_id"], ["turn", "h1", "h2"], "depth", F.floor(F.col("turn") / SLICE))
    # 128 bits of a turn and its position in four parts, whose sums don't overflow.
    tags = [F.xxhash64(F.lit(k), "depth", "h1", "h2") for k in range(2)]
    parts = [part for tag in tags for part in (F.shiftrightunsigned(tag, 32), tag.bitwiseAND(F.lit(0xFFFFFFFF)))]
    tagged = numbered.withColumns({f"tag_{k}": part for k, part in zip(_LIMBS, parts, strict=True)})
    summed = running_totals(tagged, ["conv_id"], ["depth"], {k: F.col(f"tag_{k}") for k in _LIMBS}, F.floor(F.col("depth") / SLICE))

    def name(values: list[Column]) -> Column:
        return F.unhex(F.concat(*[F.lpad(F.hex(F.pmod(v, F.lit(1 << 32))), 8, "0") for v in values]))

    lengths = numbered.groupBy("conv_id").agg(F.max("depth").alias("length"))
    deep = summed.join(lengths, "conv_id").select(
        "conv_id", "depth", name([F.col(k) for k in _LIMBS]).alias("node"), name([F.col(k) - F.col(f"tag_{k}") for k in _LIMBS]).alias("parent"), "chars", (F.col("depth") == F.col("length")).alias("ends")
    )
    known = lengths if conversations is None else lengths.join(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conv_id", "full")
    root = known.select("conv_id", F.lit(0).cast("long"), F.lit(_ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.col("length").isNull())
    return deep.union(root)


def _branch_totals(nodes: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """(conv_id, n_convs, n_leaves, saved): the subtree totals of every branch that several conversations share.

    Nodes with the same least conversation and the same number of conversations have the same conversations: a branch.
    Its level is the depth of its last node, so its parent's level is one less than the depth of its first.
    """
    top = F.struct("depth", "node", F.col("parent_conv_id").alias("conv_id"), F.col("parent_convs").alias("n_convs"))
    branches = nodes.groupBy("conv_id", "n_convs").agg(F.max("depth").alias("level"), F.min(top).alias("top"), F.sum("saving").alias("saved"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    branches = branches.select("conv_id", "n_convs", "level", (F.col("top.depth") - 1).alias("up_level"), F.col("top.conv_id").alias("up_conv"), F.col("top.n_convs").alias("up_convs"), "n_leaves", "saved", "top.node")
    # A branch of one conversation is one leaf and saves nothing.
    alone = branches.where("n_convs = 1 and up_conv is not null").groupBy("up_conv", "up_convs").agg(F.count("*").alias("alone")).toDF("conv_id", "n_convs", "alone")
    shared = branches.where("n_convs > 1").join(alone, ["conv_id", "n_convs"], "left").withColumn("n_leaves", F.col("n_leaves") + F.coalesce("alone", F.lit(0)))
    shared = stored(shared.select(*branches.columns), "prefix-branches")

    # What grows on a trunk is a shard's root. A branch belongs to the root that its least conversation runs through.
    trunk = max(1, (shared.agg(F.max("n_convs")).first()[0] or 0) // shards)
    root = (F.col("n_convs") <= trunk) & (F.coalesce("up_convs", F.lit(trunk + 1)) > trunk)
    roots = shared.where(root)
    through = rows.select("conv_id", "node").join(small_side(roots.select("node")), "node").select("conv_id", F.col("node").alias("shard"))
    # A root's total goes to its trunk later.
    grown = shared.where(F.col("n_convs") <= trunk).withColumn("up_conv", F.when(~root, F.col("up_conv"))).join(through, "conv_id")
    within = stored(_passed_up(grown.repartition("shard")), "prefix-shard-totals")

    sent = within.join(roots.select("conv_id", "n_convs", "up_conv", "up_convs"), ["conv_id", "n_convs"]).groupBy("up_conv", "up_convs").agg(F.sum("n_leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    trunks = shared.where(F.col("n_convs") > trunk).join(sent.withColumnsRenamed({"up_conv": "conv_id", "up_convs": "n_convs"}), ["conv_id", "n_convs"], "left").fillna(0, ["leaves_below", "saved_below"])
    trunks = trunks.withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves_below"), "saved": F.col("saved") + F.col("saved_below")})
    # Fewer than ``shards`` trunks lie side by side, so their number follows the length of shared beginnings, not the rows.
    return within.union(_passed_up(trunks.coalesce(1)))


def _passed_up(branches: DataFrame) -> DataFrame:
    """(conv_id, n_convs, n_leaves, saved) with the totals of the branches below each, which are in the same partition."""
    ordered = branches.select((-F.col("level")).alias("place"), "conv_id", "n_convs", (-F.col("up_level")).alias("up_place"), "up_conv", "up_convs", "n_leaves", "saved")
    return ordered.sortWithinPartitions("place", "conv_id", "n_convs").mapInArrow(_time_forward, "conv_id long, n_convs long, n_leaves long, saved long")


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Branches come deepest first. Each adds up the messages that wait for it and sends its total to its parent."""
    with SpillingQueue() as queue:
        for batch in batches:
            totals = []
            for *branch, up_place, up_conv, up_convs, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for _, more_leaves, more_saved in queue.upto(tuple(branch)):
                    leaves, saved = leaves + more_leaves, saved + more_saved
                totals.append((*branch[1:], leaves, saved))
                if up_conv is not None:
                    queue.push(((up_place, up_conv, up_convs), leaves, saved))
            if totals:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*totals, strict=True)], names=["conv_id", "n_convs", "n_leaves", "saved"])


class SpillingQueue:
    """A priority queue of tuples that keeps ``limit`` of them in memory and the rest in sorted runs on the task's own disk."""

    def __init__(self, limit: int = QUEUE) -> None:
        self.limit, self.held, self.runs, self.files = limit, [], [], []

    def __enter__(self) -> SpillingQueue:
        return self

    def __exit__(self, *_: object) -> None:
        for file in self.files:
            file.close()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.limit:
            file = tempfile.TemporaryFile()
            for one in sorted(self.held):
                pickle.dump(one, file)
            file.seek(0)
            self.files.append(file)
            self._advance(file, len(self.held))
            self.held = []

    def _advance(self, file, left: int) -> None:
        """Puts a run's next item among the runs' heads."""
        if left:
            heapq.heappush(self.runs, (pickle.load(file), id(file), left - 1, file))

    def upto(self, key: tuple) -> Iterator[tuple]:
        """Takes out the items whose first part is at most ``key``, in order."""
        while self.held or self.runs:
            spilled = self.runs and (not self.held or self.runs[0][0] < self.held[0])
            item = self.runs[0][0] if spilled else self.held[0]
            if item[0] > key:
                return
            if spilled:
                _, _, left, file = heapq.heappop(self.runs)
                self._advance(file, left)
            else:
                heapq.heappop(self.held)
            yield item


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the nodes where conversations end.

    The ids are sorted across tasks and joined to pieces of text, so that the task that reads a node's pieces in order
    only has to hash them.
    """
    keys = ["node", "conv_id"]
    pieces = ends.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_joined_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for node, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not rows or rows[-1][0] != node or len(rows[-1][2]) == PIECE:
                rows.append((node, conv, []))
            rows[-1][2].append(str(conv))
        if rows:
            columns = zip(*((node, first, ",".join(ids)) for node, first, ids in rows), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for node, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])
