"""Documents joined by the Jaccard similarity of their word shingles.

Sets similar enough share a token among the first few of each, under any order of all tokens. The first
order looks at one residue class of tokens and puts the rarest first, so that a text of its own, whose first
tokens occur nowhere else, drops out before any comparison, and a passage that many documents share hardly
ever brings them together. What is left forms small groups. Inside them, two further orders must also give a
shared prefix token before two sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.similar import linked_components, prefix_length
from shoplens.llm.tables import small_side, stored
from shoplens.llm.words import set_ids, shingle_sets, slices


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles (long) and component_id (long).

    Two documents link when 100 * shared shingles >= ``percent`` * shingles of either; component_id is the
    least doc_id that links reach, the document's own included. Words are separated by ASCII blanks, and A-Z
    count as lower case. A text with fewer words than a shingle is one shingle. Null, empty and blank texts have
    none and link with nothing. Rows that repeat a doc_id are kept, each judged by its own text; a null
    doc_id is never a component's id unless no member has another. Other columns are ignored.
    """
    classed = _classed(documents, shingle_words, percent)
    least = classed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    return classed.join(least, (classed["component"] == least["component"]) & (classed["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def distinct_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group that ``similar_documents`` links; columns stay as they are.

    The row with the least doc_id stays, one without an id only if no row of the group has any. Rows are told apart by
    doc_id and text, so another text under a removed row's id stays, and of rows that repeat both one stays. Texts without
    words all stay.
    """
    filled = _classed(documents, shingle_words, percent).where("n_shingles > 0").select("component", "doc_id", "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))["row_key"]
    leaders = filled.groupBy("component").agg(first.alias("leader"), F.count("*").alias("rows")).where("rows > 1")
    copies = filled.join(leaders, "component").groupBy("row_key").agg(F.max(F.col("row_key") == F.col("leader")).alias("stays"), F.count("*").alias("times"))
    copies = stored(copies.where("times > 1 or not stays").select("row_key", "stays"), "document-copies")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), _row_key().alias("row_key"))
    kept, repeated = rows.join(small_side(copies), "row_key", "left_anti"), copies.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(small_side(repeated), "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select(*(F.col(f"row.`{c}`") for c in documents.columns))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _classed(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, row_key, n_shingles, set_id and component, the id of one of the sets that links reach, of every row."""
    texts = documents.select("doc_id", "text", _row_key().alias("row_key"))
    sets = stored(texts.mapInArrow(lambda batches: _sets(batches, shingle_words), "doc_id long, row_key long, n_shingles long, set_id long"), "shingle-sets")
    groups = candidate_groups(texts.select("text"), shingle_words, percent)
    members = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key")).join(groups, "set_id")
    members = stored(members.select("row_key", F.col("set_id").alias("wanted"), "grp"), "shingle-members")
    held = texts.select("text", "row_key").join(small_side(members), "row_key").mapInArrow(lambda batches: _members(batches, shingle_words), "grp long, id long, n long, tokens binary")
    linked = linked_components(held, percent, exact_sizes=True).select(F.col("node").alias("set_id"), "component")
    return sets.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def candidate_groups(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(set_id, grp) of the shingle sets that share a prefix token of the first order, directly or through others."""
    classes = max(1, 60 // (100 - percent)) if percent < 100 else 60
    # Dealt by token once: the counts and the tokens that they are joined to are read from the same shuffle, so both need the same columns.
    tokens = texts.mapInArrow(lambda batches: _first_tokens(batches, shingle_words, percent, classes), "token long, set_id long, spare int").repartition("token")
    low = F.min(F.struct("set_id", "spare"))["set_id"]
    shared = tokens.groupBy("token").agg(low.alias("low"), F.max("set_id").alias("high"), F.count("*").alias("rows")).where("low < high")
    # Tokens that only one set has come first and link nothing: of n tokens in the class and a prefix of p,
    # p - (n - shared) shared ones follow, the rarest first. Tokens outside the class are all prefix tokens.
    first, held = F.col("token") % classes == 0, F.struct("rows", "token")
    kept = (
        tokens.join(shared.select(F.col("token").alias("same"), "rows"), F.col("token") == F.col("same"))
        .groupBy("set_id")
        .agg(F.first("spare").alias("spare"), F.collect_set(F.when(first, held)).alias("near"), F.collect_set(F.when(~first, held)).alias("far"))
        .withColumn("wanted", F.col("spare") + F.size("near"))
        .select("set_id", F.explode(F.concat(F.when(F.col("wanted") > 0, F.slice(F.sort_array("near"), F.lit(1), F.greatest("wanted", F.lit(1)))).otherwise(F.slice("near", 1, 0)), "far")).alias("kept"))
        .select("set_id", F.col("kept.token").alias("token"))
    )
    prefixes = stored(kept, "shingle-prefixes")
    leaders = prefixes.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    found = components(prefixes.join(leaders, "token").select("set_id", "low"))
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("grp")).union(found.select("component", "component").distinct())


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, borders = shingle_sets(part.column("text"), length)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("row_key"), pa.array(np.diff(borders)), pa.array(set_ids(tokens, borders))], names=["doc_id", "row_key", "n_shingles", "set_id"])


def _first_tokens(batches: Iterator[pa.RecordBatch], length: int, percent: int, classes: int) -> Iterator[pa.RecordBatch]:
    """Every token of the class, and the least others where the class has fewer tokens than the prefix; each set once a task."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, borders = shingle_sets(part.column("text"), length)
            ids, sizes = set_ids(tokens, borders), np.diff(borders)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= ~np.isin(ids, seen)
            seen = np.concatenate([seen, ids[new]])
            first = tokens % classes == 0
            before = np.concatenate([[0], np.cumsum(first)])
            spare = prefix_length(sizes, percent) - (before[borders[1:]] - before[borders[:-1]])
            others = np.arange(1, len(tokens) + 1) - before[1:]  # tokens outside the class, up to and with this one
            others -= np.repeat(borders[:-1] - before[borders[:-1]], sizes)
            take = (first | (others <= np.repeat(spare, sizes))) & np.repeat(new, sizes)
            columns = tokens[take], np.repeat(ids, sizes)[take], np.repeat(spare, sizes)[take].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "set_id", "spare"])


def _members(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The wanted sets. Rows that repeat both id and text share a key; a task gives their set once."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, borders = shingle_sets(part.column("text"), length)
            ids = set_ids(tokens, borders)
            right = []
            for i, wanted in enumerate(part.column("wanted").to_pylist()):
                if ids[i] == wanted and wanted not in seen:
                    seen.add(wanted)
                    right.append(i)
            packed = pa.array([tokens[borders[i] : borders[i + 1]].tobytes() for i in right], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("grp").take(pa.array(right, pa.int64())), pa.array(ids[right]), pa.array(np.diff(borders)[right]), packed], names=["grp", "id", "n", "tokens"])
