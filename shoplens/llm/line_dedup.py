"""Fuzzy line de-duplication: of all lines that say nearly the same, one stays.

Each line is the set of its character shingles. Lines that share a MinHash band are a group,
an exact Jaccard comparison inside the groups decides, and each component of alike lines keeps its first line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.similar import linked_components
from shoplens.llm.tables import row_key, small_side, stored
from shoplens.llm.words import distinct_tokens, mix, slices

# A shingle is so many characters.
SHINGLE = 5

# Two lines with a similarity of 0.8 share one of 8 bands of 4 minima with a probability of 98.5 %, with 0.9 of 99.97 %.
BANDS, BAND_ROWS = 8, 4

# Two bits of each minimum make a line's sketch. Of 32 minima, lines with a similarity of 0.8 that share a band differ
# in more than 13 once in 30,000 times, lines with a similarity of 0.1 nearly always.
DIFFERENT = 13

# Lines with one band key up to which their sketches are compared pair by pair. All lines of a larger group stay in it.
SMALL_GROUP = 64

# Text that is signed at a time: the arrays over its characters take some fifty times as much.
SIGNED_BYTES = 1 << 19

# Shingles whose minima are taken at a time, so that they stay in the processor's cache.
PIECE = 1 << 15

# Powers of this odd number weigh the characters of a shingle.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with the same columns and rows, where ``text`` has lost every line that repeats another.

    Lines end at line feeds; A-Z count as lower case. Two lines are alike when 100 * shared character shingles >=
    ``percent`` * shingles of either. Of each component of alike lines the first by (doc_id, line number) stays,
    a null doc_id first. Blank lines always stay, unless nothing else is left of a text that lost lines: it is empty
    then. Null and empty texts stay as they are. Rows with the same doc_id and text keep the same lines.
    """
    return remove_lines(documents, repeated_lines(documents, percent))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(row_key, dropped): the numbers, from 0, of the lines each text loses; only texts that lose any."""
    texts = documents.select("doc_id", "text", row_key().alias("row_key"))
    lines = stored(texts.mapInArrow(_signed_lines, "doc_id long, row_key long, line int, line_id long, bands array<long>, sketch long"), "lines")
    banded = lines.where("bands is not null").select(F.explode("bands").alias("key"), "line_id", "sketch")
    groups = stored(banded.repartition("key").sortWithinPartitions("key", "line_id").mapInArrow(_shared_keys, "grp long, line_id long"), "line-candidates")
    # Near copies share several keys; groups of the same lines are one.
    same = groups.groupBy("grp").agg(F.expr("bit_xor(xxhash64(line_id))").alias("same"))
    groups = groups.join(same, "grp").select(F.col("same").alias("grp"), "line_id").distinct()

    first = lines.where("line_id is not null").groupBy("line_id").agg(F.min(F.struct("row_key", "line")).alias("at"))
    wanted = first.join(groups, "line_id").groupBy("at.row_key").agg(F.collect_list(F.struct("at.line", "line_id", "grp")).alias("wanted"))
    members = texts.select("text", "row_key").join(small_side(stored(wanted, "line-groups")), "row_key").mapInArrow(_members, "grp long, id long, n long, tokens string")
    linked = linked_components(members, percent, sets_of=_line_sets, orders=0).select(F.col("node").alias("line_id"), "component")

    placed = lines.where("line_id is not null").join(linked, "line_id", "left").select("doc_id", "row_key", "line", F.coalesce("component", "line_id").alias("component"))
    kept = placed.groupBy("component").agg(F.min(F.struct("doc_id", "row_key", "line")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    dropped = placed.join(kept, "component").where(~((F.col("row_key") == F.col("kept.row_key")) & (F.col("line") == F.col("kept.line"))))
    return stored(dropped.groupBy("row_key").agg(F.collect_set("line").alias("dropped")), "dropped-lines")


def remove_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` without the lines listed in ``dropped`` (row_key, dropped)."""
    names = [c for c in documents.columns]
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), row_key().alias("row_key"))
    lines = F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("dropped", i))
    text = F.when(F.exists(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), F.array_join(lines, "\n")).otherwise("")
    cleaned = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(text)
    return held.join(small_side(dropped), "row_key", "left").select(*(cleaned.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names))


def line_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle's hash, the border of each line among them, and the border of each text among the lines.

    A shingle starts at every character from a line's first word to the end of its last. A line with fewer
    characters than a shingle is one shingle; a blank line has none.
    """
    lower = pc.ascii_lower(pc.fill_null(texts, "").cast(pa.string()))
    lower = pa.concat_arrays([lower])
    ends = np.frombuffer(lower.buffers()[1], np.int32)[lower.offset : lower.offset + len(lower) + 1].astype(np.int64)
    raw = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    feeds = np.flatnonzero(raw == 10)
    begins = np.sort(np.concatenate([ends[:-1], feeds + 1]), kind="stable")
    of_text = np.searchsorted(feeds, ends) + np.arange(len(ends))  # one line more than line feeds in each text

    characters = np.flatnonzero((raw & 0xC0) != 0x80)
    filled = np.flatnonzero(~_BLANK[raw[characters]])
    words = np.searchsorted(filled, np.searchsorted(characters, np.concatenate([begins, [len(raw)]])))
    full = np.diff(words) > 0
    first, stop = filled[words[:-1][full]], filled[words[1:][full] - 1] + 1
    counts = np.zeros(len(begins), np.int64)
    counts[full] = np.maximum(stop - first - SHINGLE + 1, 1)
    borders = np.concatenate([[0], np.cumsum(counts)])

    codes = np.concatenate([_codes(raw, characters), np.zeros(SHINGLE - 1, np.uint64)])
    hashes = np.zeros(len(characters), np.uint64)
    for k in range(SHINGLE):
        hashes = hashes * _FACTOR + codes[k : k + len(characters)]
    short = stop - first < SHINGLE
    if short.any():
        places = first[short][:, None] + np.arange(SHINGLE)
        held = np.where(places < stop[short][:, None], codes[places], np.uint64(0))
        hashes[first[short]] = (held * _FACTOR ** np.arange(SHINGLE - 1, -1, -1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    places = np.arange(borders[-1]) + np.repeat(first - borders[:-1][full], counts[full])
    return mix(hashes[places]), borders, of_text


def _codes(raw: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """A number above 0 for each character: its bytes in UTF-8, plus one."""
    codes = raw[characters].astype(np.uint64)
    widths = np.diff(characters, append=len(raw))
    wide = np.flatnonzero(widths > 1)
    for k in range(1, 4):
        wide = wide[widths[wide] > k]
        codes[wide] = (codes[wide] << np.uint64(8)) | raw[characters[wide] + k]
    return codes + np.uint64(1)


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys and the sketch of each line from the minima of its shingles, which begin at ``starts``."""
    factors = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    minima, ends, line = np.zeros((len(factors), len(starts)), np.uint64), np.append(starts[1:], len(hashes)), 0
    while line < len(starts):
        after = max(line + 1, int(np.searchsorted(ends, starts[line] + PIECE, side="right")))
        piece, begins = hashes[starts[line] : ends[after - 1]], starts[line:after] - starts[line]
        for k, factor in enumerate(factors):
            minima[k, line:after] = np.minimum.reduceat(piece * factor, begins)
        line = after
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(starts))
    sketches = np.zeros(len(starts), np.uint64)
    for k in range(len(factors)):
        keys[k // BAND_ROWS] = mix(keys[k // BAND_ROWS] ^ minima[k])
        sketches = (sketches << np.uint64(2)) | ((minima[k] >> np.uint64(20)) & np.uint64(3))
    return keys.T, sketches


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its id (null if blank) and, where a task meets it first, its band keys and sketch."""
    seen = np.zeros(0, np.uint64)
    for batch in batches:
        found = []
        for part in slices(batch, "text", SIGNED_BYTES):
            hashes, borders, of_text = line_shingles(part.column("text"))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            ids, filled = mix(sums[borders[1:]] - sums[borders[:-1]]), np.diff(borders) > 0
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= filled & (seen[np.minimum(np.searchsorted(seen, ids), len(seen) - 1)] != ids if len(seen) else True)
            found.append(ids[new])
            keys, sketches = _signatures(hashes, borders[:-1][filled])
            rows = np.repeat(np.arange(len(part)), np.diff(of_text))
            real = pc.is_valid(part.column("text")).to_numpy(zero_copy_only=False)[rows]
            offsets = pa.array(np.concatenate([[0], np.cumsum(new * BANDS)]).astype(np.int32), mask=np.concatenate([~new, [False]]))
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys[new[filled]].ravel().view(np.int64)))
            held = np.zeros(len(ids), np.int64)
            held[filled] = sketches.view(np.int64)
            numbers = (np.arange(len(ids)) - of_text[:-1][rows]).astype(np.int32)
            columns = [part.column("doc_id").cast(pa.int64()).take(pa.array(rows)), part.column("row_key").take(pa.array(rows)), pa.array(numbers), pa.array(ids.view(np.int64), mask=~filled), bands, pa.array(held, mask=~new)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_key", "line", "line_id", "bands", "sketch"]).filter(pa.array(real))
        seen = np.sort(np.concatenate([seen, *found]), kind="stable")  # mostly in order already


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each band key that have a partner with a similar sketch there; equal keys stand together.

    A key's lines wait for the next batch, in case more follow, until there are too many to compare.
    """
    rows, large = np.zeros((3, 0), np.int64), None
    for batch in batches:
        rows = np.concatenate([rows, np.array([column.to_numpy() for column in batch.columns])], axis=1)
        if rows.shape[1]:
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] - np.searchsorted(rows[0], rows[0, -1]) <= SMALL_GROUP and rows[0, -1] != large else rows.shape[1]
            yield _alike(rows[:, :last], large)
            large = rows[0, -1] if last == rows.shape[1] else large
            rows = rows[:, last:]
    yield _alike(rows, large)


def _alike(rows: np.ndarray, large: int | None) -> pa.RecordBatch:
    """The keys and lines of ``rows`` that have a partner; all lines of large groups, such as that of the key ``large``."""
    new = np.ones(rows.shape[1], bool)  # several tasks may have met a line first
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    keys, ids, sketches = rows[:, new]
    sizes = np.searchsorted(keys, keys, side="right") - np.searchsorted(keys, keys)
    kept = (sizes > SMALL_GROUP) | (keys == large)
    for lag in range(1, int(min(sizes.max(initial=0), SMALL_GROUP))):
        first = np.flatnonzero(keys[lag:] == keys[:-lag])
        differ = (sketches[first] ^ sketches[first + lag]).view(np.uint64)
        near = first[np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)) <= DIFFERENT]
        kept[near] = kept[near + lag] = True
    return pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(ids[kept])], names=["grp", "line_id"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts, lists = pc.split_pattern(part.column("text"), "\n"), part.column("wanted")
            wanted, of_text = lists.flatten(), np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False))
            rows = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            lines = texts.flatten().take(pa.array(np.concatenate([[0], of_text])[rows] + wanted.field(0).to_numpy()))
            yield pa.RecordBatch.from_arrays([wanted.field(2), wanted.field(1), pc.utf8_length(lines).cast(pa.int64()), lines], names=["grp", "id", "n", "tokens"])


def _line_sets(lines: pa.Array) -> list[np.ndarray]:
    """The shingle set of each line."""
    found = []
    for part in slices(pa.RecordBatch.from_arrays([lines], names=["line"]), "line", SIGNED_BYTES):
        hashes, borders, _ = line_shingles(part.column(0))
        tokens, ends = distinct_tokens(np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(borders)), hashes, len(part))
        found += np.split(tokens, ends[1:-1])
    return found
