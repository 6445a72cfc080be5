"""Words and word shingles of Arrow text columns as numpy hash arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Shingle tokens keep 48 bits, so that a row number fits above them in one sortable integer.
TOKEN_BITS = 48
MAX_ROWS = 1 << (64 - TOKEN_BITS)
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``limit`` bytes of text, so that memory does not follow the batch's row count."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and (held + size > limit or row - start >= MAX_ROWS - 1):
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(size)
    if len(sizes) > start:
        yield batch.slice(start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, all texts in a row, and the border of each text (one more than texts).

    Words are runs without ASCII blanks, with A-Z in lower case. Null texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, borders = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = words.dictionary_encode()
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if b"" in known:  # splitting leaves empty strings beside leading and trailing blanks
        filled = codes != known.index(b"")
        borders = np.concatenate([[0], np.cumsum(filled)])[borders]
        codes = codes[filled]
    return hashes[codes] if len(known) else np.zeros(0, np.uint64), borders.astype(np.int64)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``length``-word shingles of each text as sorted 48-bit tokens, and the border of each text.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    words, borders = word_hashes(texts)
    sizes = np.diff(borders)
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    count = max(0, len(words) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(length):
        hashes = mix(hashes ^ words[k : k + count]) + np.uint64(k + 1)
    whole = rows[:count] == rows[length - 1 :] if count else np.zeros(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    extra = np.fromiter((xxhash.xxh3_64_intdigest(words[borders[i] : borders[i + 1]].tobytes()) for i in short), np.uint64, len(short))
    return distinct_tokens(np.concatenate([rows[:count][whole], short.astype(np.uint64)]), np.concatenate([hashes[whole], extra]), len(sizes))


def distinct_tokens(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit tokens of each of ``count`` rows, and the rows' borders."""
    keys = np.sort((rows << np.uint64(TOKEN_BITS)) | (hashes >> np.uint64(64 - TOKEN_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=count)
    return (keys & np.uint64((1 << TOKEN_BITS) - 1)).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def set_ids(tokens: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's token set: equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[borders[1:]] - sums[borders[:-1]]).view(np.int64)
