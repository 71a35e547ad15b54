"""Words and shingles of many texts at once, as NumPy arrays over an Arrow string column.

A word or shingle is handled as a 64-bit hash; operators that must be exact compare the
words themselves once hashes agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are turned into arrays at a time; a longer text is taken alone and whole.
SLICE_BYTES = 2 << 20

BYTES = np.arange(256, dtype=np.uint8)
#: ASCII capitals to small letters; every other byte stays.
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)
#: ASCII letters.
LETTERS = ((BYTES >= 0x41) & (BYTES <= 0x5A)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
#: Bytes of a word when words end at ASCII white space.
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: Bytes of a word when words end at anything but digits, small letters and non-ASCII text.
ALPHANUMERIC = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges in ``data``; row ``i`` has words ``rows[i]:rows[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of a result can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) * _ODD ^ (eight[starts] & _MASKS[np.minimum(left, 8)]))
    at, rest = starts, np.arange(len(starts))
    while (longer := left > 8).any():
        at, left, rest = at[longer] + 8, left[longer] - 8, rest[longer]
        hashes[rest] = mix(hashes[rest] * _ODD + (eight[at] & _MASKS[np.minimum(left, 8)]))
    return hashes


def take_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as strings. They must be whole characters."""
    length = ends - starts
    to = np.concatenate([[0], np.cumsum(length)])
    taken = data[np.arange(to[-1]) + np.repeat(starts - to[:-1], length)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(to.astype(np.int64)), pa.py_buffer(taken)])


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of lower-cased texts: longest runs of ``word_bytes`` (a flag for each byte value)."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of each text, and where each text's runs begin.

    A text of fewer words, but not none, has one run: all its words.
    """
    n = np.diff(rows)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) + np.repeat(rows[:-1] - begin[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for k in range(size):
        step = out * _ODD + padded[at + k]
        out = np.where(k < length, step ^ (step >> np.uint64(29)), out)
    return mix(out), begin


def per_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's range; 0 for an empty range."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[rows[1:]] - total[rows[:-1]]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for begin, end in zip(edges, edges[1:], strict=False):
        if end > begin:
            yield batch.slice(begin, end - begin)


def with_text_columns(
    docs: DataFrame,
    text: str,
    added: str,
    start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with columns computed from whole texts in vectorized batches.

    ``added`` names the new columns and their types as DDL; columns of ``docs`` with these
    names are replaced. ``start`` runs once in each task and returns the function from a
    text column to the new columns. ``keep_text=False`` leaves the text itself out.
    """
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    kept = [c for c in docs.columns if keep_text or c != text]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(c) for c in kept] + compute(part.column(text))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
