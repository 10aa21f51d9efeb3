"""Words and rolling hashes over whole Arrow batches of texts, without a Python loop per document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of anything but blanks, tabs and line breaks of ASCII.
WORD = r"[^\x20\x09-\x0D]+"

PIECE_BYTES = 1 << 20  # texts handled at once; a longer text is a piece of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most ``limit`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    length = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = (np.cumsum(length) - 1) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (one more for the end). Null is empty."""
    if not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=texts.offset + len(texts) + 1)[texts.offset:].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def stored_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each value starts (one more for the end)."""
    return text_bytes(column.combine_chunks().cast(pa.binary()).view(pa.string()))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts: (letters joined, where each word starts in them, first word of each text).

    The last two have one entry more than there are words or texts.
    """
    data, starts = text_bytes(texts)
    return split_runs(data, starts, ~_SPACE[data])


def split_runs(data: np.ndarray, starts: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``split_words``, for the runs of bytes that ``solid`` marks."""
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = solid[edges]
    first = np.searchsorted(np.flatnonzero(begins), starts)
    letters = data[solid]
    return letters, np.append(np.flatnonzero(begins[solid]), len(letters)), first


def word_array(letters: np.ndarray, at: np.ndarray) -> pa.Array:
    """Words as an Arrow array."""
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[begin:end] for every pair of ends, from one running sum. Equal content, equal hash."""
    up, down = _powers(1 << max(12, int(len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE[data]


def word_hashes(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(_BYTE[letters], at[:-1], at[1:])


def sliding(reduce: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, in log(width) passes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = reduce(x[: len(x) - step], x[step:])
        have += step
    return x


def join_words(letters: np.ndarray, at: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    length = np.diff(at)[keep]
    # Every kept word is followed by a blank; the last one of each text is cut off below.
    out = np.full(length.sum() + len(length), 0x20, dtype=np.uint8)
    out[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = letters[np.repeat(keep, np.diff(at))]
    kept_before = np.append(0, np.cumsum(keep))[first]
    ends = np.append(0, np.cumsum(length + 1))[kept_before].tolist()
    raw = out.tobytes()
    return pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())
