"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph (a line of text) is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane modulo a power of two.  So the order of paragraphs does not
matter, and a paragraph is put in or taken out by adding or subtracting its vector, without the rest
of the text.

A vector has two parts.  Eight lanes of 64 bits come from a cryptographic hash of the whole paragraph
and settle equality.  256 lanes of 16 bits hold the paragraph's runs of eight bytes, each as +1 or -1 in
one lane.  They are sums too, and the squared length of the difference of two fingerprints estimates
how many runs the texts do not share, which gives a likeness from 0 to 1.

The functions below take and return columns:

    docs.withColumn("fingerprint", fingerprint("text"))
    docs.withColumn("fingerprint", with_paragraphs("fingerprint", "added_text"))
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ticketlens.llm.text import mix, pieces, text_bytes

GRAM = 8
LANES = 256
KEYS = 8
LINE_FEED = 0x0A
# Estimates from 256 lanes have a standard error of about 1/16 for texts with nothing in common.


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; places beyond the end count as zero."""
    padded = np.append(data, np.zeros(16, dtype=np.uint8))
    out = np.empty(len(data) + 8, dtype=np.uint64)
    for shift in range(8):
        row = out[shift::8]
        row[:] = np.frombuffer(padded, dtype="<u8", offset=shift, count=len(row))
    return out[: len(data)]


def fingerprint_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of texts in two parts, one row each. A null text counts as empty."""
    data, starts = text_bytes(texts)
    size = np.diff(starts)
    # Paragraph ends: every line feed, and the end of every text.
    ends = np.concatenate([np.flatnonzero(data == LINE_FEED), starts[1:]])
    owner = np.concatenate([np.searchsorted(starts, ends[: len(ends) - len(size)], side="right") - 1, np.arange(len(size))])
    order = np.lexsort((ends, owner))
    ends, owner = ends[order], owner[order]
    first = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    begins = np.where(first, starts[owner], np.append(0, ends[:-1] + 1)[: len(ends)])

    raw = data.tobytes()
    hashed = b"".join(hashlib.blake2b(raw[a:b]).digest() for a, b in zip(begins.tolist(), ends.tolist()))
    keys = np.add.reduceat(np.frombuffer(hashed, dtype="<u8").reshape(-1, KEYS), np.flatnonzero(first), axis=0)

    # A run of eight bytes stays within its paragraph; a shorter paragraph is one run.
    whole = np.ones(len(data) + 1, dtype=bool)
    for back in range(1, GRAM):
        whole[np.maximum(ends - back, begins)] = False
    whole[ends] = False
    length = ends - begins
    whole[begins[length >= GRAM]] = True
    short = begins[(length > 0) & (length < GRAM)]
    whole[short] = True
    gram = _grams(data)
    gram[short] &= (np.uint64(1) << (np.uint64(8) * length[(length > 0) & (length < GRAM)].astype(np.uint64))) - np.uint64(1)
    whole = whole[: len(data)]
    gram = mix(gram[whole] + np.uint64(1))
    lane = np.repeat(np.arange(len(size)) * LANES, size)[whole] + (gram >> np.uint64(56)).astype(np.int64)
    sign = 1.0 - 2.0 * ((gram >> np.uint64(32)) & np.uint64(1)).astype(np.float64)
    sums = np.bincount(lane, weights=sign, minlength=len(size) * LANES).astype(np.int64)
    return keys, sums.reshape(-1, LANES).astype(np.uint16)


def _written(keys: np.ndarray, lanes: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(k.tobytes() + v.tobytes()).decode() for k, v in zip(keys, lanes)], pa.string())


def _read(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The parts of written fingerprints; a null one is that of nothing, all zeros."""
    width = 8 * KEYS + 2 * LANES
    raw = b"".join(bytes(width) if f is None else base64.b64decode(f) for f in fingerprints.to_pylist())
    table = np.frombuffer(raw, dtype=np.uint8).reshape(-1, width)
    return table[:, : 8 * KEYS].copy().view("<u8"), table[:, 8 * KEYS :].copy().view("<u2")


def _of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [fingerprint_vectors(p.column("text")) for p in pieces(pa.RecordBatch.from_arrays([texts], ["text"]))]
    if not found:
        return np.zeros((0, KEYS), "<u8"), np.zeros((0, LANES), "<u2")
    return np.concatenate([k for k, _ in found]), np.concatenate([v for _, v in found])


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text, as base64. Null and empty texts have that of one empty paragraph."""
    return _written(*_of_texts(texts))


@F.arrow_udf(StringType())
def with_paragraphs(fingerprints: pa.Array, texts: pa.Array) -> pa.Array:
    """A fingerprint after the paragraphs of a text were put in, at any place."""
    (k, v), (k2, v2) = _read(fingerprints), _of_texts(texts)
    return _written(k + k2, v + v2)


@F.arrow_udf(StringType())
def without_paragraphs(fingerprints: pa.Array, texts: pa.Array) -> pa.Array:
    """A fingerprint after the paragraphs of a text were taken out."""
    (k, v), (k2, v2) = _read(fingerprints), _of_texts(texts)
    return _written(k - k2, v - v2)


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How much of two texts is the same, from 0 to 1, by their fingerprints; 1 if these are equal.

    Estimates 2 * shared / (own + other) over runs of eight bytes.
    """
    (k, v), (k2, v2) = _read(left), _read(right)
    a, b = v.view("<i2").astype(np.float64), v2.view("<i2").astype(np.float64)
    apart = (v - v2).view("<i2").astype(np.float64)
    own = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    found = np.clip(1.0 - (apart * apart).sum(axis=1) / np.maximum(own, 1.0), 0.0, 1.0)
    equal = (k == k2).all(axis=1) & (v == v2).all(axis=1)
    # Different texts without a shared run are not alike, even if both are empty of runs.
    return pa.array(np.where(equal, 1.0, np.where(own > 0, found, 0.0)))
