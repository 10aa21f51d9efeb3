"""Language identification from averaged subword embeddings with a linear softmax.

A text is the average of the embeddings of its hashed subwords (runs of 1 to 4 bytes within and at
the edges of words); a linear layer gives one score per language.  The model is trained in numpy by
stochastic gradient descent on windows from a bounded sample of labelled texts, then calibrated:
a temperature makes the scores honest, and texts are rejected that hold far more subwords never seen in
training than the held-back texts of their language do.  Texts in several learned languages pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import pieces, text_bytes

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1000  # labelled texts per language that training may look at
WINDOWS = (60, 240, 720)  # bytes of the training windows cut from each sampled text
WINDOWS_AT_ONCE = 256  # read at once in training; of the others only two bytes for each subword are held
BUCKETS = 1 << 16
DIMENSIONS = 16
HASHES = 1 << 20  # told apart when asking whether a subword was seen; a bucket is 16 of them
MARGIN, LEAST_EXCESS = 1.5, 2.0  # rejected beyond this times the held-back texts' excess of unseen subwords, and beyond this excess

_LETTER = np.zeros(256, dtype=np.uint8)  # 0: no letter; small letters and bytes of longer characters stay
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash (below HASHES) and text number of every subword."""
    low = _LETTER[data]
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    keep = low > 0
    keep[:-1] |= low[1:] > 0  # of several separators, the last before a word stays
    low, text = low[keep].astype(np.uint32), text[keep]
    found, owner = [], []
    code, inside = low, low > 0
    for n in range(1, 5):
        if n > 1:
            if len(low) < n:
                break
            code = (code[:-1] << np.uint32(8)) | low[n - 1:]
            # A separator may stand first or last, not between.
            inside = (low[: len(code)] > 0) | (low[1: len(code) + 1] > 0) if n == 2 else inside[:-1] & (low[n - 2: len(low) - 1] > 0)
        good = inside & (text[: len(code)] == text[n - 1:])
        found.append(((code[good] * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(12)).astype(np.int32))
        owner.append(text[: len(code)][good])
    return np.concatenate(found or [np.zeros(0, np.int32)]), np.concatenate(owner or [np.zeros(0, np.int32)])


@dataclass
class LanguageModel:
    """Per-bucket scores (embedding times output layer), bias, temperature, and what rejection needs.

    Of n subwords, a text of language k may have ``unseen[k] * n + excess[k] * sqrt(n)`` that training
    never saw, so that a strange word or two do not reject a short text.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    seen: np.ndarray
    unseen: np.ndarray
    excess: np.ndarray
    temperature: float = 1.0

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, number of subwords (1 at least) and number of unseen ones, for each text."""
        data, starts = text_bytes(texts)
        found, owner = subwords(data, starts)
        n, bucket = len(starts) - 1, found // (HASHES // BUCKETS)
        count = np.maximum(np.bincount(owner, minlength=n), 1)
        sums = [np.bincount(owner, weights=self.table[bucket, k], minlength=n) for k in range(len(self.languages))]
        return np.stack(sums, axis=1) / count[:, None] + self.bias, count, np.bincount(owner[~self.seen[found]], minlength=n)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is accepted, for each text."""
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        logits, count, strange = self.read(texts)
        p = _softmax(logits / self.temperature)
        best, score = p.argmax(axis=1), np.where(lettered, p.max(axis=1), 0.0)
        familiar = strange <= self.unseen[best] * count + self.excess[best] * np.sqrt(count)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score, lettered & familiar


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 3, rate: float = 4.0, batch: int = 64, seed: int = 7) -> LanguageModel:
    """Train on windows of the given texts; a fifth of the texts is held back for calibration."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(HASHES, bool), np.zeros(0), np.zeros(0))
    rng = np.random.default_rng(seed)
    windows, y, held = [], [], []
    for text, label in zip(texts, labels):
        aside = rng.random() < 0.2
        raw = text.encode()
        for size in WINDOWS:
            at = int(rng.integers(0, max(1, len(raw) - size)))
            windows.append(raw[at: at + size].decode(errors="ignore"))
            y.append(languages.index(label))
            held.append(aside)
    y, held = np.array(y), np.array(held)
    seen, buckets, lengths = np.zeros(HASHES, dtype=bool), [], []
    for start in range(0, len(windows), WINDOWS_AT_ONCE):
        n = min(WINDOWS_AT_ONCE, len(windows) - start)
        # One window more is read, as the next one's first letter decides whether a separator at the end counts.
        found, owner = subwords(*text_bytes(pa.array(windows[start: start + n + 1], pa.string())))
        found, owner = found[owner < n], owner[owner < n]
        seen[found[~held[start + owner]]] = True
        buckets.append((found[np.argsort(owner, kind="stable")] // (HASHES // BUCKETS)).astype(np.uint16))
        lengths.append(np.bincount(owner, minlength=n))
    bucket, ends = np.concatenate(buckets), np.append(0, np.cumsum(np.concatenate(lengths)))
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train = np.flatnonzero(~held & (np.diff(ends) > 0))
    share = np.bincount(y[train], minlength=len(languages))
    weight = (share.sum() / np.maximum(share, 1) / len(languages)).astype(np.float32)
    steps, done = max(1, epochs * len(train) // batch), 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            if not len(some):
                continue
            step = rate * (1 - done / (steps + 1))
            done += 1
            length = ends[some + 1] - ends[some]
            row = np.repeat(np.arange(len(some)), length)
            at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(ends[some], length)
            hidden = np.add.reduceat(embed[bucket[at]], np.cumsum(length) - length) / length[:, None]
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(some)), y[some]] -= 1
            error *= weight[y[some]][:, None] / len(some)
            back = (error @ out.T / length[:, None]).astype(np.float32)
            out -= step * (hidden.T @ error).astype(np.float32)
            bias -= step * error.sum(axis=0).astype(np.float32)
            np.add.at(embed, bucket[at], -step * len(some) * back[row])
    # Without a held-back text of a language, nothing is rejected from it.
    model = LanguageModel(languages, embed @ out, bias, seen, np.ones(len(languages)), np.full(len(languages), LEAST_EXCESS))
    check = np.flatnonzero(held)
    if len(check):
        x, count, strange = model.read(pa.array([windows[i] for i in check], pa.string()))
        loss = lambda t: -np.log(_softmax(x / t)[np.arange(len(x)), y[check]] + 1e-12).mean()
        model.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
        for k in range(len(languages)):
            right = (y[check] == k) & (x.argmax(axis=1) == k)
            if right.any():
                n, new = count[right], strange[right]
                model.unseen[k] = new.sum() / n.sum()
                model.excess[k] = max(LEAST_EXCESS, MARGIN * np.quantile((new - model.unseen[k] * n) / np.sqrt(n), 0.99))
    return model


def fit_sample(docs: DataFrame, learn: Callable | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language, chosen by a hash of doc_id and text.

    Rows that repeat both count once.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    if learn is not None:
        labelled = labelled.where(learn)
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return fit([], [])
    # Twice as many are drawn first, so that the exact choice sorts few rows.
    rate = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 2 * per_language / n))])
    draw = F.pmod("_hash", F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.withColumn("_hash", F.xxhash64("doc_id", "text")).where(draw < rate[F.col("lang")]).dropDuplicates(["lang", "_hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    rows = drawn.withColumn("_place", place).where(F.col("_place") <= per_language).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document, read whole: doc_id, lang_pred, score, accepted.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter; other texts get
    the likeliest learned language, accepted or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets x languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                lang, score, ok = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(ok)],
                                                 ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose language the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, at):
                yield part.filter(pa.array(shared.value.predict(part.column(at))[2]))

    return docs.mapInArrow(run, docs.schema)
