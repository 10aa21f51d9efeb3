"""Removal of repeated bytes and of repeated words against a look at every window."""

import collections
import hashlib
import random

import pytest

from ticketlens.llm import anchors, column_bwt, repeats

from tests.llm.texts import ODD, documents, sentence, words


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def earlier_bytes(rows, size=100):
    """(n_bytes, n_removed, n_spans, digest) of each document."""
    seen, out = {}, []
    data = [((i is not None, i or 0), (t or "").encode()) for i, t, *_ in rows]
    for key, raw in data:
        for at in range(len(raw) - size + 1):
            s = raw[at:at + size]
            seen[s] = min(seen.get(s, (key, at)), (key, at))
    for key, raw in data:
        gone = bytearray(len(raw))
        for at in range(len(raw) - size + 1):
            if seen[raw[at:at + size]] < (key, at):
                gone[at:at + size] = b"\x01" * size
        n_spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key[1] if key[0] else None, len(raw), sum(gone), n_spans, sha(bytes(b for b, g in zip(raw, gone) if not g))))
    return out


def repeated_words(rows, size=35):
    count, out = collections.Counter(), []
    for _, t, *_ in rows:
        w = words(t)
        count.update(tuple(w[a:a + size]) for a in range(len(w) - size + 1))
    for i, t, *_ in rows:
        w = words(t)
        gone = [False] * len(w)
        for a in range(len(w) - size + 1):
            if count[tuple(w[a:a + size])] > 1:
                gone[a:a + size] = [True] * size
        out.append((i, len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g).encode())))
    return out


@pytest.fixture(scope="module")
def corpus():
    """Passages of various lengths around the limits, shared between and within documents."""
    rng = random.Random(5)
    shared = [sentence(rng, n) for n in (18, 25, 34, 35, 36, 60, 200)]
    rows = []
    for d in range(90):
        parts = [sentence(rng, rng.randrange(0, 60))]
        for _ in range(rng.randrange(0, 4)):
            parts += [rng.choice(shared), sentence(rng, rng.randrange(0, 9))]
        rows.append((d, " ".join(parts)))
    same = "ab" * 300 + " " + "é" * 200  # a text that repeats itself
    rows += [(100, same), (101, same), (102, "x " * 300), (103, "x " * 90), (104, rows[3][1]), (105, "tail " + rows[3][1])]
    return rows + ODD


@pytest.fixture(params=[1, 200, 100_000], ids=["no hot anchors", "some hot anchors", "all anchors hot"])
def hot(request, monkeypatch):
    monkeypatch.setattr(anchors, "HOT_DIVISOR", request.param)


def test_earlier_strings(spark, corpus, hot):
    found = column_bwt.remove_earlier(documents(spark, corpus)).collect()
    key = lambda r: (str(r[0]), r[4])
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found), key=key) == sorted(earlier_bytes(corpus), key=key)


def test_different_texts_under_one_id(spark, hot):
    """Both texts of document 2 lose what document 1 has."""
    rng = random.Random(12)
    shared = sentence(rng, 100)[:470]
    rows = [(1, sentence(rng, 20) + shared), (2, shared + sentence(rng, 30)), (2, sentence(rng, 9) + shared), (None, sentence(rng, 40) + shared[:300]), (None, shared[:200])]
    found = column_bwt.remove_earlier(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == sorted((str(x[0]), x[2]) for x in earlier_bytes(rows))


def test_anchors_with_many_surroundings(spark, corpus, monkeypatch):
    monkeypatch.setattr(column_bwt, "BLOCK_ROWS", 2)  # all but the smallest groups go window by window
    found = column_bwt.remove_earlier(documents(spark, corpus)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == sorted((str(x[0]), x[2]) for x in earlier_bytes(corpus))


def test_repeated_passages(spark, corpus, hot):
    found = repeats.remove_repeats(documents(spark, corpus)).collect()
    key = lambda r: (str(r[0]), r[3])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found), key=key) == sorted(repeated_words(corpus), key=key)


def test_kept_content_and_empty_tables(spark):
    docs = documents(spark, [(1, "one  two\tthree"), (2, None)])
    assert {r.kept_text for r in repeats.remove_repeats(docs, with_text=True).collect()} == {"one two three", ""}
    assert {bytes(r.kept_bytes) for r in column_bwt.remove_earlier(docs, with_bytes=True).collect()} == {b"one  two\tthree", b""}
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
    assert column_bwt.remove_earlier(documents(spark, [])).count() == 0
