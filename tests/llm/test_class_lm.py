"""The class model: exact base scores, a true distribution, and better held-out scores than single words."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import class_lm, queries
from ticketlens.llm.work import Workspace

from tests.llm.texts import ODD, documents, words


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def scored(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    return docs, queries.document_likelihoods(spark, folder).collect()


def test_base_scores(scored):
    docs, rows = scored
    count = collections.Counter()
    for r in rows:
        if not r.held_out:
            count.update(lower(w) for w in words(docs[r.doc_id]))
            count["\n"] += 1  # the end of a text; no word holds a line break
    n, v = sum(count.values()), len(count)
    for r in rows:
        tokens = [*map(lower, words(docs[r.doc_id])), "\n"]
        base = sum(math.log10((count[t] + 1) / (n + v + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_held_out_texts_score_above_single_words(scored):
    held = [r for r in scored[1] if r.held_out]
    assert len(held) > 50 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT", 12)
    texts = documents(spark, [(i, f"the cat{i} sat on mat{i % 7} . the dog{i % 3} ran") for i in range(60)]).select("text")
    model, words = class_lm.fit(texts, Workspace(spark, "test-lm"))
    rows = words.collect()
    assert sum(r._n for r in rows) + 60 == model.n_tokens
    mass = np.bincount(model.of_endings, minlength=class_lm.CLASSES).astype(float)  # one unseen word for each ending
    mass[model.end_class] += 60
    for r in rows:
        mass[r._class] += r._n + (not r._placed)
    assert np.allclose(mass, model.size)
    assert {r._placed for r in rows if r._n >= class_lm.LEAST} == {True} and not all(r._placed for r in rows)


def test_words_move_to_the_likeliest_class():
    """Against the likelihood computed anew for every class."""
    rng = np.random.default_rng(4)
    table = rng.integers(5, 90, (6, 6)).astype(float)
    size = table.sum(axis=1)
    after, before = np.zeros((40, 6)), np.zeros((40, 6))
    own = rng.integers(0, 6, 40)
    for w in range(40):
        np.add.at(after[w], rng.integers(0, 6, 5), 1)
        np.add.at(before[w], rng.integers(0, 6, 5), 1)
    f = lambda x: float(sum(v * math.log(v) for v in np.ravel(x) if v > 0))

    def likelihood(w, k, side, near):
        bigrams = table.copy() if side else table.T.copy()
        bigrams[own[w]] = np.maximum(bigrams[own[w]] - near, 0)
        bigrams[k] += near
        return f(bigrams)

    for w, k in enumerate(class_lm.best_classes(table, size, own, after, before)):
        total = []
        for to in range(6):
            moved = size.copy()
            moved[own[w]] -= 5
            moved[to] += 5
            total.append(likelihood(w, to, True, after[w]) + likelihood(w, to, False, before[w]) - 2 * f(moved))
        assert total[k] == pytest.approx(max(total), abs=1e-9)


def test_joined_words_score_as_those_in_memory(spark, monkeypatch):
    rng = np.random.default_rng(5)
    docs = documents(spark, [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.3, 30) % 500)) for i in range(200)] + ODD)
    held = F.col("doc_id") % 5 == 0
    monkeypatch.setattr(class_lm, "FREQUENT", 20)
    want = sorted(class_lm.score_texts(docs, F.coalesce(held, F.lit(False))).collect(), key=str)
    monkeypatch.setattr(class_lm, "IN_MEMORY", 30)
    got = sorted(class_lm.score_texts(docs, F.coalesce(held, F.lit(False))).collect(), key=str)
    by_id = lambda rows: sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows)
    assert by_id(got) == by_id(want)


def test_odd_rows(spark):
    rows = class_lm.score_texts(documents(spark, ODD), F.lit(False)).collect()
    assert len(rows) == len(ODD) and all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (900, 901, 902, 907)} == {1}
    unseen = class_lm.score_texts(documents(spark, ODD), F.lit(True)).collect()  # nothing to learn from
    assert {r.n_known for r in unseen} == {0} and all(math.isfinite(r.score) for r in unseen)
    assert class_lm.score_texts(documents(spark, []), F.lit(False)).count() == 0
