"""Source mixing: targets by a plain loop, and what the mix takes."""

import collections
import random

import pytest

from ticketlens.llm import mixing

from tests.llm.texts import ODD, documents, sentence, words


def targets(sizes: dict, weights=(5, 2, 1), most=3):
    """Shares by weight; full sources leave, and the rest share what is over, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * sizes[s]
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def corpus():
    rng = random.Random(4)
    share = {"b": 900, "a": 60, "c": 300, None: 200, "é": 25}
    rows = [(s, sentence(rng, rng.choice([5, 40, 200]))) for s, n in share.items() for _ in range(n)]
    return [(i, t, None, s) for i, (s, t) in enumerate(rows)]


def test_sources_meet_their_targets(spark):
    rows = corpus()
    source = {r[0]: r[3] for r in rows}
    sizes = collections.Counter()
    for _, t, _, s in rows:
        sizes[s] += len(words(t))
    want, taken = targets(sizes), collections.Counter()
    found = mixing.mix_rates(documents(spark, rows)).collect()
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s]) and 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(10, 0.01 * want[s]), s
    again = mixing.mix_rates(documents(spark, rows, partitions=7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_mix_repeats_whole_documents(spark):
    docs = documents(spark, corpus())
    copies = {r.doc_id: r.copies for r in mixing.mix_rates(docs).collect() if r.copies}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r.doc_id for r in mixed.collect()) == copies


def test_odd_rows(spark):
    found = mixing.mix_rates(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and all(r.taken == 0 for r in found if r.size == 0)
    assert mixing.mix_rates(documents(spark, [])).count() == 0
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
    silent = mixing.mix_rates(documents(spark, [(1, None, None, "a"), (2, " ", None, "b")])).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in silent] == [(0, 0, 0.0, 0)] * 2
