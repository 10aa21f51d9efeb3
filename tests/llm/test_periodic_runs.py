"""Periodic runs against a comparison of the words at every distance."""

import random
import time

import numpy as np

from ticketlens.llm.periodic_runs import find_runs, periodic_stretches

from tests.llm.texts import ODD, documents, words


def all_runs(w):
    """(start, length, smallest period) of every stretch with three periods or more."""
    best = {}
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j > i and j + p - i >= 3 * p:
                best.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((a, n, p) for (a, n), p in best.items())


def repeating_text(rng):
    """Random words of small or large vocabularies between repeats of many periods, some of them nested."""
    size, w = rng.choice([1, 2, 3, 5, 50]), []
    for _ in range(rng.randrange(6)):
        w += [rng.randrange(size) for _ in range(rng.randrange(30))]
        p = rng.choice([1, 2, 3, 5, 11, 12, 13, 17, 24, 31, 40, 60])
        unit = [rng.randrange(size) for _ in range(p)]
        unit = unit[: p // 3] * 3 if rng.random() < 0.3 and p > 3 else [0] * (p - 1) + [1] if rng.random() < 0.2 else unit
        w += (unit * 9)[: rng.choice([2 * p, 3 * p - 1, 3 * p, 3 * p + 1, 4 * p, 7 * p + p // 2])]
    return " ".join(f"w{x}" for x in w)


def test_all_periods(spark):
    rng = random.Random(7)
    rows = [(i, repeating_text(rng)) for i in range(500)] + ODD
    found = find_runs(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {}
    for i, t in rows:
        texts.setdefault(i, []).append(t)
    for r in found:
        w = words(texts[r.doc_id][0])
        runs = [x for x in all_runs(w) if x[1] >= 24]
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(w), sorted(runs, key=lambda x: (x[0], x[2])))
        assert r.collapsed_text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert sum(len(r.runs) for r in found) > 500
    assert find_runs(documents(spark, [])).count() == 0


def test_words_without_cubes_and_with_many():
    """The Thue-Morse word holds no run at all, the Fibonacci word very many, at all scales."""
    morse, a, b = [0], [0], [0, 1]
    while len(morse) < 2048:
        morse += [1 - x for x in morse]
    while len(b) < 1500:
        a, b = b, b + a
    for w in (morse, b):
        found = periodic_stretches(np.array(w), np.array([0, len(w)]))
        assert sorted((s, e - s, p) for s, e, p in found.tolist()) == all_runs(w)


def test_time_grows_with_the_text():
    rng = np.random.default_rng(1)
    took = []
    for n in (200_000, 800_000):
        x = rng.integers(0, 5_000, n)
        x[n // 2:] = np.resize(x[n // 2: n // 2 + n // 9], n - n // 2)
        start = time.perf_counter()
        found = periodic_stretches(x, np.array([0, n]))
        took.append(time.perf_counter() - start)
        assert [n // 9] == found[found[:, 1] - found[:, 0] >= 24][:, 2].tolist()
    assert took[1] < 12 * took[0]
