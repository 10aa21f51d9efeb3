"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ticketlens.llm import spelling

from tests.llm.texts import ODD, documents


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(texts, min_letters=5, min_count=3):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)))
    n = {w: c for w, c in seen.items() if c >= min_count and len(w) >= min_letters}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, n[w], len(near[w]), form[w], n.get(form[w]), root))
    return out


def corpus():
    """Made-up words of few letters, many one edit apart, with accents, capitals and signs between them."""
    rng = random.Random(11)
    base = ["".join(rng.choice("abcdeéÿÀ×") for _ in range(rng.randrange(3, 9))) for _ in range(250)]
    rows = []
    for i in range(300):
        text = []
        for _ in range(40):
            w = base[int(250 * rng.random() ** 3)]
            if rng.random() < 0.2:
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "a", "é", "zb"]) + w[at + rng.randrange(2):]
            text.append(w.upper() if rng.random() < 0.1 else w)
        rows.append((i, rng.choice([" ", "-", "1", " Ā"]).join(text)))
    long = "x" * 70_000
    return rows + ODD + [(i, f"{long} {long[:-1]}") for i in range(3000, 3003)] + [(None, "colour color")] * 2 + [(4000, "colour")] * 3 + [(4001, "color"), (4002, "plinth " * 12 + "plinthe " * 6 + "plinthes " * 3)]


@pytest.mark.parametrize("node_words", [spelling.NODE_WORDS, 40], ids=["few nodes", "many nodes"])
def test_matches_all_pairs(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "NODE_WORDS", node_words)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 200)
    rows = corpus()
    found = spelling.group_variants(documents(spark, rows)).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = all_pairs([t for _, t, *_ in rows])
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 200
    assert any(w != form != root for w, _, _, form, _, root in want if form)  # chains of forms


def test_small_blocks_of_pairs(monkeypatch):
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 50)
    words = sorted({w for w, *_ in all_pairs([t for _, t in corpus()[:300]], 1, 1)})[:400]
    trie = spelling.Trie(words, spelling.np.zeros(len(words), dtype=int))
    i, j = spelling.near_words(trie, trie)
    assert len(i) == sum(one_edit(a, b) for k, a in enumerate(words) for b in words[:k]) and all(one_edit(words[a], words[b]) for a, b in zip(i, j))


def test_no_words(spark):
    assert spelling.group_variants(documents(spark, [])).count() == 0
    assert spelling.group_variants(documents(spark, [(1, "rare words only"), (2, None)])).count() == 0
