"""Benchmark items planted in documents are found, and nothing else."""

import collections
import math
import random
import re

import pyarrow as pa
import pytest

from ticketlens.llm import decontaminate

from tests.llm.texts import ODD, documents, sentence


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.randrange(15, 60), 3000)) for i in range(60)]
    rows, holds = [], set()
    for d in range(120):
        text = sentence(rng, rng.randrange(20, 900), 3000)
        for i in rng.sample(range(60), rng.randrange(0, 3)) if d % 2 else []:
            at = rng.randrange(len(text.split()))
            w = text.split()
            copy = items[i][1].upper() if d % 3 else items[i][1].replace(" ", ", ")
            text = " ".join([*w[:at], copy, *w[at:]])
            holds.add((d, i))
        rows.append((d, text))
    return items, rows, holds


def test_finds_every_planted_item(spark, planted):
    items, rows, holds = planted
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, rows), benchmark).collect()
    # An item put into the middle of another may split it; those two may be missed together at most.
    assert {(r.doc_id, r.item_id) for r in found} <= holds
    assert len(holds) - len(found) <= 1 and len(found) == len({(r.doc_id, r.item_id) for r in found})
    clean = decontaminate.without_leaks(documents(spark, rows), benchmark)
    assert clean.columns == documents(spark, rows).columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {r.doc_id for r in found}


def test_block_bounds_skip_nothing(planted):
    """The search by blocks gives the pairs that full scores of all items give."""
    import numpy as np

    items, rows, _ = planted
    index = decontaminate.ItemIndex([i for i, _ in items], [t for _, t in items])
    pruned = index.matches(pa.array([t for _, t in rows]))
    index.block_least = np.full_like(index.block_least, -1.0)  # no block is skipped
    full = index.matches(pa.array([t for _, t in rows]))
    assert pruned[0].tolist() == full[0].tolist() and pruned[1] == full[1]


def test_scores_and_pairs_of_a_plain_search(planted):
    """Against BM25 written out over every passage and item, with word runs compared as text."""
    items, rows, _ = planted
    plain = lambda text: re.sub("[^a-z0-9]", " ", text.lower()).split()
    bags = {i: plain(t) for i, t in items}
    mean = sum(map(len, bags.values())) / len(bags)
    held = collections.Counter(w for b in bags.values() for w in set(b))
    weight = {}
    for i, b in bags.items():
        for w, n in collections.Counter(b).items():
            rarity = math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5))
            weight[i, w] = rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(b) / mean))
    own = {i: sum(weight[i, w] for w in set(b)) for i, b in bags.items()}
    runs = lambda w: {tuple(w[k: k + 3]) for k in range(len(w) - 2)}
    stride = max(map(len, bags.values()))
    want = {}
    for d, text in rows:
        text = plain(text)
        for at in range(0, len(text), stride):
            passage = text[at: at + 2 * stride]
            there = runs(passage)
            for i, b in bags.items():
                score = sum(weight.get((i, w), 0.0) for w in set(passage))
                middle = (len(b) + 1) // 2
                if score >= 0.6 * own[i] and all(len(part & there) >= 0.5 * len(part) for part in (runs(b[:middle]), runs(b[middle:]))):
                    want[d, i] = max(want.get((d, i), 0.0), score)
    index = decontaminate.ItemIndex([i for i, _ in items], [t for _, t in items])
    text, ids, score, *_ = index.matches(pa.array([t for _, t in rows]))
    found = {(rows[t][0], i): s for t, i, s in zip(text, ids, score)}
    assert len(want) > 30 and found == pytest.approx(want, rel=1e-4)


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (None, "an item without an id")], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, ODD), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(903, 3)}
    assert decontaminate.find_leaks(documents(spark, ODD), benchmark.where("false")).count() == 0
    assert decontaminate.without_leaks(documents(spark, []), benchmark).count() == 0
