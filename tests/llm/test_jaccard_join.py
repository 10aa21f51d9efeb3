"""Near duplicates against all pairs by brute force."""

import random

from ticketlens.llm import jaccard_join

from tests.llm.texts import ODD, documents, sentence, words


def grams(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    """doc_id -> (class_id, group_id, n_links) for distinct ids."""
    texts = {}
    for i, t, *_ in rows:
        texts.setdefault(t or "", []).append(i)
    sets = {t: grams(t) for t in texts}
    links = {t: [u for u in texts if u != t and sets[t] and sets[u] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])] for t in texts}
    out = {}
    for t, ids in texts.items():
        group, new = {t}, [t]
        while new:
            new = [u for x in new for u in links[x] if u not in group]
            group.update(new)
        for i in ids:
            out[i] = (min(ids), min(min(texts[u]) for u in group), len(links[t]))
    return out


def near_copies():
    rng, rows = random.Random(1), []
    for g in range(25):
        base = sentence(rng, 120).split()
        for _ in range(rng.randrange(1, 12)):
            changed = list(base)
            for _ in range(rng.randrange(0, 5)):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(99)}"
            rows.append((len(rows), " ".join(changed)))
    return rows + [(len(rows) + i, rows[3][1]) for i in range(40)]


def test_equals_all_pairs(spark):
    rows = near_copies()
    found = jaccard_join.near_duplicates(documents(spark, rows).drop("_row")).collect()
    assert {r.doc_id: (r.class_id, r.group_id, r.n_links) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_buckets_over_the_block_size(spark):
    # One group of alike texts larger than a block: every link still counts once.
    rng = random.Random(2)
    base = sentence(rng, 200).split()
    rows = [(i, " ".join([*base[:i % 190], f"y{i}", *base[i % 190 + 1:]])) for i in range(1300)]
    found = jaccard_join.near_duplicates(documents(spark, rows).drop("_row")).collect()
    assert {r.n_links for r in found} == {1299} and {r.group_id for r in found} == {0}


def test_odd_rows(spark):
    found = jaccard_join.near_duplicates(documents(spark, ODD).drop("_row")).collect()
    assert len(found) == len(ODD) and all(r.n_links == 0 for r in found)
    assert {r.class_id for r in found if r.doc_id in (900, 901, 907)} == {900}
    assert jaccard_join.near_duplicates(documents(spark, [])).count() == 0


def test_one_of_each_group_keeps_all_columns(spark):
    rows = near_copies()
    docs = documents(spark, rows)
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g, _ in expected(rows).values()})
    assert jaccard_join.one_of_each_group(documents(spark, [])).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 40) for _ in range(12)]
    ids = [None] * 5 + [7] * 4 + [1, 2, 3]
    rows = list(zip(ids, texts)) + [(None, texts[0]), (7, texts[5]), (8, texts[9])]  # the last three repeat others
    kept = jaccard_join.one_of_each_group(documents(spark, rows)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
