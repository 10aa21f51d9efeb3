"""Shards: balance in all measures, groups kept together, gapless slots."""

import collections
import random
import zlib

from ticketlens.llm import packing

from tests.llm.texts import ODD, documents, sentence


def test_balanced_shards(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.choice([3, 50, 400]))) for i in range(6000)]
    rows += [(6000 + i, "copied text " * 20) for i in range(3000)]  # a third of all rows
    found = packing.pack_shards(documents(spark, rows), 24).collect()
    text = dict(rows)
    assert len(found) == len(rows)
    slots, size = collections.defaultdict(list), collections.Counter()
    shards = collections.defaultdict(set)
    for r in found:
        raw = text[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "bytes")
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
        shards[text[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 24
    assert max(size.values()) < 1.02 * mean and min(size.values()) > 0.98 * mean
    assert sum(len(s) > 1 for s in shards.values()) <= 1  # only the group larger than a shard is divided


def test_large_group_without_ids(spark):
    """A large group is dealt out evenly also where all its doc_ids are null, or all the same."""
    rng = random.Random(9)
    for doc_id in (None, 5):
        rows = [(10 + i, sentence(rng, 50)) for i in range(3000)] + [(doc_id, "copied text " * 40)] * 3000
        size = collections.Counter()
        for r in packing.pack_shards(documents(spark, rows), 24).collect():
            size[r.shard] += r["size"]
        assert max(size.values()) < 1.05 * sum(size.values()) / 24 and min(size.values()) > 0.95 * sum(size.values()) / 24


def test_odd_rows(spark):
    found = packing.pack_shards(documents(spark, ODD), 4).collect()
    assert len(found) == len(ODD) and {r["size"] for r in found if r.doc_id in (900, 901, 907)} == {8}
    assert len({(r.shard, r.slot) for r in found}) == len(ODD)
    assert packing.pack_shards(documents(spark, [])).count() == 0
