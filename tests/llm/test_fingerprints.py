"""Fingerprints: order of paragraphs, paragraphs put in and taken out, and likeness against counted runs."""

import collections
import random

from pyspark.sql import functions as F

from ticketlens.llm.fingerprints import fingerprint, likeness, with_paragraphs, without_paragraphs

from tests.llm.texts import ODD, documents, sentence


def shared_share(a: str, b: str) -> float:
    """1 - |difference|^2 / (|a|^2 + |b|^2) over counts of runs of eight bytes within a line."""
    def runs(text):
        return collections.Counter(line[i:i + 8] for line in text.encode().split(b"\n") for i in range(max(len(line) - 7, min(1, len(line)))))

    x, y = runs(a), runs(b)
    own = sum(v * v for v in x.values()) + sum(v * v for v in y.values())
    return 1 - sum((x[g] - y[g]) ** 2 for g in x | y) / own if own else 0.0


def test_order_and_updates(spark):
    rows = [("one line\nanother line\n\nthe third", "the third\none line\n\nanother line", "another line"), ("a\na\nb", "a\nb\na", "a"), ("é\n漢字", "漢字\né", "é")]
    df = spark.createDataFrame(rows, "text string, shuffled string, part string")
    df = df.withColumn("whole", fingerprint("text")).withColumn("less", without_paragraphs("whole", "part"))
    found = df.select("whole", fingerprint("shuffled").alias("other"), "less", with_paragraphs("less", "part").alias("again")).collect()
    assert all(r.whole == r.other == r.again != r.less for r in found)
    rest = spark.createDataFrame([("a\nb",)], "text string").select(fingerprint("text")).first()[0]
    assert found[1].less == rest


def test_different_texts_differ(spark):
    texts = ["", "a", "a\n", "\na b", "ab", "a\na", "a\na\na", "a a", "x" * 70_000, "x" * 70_001, "\n" * 70_000]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint("text")).collect()]
    assert len(set(found)) == len(texts)


def test_likeness(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(60):
        lines = [sentence(rng, 12) for _ in range(12)]
        kept = rng.randrange(13)
        pairs.append(("\n".join(lines), "\n".join(lines[:kept] + [sentence(rng, 12) for _ in range(12 - kept)])))
    pairs += [("same", "same"), ("", ""), ("one", "other"), ("", "text")]
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    assert all(abs(r.near - shared_share(r.a, r.b)) < 0.25 for r in found if r.a != r.b)
    errors = [r.near - shared_share(r.a, r.b) for r in found if r.a != r.b]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert all(r.near == 1.0 for r in found if r.a == r.b)


def test_odd_rows(spark):
    found = documents(spark, ODD).select("doc_id", "text", fingerprint("text").alias("mark")).collect()
    marks = {r.text: r.mark for r in found}
    assert len(found) == len(ODD) and None not in marks.values()
    assert marks[None] == marks[""] and len(set(marks.values())) == len(marks) - 1
    assert documents(spark, []).select(fingerprint("text")).count() == 0
    assert spark.createDataFrame([(None, None)], "a string, b string").select(likeness("a", "b")).first()[0] == 1.0
