"""Secret scan against the patterns applied by Python, and ownership counts. All credentials are made up."""

import time
import hashlib
import random
import re

from ticketlens.llm import secrets

from tests.llm.texts import ODD, documents, sentence

ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 12]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 16])


def made_up(rng):
    value = "".join(rng.choice("0123456789abcdefABCXYZ+/_.=-") for _ in range(rng.randrange(8, 40)))
    key = rng.choice(["password", "PassWd", "secret", "TOKEN", "apikey", "Api_Key", "pass", "token token"])
    return rng.choice([
        f"{key}{rng.choice(['=', ': ', ' = ', '\": \"', ' '])}{value}", "AKIA" + "".join(rng.choice("ABCD0123") for _ in range(rng.randrange(10, 20))),
        "AKIAKIA" + "Z" * 14, "".join(rng.choice("0123456789abcdef") for _ in range(rng.randrange(10, 40))), "é😀" + value])


def test_base_spans(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(x for _ in range(rng.randrange(0, 6)) for x in (sentence(rng, 3), made_up(rng)))) for i in range(400)] + ODD
    found = secrets.scan_secrets(documents(spark, rows)).collect()
    want = []
    for i, t, *_ in rows:
        spans = base_spans(t)
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        want.append((str(i), *[sum(k == n for _, k, _ in spans) for n in range(3)], hashlib.sha256(listed.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == sorted(want)


def test_ownership(spark):
    live, example = "Zx9" + "kQ2w" * 6, "Ab1" + "cD3e" * 6
    rows = [(1, f"x {live} y", None, "a"), (2, f"again {live}", None, "a"), *[(10 + i, f"see {example}", None, f"o{i}") for i in range(3)]]
    found = {r.doc_id: r for r in secrets.scan_secrets(documents(spark, rows)).collect()}
    assert found[1].spans == "owned:2:29" and (found[2].n_live, found[2].n_examples) == (1, 0)
    assert found[10].spans == "" and (found[10].n_live, found[10].n_examples) == (0, 1)
    assert secrets.scan_secrets(documents(spark, [])).count() == 0


def test_many_repositories_of_one_owner_make_an_example(spark):
    copied, few = "Qw7" + "eR5t" * 6, "Yu3" + "iO9p" * 6  # made up for the test
    rows = [(i, f"see {copied}", None, "a") for i in range(secrets.EXAMPLE_REPOSITORIES)]
    rows += [(100 + i, f"see {few}", None, "a") for i in range(secrets.EXAMPLE_REPOSITORIES - 1)] + [(100, f"see {few}", None, "a")] * 5
    found = secrets.scan_secrets(documents(spark, rows)).collect()
    assert {(r.spans, r.n_live, r.n_examples) for r in found if r.doc_id < 100} == {("", 0, 1)}
    assert {(r.spans, r.n_live, r.n_examples) for r in found if r.doc_id >= 100} == {("owned:4:31", 1, 0)}


def test_many_matches_in_one_text(spark):
    """Made-up hex strings: four times as many in one text take about four times as long."""
    took = []
    for n in (8_000, 32_000):
        docs = documents(spark, [(1, " ".join(f"{i:020x} token=Aa{i:012d}" for i in range(n)))])
        start = time.perf_counter()
        row = secrets.scan_secrets(docs).first()
        took.append(time.perf_counter() - start)
        assert (row.n_hex, row.n_assign) == (n, n)
    assert took[1] < 6 * took[0]
