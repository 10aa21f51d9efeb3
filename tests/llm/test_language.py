"""Language identification: accuracy on documents that were not learned from."""

import os
import tracemalloc

import pytest

from ticketlens.llm import language, queries

from tests.llm.texts import ODD, documents


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.document_languages(spark, folder).collect()
    held = [r for r in found if r.held_out and lang[r.doc_id] is not None]
    assert len(found) == len(lang) and len(held) > 100
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held)
    assert sum(r.accepted for r in held) >= 0.99 * len(held)


@pytest.fixture(scope="module")
def model():
    english = [f"the house number {i} stands at the end of this street and has a garden" for i in range(80)]
    german = [f"das haus nummer {i} steht am ende dieser strasse und hat einen garten" for i in range(80)]
    return language.fit(english + german, ["en"] * 80 + ["de"] * 80)


def test_odd_rows(spark, model):
    found = language.identify(documents(spark, ODD + [(1, "12 + 30 = 42 !")]), model).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902, 907, 1}
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in found)
    assert language.identify(documents(spark, []), model).count() == 0
    nothing = language.fit_sample(documents(spark, ODD))  # no labels at all
    assert {r.lang_pred for r in language.identify(documents(spark, ODD), nothing).collect()} == {"und"}


def test_rejected_documents_go(spark, model):
    docs = documents(spark, [(1, "the garden of this house"), (2, None), (3, "12 34"), (4, "ende dieser strasse")])
    kept = language.recognised(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_unlearned_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("length(text) > 400")
    texts = {k: [r.text for r in docs.where(f"lang = '{k}'").orderBy("doc_id").collect()] for k in ("en", "de", "fr")}
    learned = [(t, k) for k in ("en", "de") for t in texts[k][30:]]
    model = language.fit(*map(list, zip(*learned)))
    accepted = lambda found: sum(r.accepted for r in language.identify(documents(spark, list(enumerate(found))), model).collect()) / len(found)
    assert accepted(texts["fr"]) < 0.1
    assert accepted(texts["en"][:30] + texts["de"][:30]) > 0.95
    assert accepted([f"{a[:300]} {b[:300]}" for a, b in zip(texts["en"][:30], texts["de"])]) > 0.95
    assert accepted([w for t in texts["en"][:30] for w in t.split()[:2]]) > 0.95


def test_sample_is_bounded_whatever_the_ids(spark, monkeypatch):
    rows = [(None, f"text {i}", "en") for i in range(900)] + [(5, f"texte {i}", "fr") for i in range(900)] + [(i, "Satz", "de") for i in range(20)]
    monkeypatch.setattr(language, "fit", lambda texts, labels: (texts, labels))
    texts, labels = language.fit_sample(documents(spark, rows), per_language=50)
    assert {k: labels.count(k) for k in set(labels)} == {"en": 50, "fr": 50, "de": 20}
    assert len(set(texts)) == 101


def test_training_holds_little_besides_the_texts():
    texts = [" ".join(f"word{i * j % 997}" for j in range(1, 150)) for i in range(2000)]  # made up
    tracemalloc.start()
    language.fit(texts, ["en", "de"] * 1000, epochs=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90e6
