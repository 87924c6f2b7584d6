"""Tests for language identification: held-out accuracy and rejection rules."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from fleetgauge.llm import jobs
from fleetgauge.llm.language import MAX_LANGUAGES, fit_languages, identify_languages
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

KNOWN_LANGUAGES = ("en", "de", "es")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, rng.choice([2, 8, 40, 150]), lang), lang)
        for doc_id, lang in enumerate(KNOWN_LANGUAGES * 120)
    ]
    return fit_languages(
        documents(spark, [*rows, (-1, None, "en"), (-2, "no label", None)]),
        sample_size=50,
    )


def classify(model, texts):
    languages, scores, rejected, _ = model.classify(pa.array(texts))
    assert ((scores >= 0) & (scores <= 1)).all()
    return languages.to_pylist(), rejected.tolist()


@pytest.mark.parametrize("words", [3, 30, 100_000])
def test_unseen_texts_of_any_length_are_identified_and_accepted(model, words):
    texts = [
        generate_text(random.Random(words), words, lang).upper()
        for lang in KNOWN_LANGUAGES
    ]
    assert classify(model, texts) == (list(KNOWN_LANGUAGES), [False] * 3)


def test_classification_uses_full_text(model):
    rng = random.Random(1)
    assert classify(
        model, [generate_text(rng, 500, "en") + generate_text(rng, 20_000, "de")]
    )[0] == ["de"]


def test_unknown_languages_get_nearest_label_but_are_rejected(model):
    languages, rejected = classify(
        model, [generate_text(random.Random(2), 80, lang) for lang in ("ru", "fi")]
    )
    assert set(languages) <= set(KNOWN_LANGUAGES) and rejected == [True, True]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_by_doc_id(
        identify_languages(documents(spark, enumerate([None, "", "12 + 3 😀"])), model)
    )
    assert {
        (row["lang_pred"], row["score"], row["rejected"]) for row in rows.values()
    } == {("und", 0.0, True)}


def test_language_with_two_scripts_gets_centroids_for_both(spark):
    rng = random.Random(3)
    script_labels = [("ru", "sr"), ("fi", "sr"), ("en", "en")] * 40
    rows = [
        (doc_id, generate_text(rng, 60, script), lang)
        for doc_id, (script, lang) in enumerate(script_labels)
    ]
    model = fit_languages(documents(spark, rows))
    languages, scores, *_ = model.classify(
        pa.array([generate_text(rng, 300, "ru"), generate_text(rng, 300, "fi")])
    )
    assert languages.to_pylist() == ["sr", "sr"] and scores.min() > 0.9


@pytest.mark.parametrize("rare, sample_size", [(50, 1000), (15, 100)])
def test_rare_script_gets_centroid_but_noise_and_mislabeled_texts_do_not(
    spark, rare, sample_size
):
    rng = random.Random(4)

    def generate_noise() -> str:
        # Synthetic gibberish that simulates random keystrokes.
        return " ".join("".join(rng.choices("qxzj", k=6)) for _ in range(60))

    script_labels = (
        [("fi", "sr")] * (1000 - rare) + [("ru", "sr")] * rare + [("en", "en")] * 1000
    )
    examples = [
        (generate_text(rng, 60, script), lang)
        for script, lang in [*script_labels, *[("en", "sr")] * 15, ("ru", "en")]
    ]
    examples += [(generate_noise(), lang) for lang in ("sr", "en") * 15]
    docs = documents(
        spark, [(doc_id, *example) for doc_id, example in enumerate(examples)]
    )
    model = fit_languages(docs, sample_size=sample_size)
    for script, lang in [("ru", "sr"), ("fi", "sr"), ("en", "en")]:
        assert classify(model, [generate_text(rng, 60, script) for _ in range(50)]) == (
            [lang] * 50,
            [False] * 50,
        )
    assert classify(model, [generate_noise()])[1] == [True]


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    model = fit_languages(documents(spark, [(1, "some words")]))
    assert classify(model, ["some words", "42"]) == (["und", "und"], [False, True])


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            documents(
                spark,
                [(doc_id, "word", str(doc_id)) for doc_id in range(MAX_LANGUAGES + 1)],
            )
        )


def test_held_out_accuracy_on_medium_dataset(spark, medium_tables):
    ground_truth = collect_by_doc_id(jobs.read_documents(spark, medium_tables))
    held_out = [
        row
        for row in collect_by_doc_id(
            jobs.document_languages(spark, medium_tables)
        ).values()
        if row["held_out"]
    ]
    assert 200 < len(held_out) < 300
    assert sum(
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) <= 0.02 * len(held_out)
