import random

import numpy as np
import pytest

from tests.comparison import to_sorted_records, values
from tests.llm.corpora import SYLLABLES, make_corpus_df, edge_case_rows, random_text
from tickloom.llm.language_id import (
    NgramVectorizer,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

LABELLED_ROWS = [
    *(
        (random_text(seed, 5 + seed, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ),
    *[(random_text(1, 30), "north")] * 100,
    (None, "south"),
    ("12345", "digits"),
    (random_text(2, 30), None),
]


def make_labelled_df(spark, rows=LABELLED_ROWS):
    return spark.createDataFrame(rows, "text STRING, lang STRING").selectExpr(
        "*", "0 AS rank", "0 AS lot"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark), landmarks=60)


def test_kernel_equals_normalized_shared_ngram_count():
    def extract_ngrams(text: str) -> set[str]:
        return {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        } - {" "}

    _, vectors = NgramVectorizer(3, 22).vectors(["Abba,  ÄB!", "", "ab ab äb", "7"])
    left_ngrams = extract_ngrams(" abba äb ")
    right_ngrams = extract_ngrams(" ab ab äb ")
    assert vectors[0] @ vectors[2] == pytest.approx(
        len(left_ngrams & right_ngrams) / np.sqrt(len(left_ngrams) * len(right_ngrams))
    )
    assert not vectors[[1, 3]].any()


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, random_text(1000 + n, n, language))
        for language in SYLLABLES
        for n in (3, 10, 100, 200_000)
    ]
    docs = make_corpus_df(
        spark,
        [(doc_id, text) for doc_id, (_, text) in enumerate(cases)],
        "lang",
        "score",
        "results",
    )
    predictions = to_sorted_records(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row["lang_pred"] for row in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.6 < row["score"] <= 1 for row in predictions)


def test_end_of_long_text_affects_prediction(spark, model):
    docs = make_corpus_df(spark, [(1, "sk " * 500_000 + random_text(1, 300, "east"))])
    assert values(identify_languages(docs, model), "lang_pred") == ["east"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "123 ?!"), (2, "́"), *edge_case_rows()]
    predictions = to_sorted_records(
        identify_languages(make_corpus_df(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in SYLLABLES
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )


def test_filter_rejects_unknown_scripts_and_excluded_languages(spark, model):
    rows = [
        (1, random_text(500, 30)),
        (2, random_text(501, 30, "south")),
        (3, "漢字だけの文章"),
        (4, None),
        (5, "42"),
    ]
    docs = make_corpus_df(spark, rows, "row", "score", "lang_pred")
    assert filter_by_language(docs, model).columns == docs.columns
    assert values(filter_by_language(docs, model), "doc_id") == [1, 2]
    assert values(filter_by_language(docs, model, languages=["south"]), "score") == [
        "clash"
    ]


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_language_model(
        make_labelled_df(spark, LABELLED_ROWS[::-1]).repartition(5), landmarks=60
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-3)


def test_predicts_undetermined_without_labels_and_handles_empty_input(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert values(
        identify_languages(make_corpus_df(spark, [(1, "text")]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_learns_all_languages_in_large_label_set(spark):
    # Each synthetic language has its own six-letter alphabet.
    def make_text(language: int, seed: int) -> str:
        letters = [chr(0x4E00 + 6 * language + offset) for offset in range(6)]
        return "".join(random.Random(seed).choices([*letters, " "], k=200))

    labels = {language: f"l{language:03}" for language in range(140)}
    rows = [
        (make_text(language, seed), label)
        for language, label in labels.items()
        for seed in range(12)
    ]
    multilingual_model = fit_language_model(
        make_labelled_df(spark, rows), max_rows=280, hash_bits=16
    )
    docs = make_corpus_df(
        spark, [(language, make_text(language, 99)) for language in labels]
    )
    assert multilingual_model.languages == list(labels.values())
    assert (
        dict(
            identify_languages(docs, multilingual_model)
            .select("doc_id", "lang_pred")
            .collect()
        )
        == labels
    )
    assert filter_by_language(docs, multilingual_model).count() == len(labels)


def test_raises_when_language_count_exceeds_max_rows(spark):
    with pytest.raises(ValueError, match="max_rows"):
        fit_language_model(make_labelled_df(spark), max_rows=2)
