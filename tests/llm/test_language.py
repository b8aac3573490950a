"""Test language identification accuracy on held-out data, and its kernel against exact n-gram sets."""

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.jobs import document_languages
from tallyard.llm.language import (
    MAX_NGRAM_ORDER,
    filter_by_language,
    normalize_characters,
    iter_feature_batches,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    stored,
)
from tests.support import row_multiset, to_pandas_df, rows

ALPHABETS = {
    "early": "abcdefghijklm",
    "late": "nopqrstuvwxyz",
    "cyrillic": "абвгдежзиклмн",
}


@pytest.fixture(scope="module")
def model(spark):
    langs = ["early"] * 200 + ["late"] * 20 + ["cyrillic"] * 3
    texts = make_numbered_rows(
        random_words(seed, 40, ALPHABETS[lang]) for seed, lang in enumerate(langs)
    )
    training_df = documents(
        spark,
        [*texts, *EDGE_CASE_ROWS, (1, None), (2, "42")],
        lang=[*langs, *[None] * len(EDGE_CASE_ROWS), "a", "b"],
    )
    return train_language_model(training_df, sample_bytes=30_000)


def identify(spark, model, texts):
    return dict(
        rows(
            documents(spark, list(enumerate(texts))).select(
                "text", model.identify("text")
            )
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = (
        to_pandas_df(document_languages(spark, sample_dir))
        .merge(stored(sample_dir))
        .query("held_out")
    )
    assert (
        len(predictions) > 250
        and (predictions.lang_pred == predictions.lang).mean() >= 0.99
    )
    assert predictions.score.between(0, 1).all()


def test_kernel_counts_shared_ngrams():
    texts = ["the cat sat", "the hat", "", "sat the the"]
    ngram_sets = [
        {
            f" {text} "[i : i + n]
            for n in range(1, MAX_NGRAM_ORDER + 1)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    [(_, _, features)] = iter_feature_batches(*normalize_characters(pa.array(texts)))
    assert np.array_equal(
        features @ features.T,
        [[len(left & right) for right in ngram_sets] for left in ngram_sets],
    )


def test_model_learns_rare_language_and_uses_full_text(spark, model):
    assert model.languages == ("cyrillic", "early", "late")
    texts = {
        " ".join(random_words("new", 20, alphabet)).upper(): lang
        for lang, alphabet in ALPHABETS.items()
    }
    texts[
        " ".join(
            random_words("start", 20_000, ALPHABETS["early"])
            + random_words("rest", 60_000, ALPHABETS["late"])
        )
    ] = "late"
    assert {
        text: prediction["language"]
        for text, prediction in identify(spark, model, texts).items()
    } == texts


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in identify(
        spark, model, [text for _, text in EDGE_CASE_ROWS]
    ).items():
        assert (prediction["language"] == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= prediction["score"] <= 1


def test_filter_keeps_only_accepted_languages(spark, model):
    known_language_rows = make_numbered_rows(
        random_words("kept", 30, alphabet) for alphabet in ALPHABETS.values()
    )
    docs = documents(spark, [*known_language_rows, (3, "1 2"), (4, None), (5, "漢字")])
    assert row_multiset(filter_by_language(docs, model)) == row_multiset(
        docs.where("doc_id < 3")
    )
    assert row_multiset(filter_by_language(docs, model, ["late"])) == row_multiset(
        docs.where("doc_id = 1")
    )


def test_model_learns_language_from_single_duplicated_text(spark):
    langs = ["early", "late"] * 2000
    docs = documents(
        spark,
        make_numbered_rows(random_words(lang, 40, ALPHABETS[lang]) for lang in langs),
        lang=langs,
    )
    assert train_language_model(docs, sample_bytes=2000).languages == ("early", "late")


def test_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, [], lang=[]))
    assert identify(spark, untrained_model, ["words"]) == {
        "words": {"language": "und", "score": 0}
    }
