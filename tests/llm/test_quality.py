"""Test the quality classifier's accuracy on held-out data, and its gradient against finite differences."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyard.llm.jobs import quality_scores
from tallyard.llm.learning import init_parameters
from tallyard.llm.quality import (
    PASSAGE_WORDS,
    PARAMETER_SHAPES,
    featurize_passages,
    forward,
    loss_gradient,
    train_quality_model,
)
from tallyard.storage.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    stored,
)
from tests.support import to_pandas_df, rows


def test_held_out_accuracy(spark, large_sample_dir):
    predictions = (
        to_pandas_df(quality_scores(spark, large_sample_dir))
        .merge(stored(large_sample_dir, "labels"))
        .query("held_out")
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() >= 0.93


def test_attention_identifies_corrupted_passage(spark):
    def make_document(doc_id):
        words = random_words(doc_id, 10 * PASSAGE_WORDS)
        corrupted_positions = (
            range(doc_id % 10 * PASSAGE_WORDS, (doc_id % 10 + 1) * PASSAGE_WORDS)
            if doc_id % 3 == 0
            else ()
        )
        return [
            f"{word}$$$" if i in corrupted_positions else word
            for i, word in enumerate(words)
        ]

    docs = documents(
        spark, [*make_numbered_rows(map(make_document, range(360))), *EDGE_CASE_ROWS]
    )
    label_rows = [(i, int(i % 3 > 0)) for i in range(300)]
    label_rows += [(None, 1), (1, None), (9001, 0), (9001, 1), (777, 0)]
    labels = create_local_df(spark, label_rows, "doc_id long, quality int")
    model = train_quality_model(docs, labels, max_documents=250, steps=300)
    predictions = rows(
        docs.select("doc_id", model.assess("text").alias("found")).select(
            "doc_id", "found.*"
        )
    )
    assert len(predictions) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    for doc_id, score, attention in (
        row for row in predictions if row[0] in range(300, 360)
    ):
        assert (score > 0.5) == (doc_id % 3 > 0) and sum(attention) == pytest.approx(1)
        assert doc_id % 3 or np.argmax(attention) == doc_id % 10


def test_model_learns_labels_correlated_with_specific_words(spark):
    vocabulary = ["".join(letters) for letters in permutations("abcde")]
    rng = random.Random(0)
    docs = documents(
        spark,
        make_numbered_rows(
            rng.choices(vocabulary[i % 2 * 10 :], k=100) for i in range(2200)
        ),
    )
    model = train_quality_model(
        docs, docs.where("doc_id < 2000").selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    predictions = rows(
        docs.where("doc_id >= 2000").select("doc_id", model.assess("text")["score"])
    )
    assert sum(round(score) == doc_id % 2 for doc_id, score in predictions) >= 190


def test_gradient_matches_finite_differences():
    parameters = init_parameters(PARAMETER_SHAPES, 0).astype(float)
    labels = np.array([1.0, 0.0, 1.0])
    passages, bounds = featurize_passages(
        pa.array([" ".join(random_words(count, count)) for count in (0, 150, 300)])
    )

    def compute_loss(weights):
        return -np.log(
            np.abs(1 - labels - forward(weights, passages, bounds).score)
        ).mean()

    for delta in np.random.default_rng(0).normal(0, 1e-6, (5, len(parameters))):
        finite_difference = (
            compute_loss(parameters + delta) - compute_loss(parameters - delta)
        ) / 2
        assert loss_gradient(
            parameters, passages, bounds, labels
        ) @ delta == pytest.approx(finite_difference, rel=1e-5)


def test_empty_training_set(spark):
    model = train_quality_model(
        documents(spark, []), documents(spark, []).withColumn("quality", F.lit(1))
    )
    assert rows(
        documents(spark, [(1, "words"), (2, None)]).select(
            model.assess("text")["score"]
        )
    ) == [(0.5,), (0.5,)]
