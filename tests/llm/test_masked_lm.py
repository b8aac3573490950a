"""Test the masked language model's normalization, bidirectional context and consistency across word lookup strategies."""

import random

import numpy as np
import pytest

from tallyard.llm import window_network as network
from tallyard.llm.learning import init_parameters
from tallyard.llm.masked_lm import train_masked_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    stored,
)
from tests.support import to_pandas_df, rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = init_parameters(network.PARAMETER_SHAPES, 0).astype(float)
    [(_, *batch)] = network.iter_batches(
        rng.integers(0, network.NUM_SYMBOLS, 50), np.array([0, 1, 1, 20, 50])
    )
    for delta in rng.normal(0, 1e-7, (5, len(parameters))):
        logp_plus, logp_minus = (
            network.log_probabilities(parameters + sign * delta, *batch).mean()
            for sign in (1, -1)
        )
        assert network.loss_gradient(parameters, *batch) @ delta == pytest.approx(
            (logp_minus - logp_plus) / 2, rel=1e-4
        )


def test_context_is_bidirectional_within_document_and_excludes_target():
    [(positions, contexts, _)] = network.iter_batches(
        np.array([1, 2, 3, 4, 5, 6]), np.array([0, 5, 6])
    )
    context = dict(zip(positions, contexts.tolist()))
    pad = network.PAD_SYMBOL
    assert [context[0], context[2], context[4], context[5]] == [
        [pad, pad, 2, 3],
        [1, 2, 4, 5],
        [3, 4, pad, pad],
        [pad] * 4,
    ]


def test_model_learns_word_order(spark):
    cycle = random_words("cycle", 60) * 3
    rng = random.Random(0)
    corpus = documents(
        spark,
        make_numbered_rows(cycle[n % 60 : n % 60 + 50 + n // 60] for n in range(3000)),
    )
    model = train_masked_model(corpus, epochs=2)
    scores = to_pandas_df(
        model.score(
            documents(
                spark, make_numbered_rows([cycle[5:45], rng.sample(cycle[5:45], 40)])
            )
        )
    )
    ordered_perplexity, shuffled_perplexity = scores.sort_values("doc_id").perplexity
    assert ordered_perplexity < 2 and shuffled_perplexity > 60


def test_probabilities_sum_to_one_and_are_independent_of_lexicon_size(
    spark, sample_dir, as_on_a_cluster
):
    corpus = spark.read.parquet(f"{sample_dir}/documents.parquet")
    words_df = documents(
        spark,
        make_numbered_rows(
            {word for text in stored(sample_dir).text for word in text.split()}
        ),
    )
    capped_model, full_model = (
        train_masked_model(corpus, shards=1, lexicon_words=limit)
        for limit in (2000, 10**6)
    )
    assert (
        len(capped_model.lexicon.keys) <= 2000
        and capped_model.rare_counts.count() > 0 == full_model.rare_counts.count()
    )
    capped_logp, full_logp = (
        to_pandas_df(model.score(words_df))
        .sort_values("doc_id")
        .log_likelihood.to_numpy()
        for model in (capped_model, full_model)
    )
    assert np.exp(capped_logp).sum() == pytest.approx(1, abs=0.01)
    assert np.allclose(capped_logp, full_logp, rtol=1e-4)


@pytest.mark.parametrize("table", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_edge_case_rows_regardless_of_training_data(spark, table):
    actual = rows(
        train_masked_model(documents(spark, table), shards=2).score(
            documents(spark, EDGE_CASE_ROWS)
        )
    )
    expected_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(
        expected_counts, key=repr
    )
    for _, n_tokens, log_likelihood, perplexity in actual:
        if n_tokens:
            assert -np.inf < log_likelihood < 0 and perplexity > 1
        else:
            assert (log_likelihood, perplexity) == (0, None)
