"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020), using a model trained on the corpus.

Each word is predicted from two context words on either side, and a document's score is the sum of the
log-probabilities. The network predicts the most frequent words directly. For any other word, it predicts
the word's shape class, and that probability is scaled by the word's relative corpus frequency within the
class, so every word can be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import window_network as network
from tallyard.llm.arrays import mix64, segment_ids, to_lists
from tallyard.llm.documents import iter_chunks, store, to_struct_array, make_text_udf
from tallyard.llm.learning import Adam, init_parameters, unpack_parameters
from tallyard.llm.words import VERBATIM_TABLE, WordBatch
from tallyard.operators.joins import lookup

# A word's shape encodes the class of its last byte, its capitalization, and a hash of its prefix.
_WORD_ENDING_CLASSES = (b",;:", b".!?", b"\"#$%&'()*+-/0123456789<=>@[\\]^_`{|}~")
_BYTE_TO_ENDING_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_WORD_ENDING_CLASSES, 1)
            if byte in chars
        )
        for byte in range(256)
    ]
)
SHAPE_COUNT = 128
SHORTLIST_SIZE = network.NUM_SYMBOLS - SHAPE_COUNT


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, with its shape encoded in the low bits, and the text boundaries."""
    words = WordBatch.of(texts, VERBATIM_TABLE)
    first_byte, second_byte = (
        words.content[words.starts[:-1] + i].astype(np.uint64) for i in (0, 1)
    )
    prefix_hash = (mix64((first_byte | 32) << 8 | second_byte | 32) >> 60).view(
        np.int64
    )
    shape = (
        prefix_hash * 8
        + (first_byte - ord("A") < 26) * 4
        + _BYTE_TO_ENDING_CLASS[words.content[words.starts[1:] - 2]]
    )
    return words.hashes().view(np.int64) & -SHAPE_COUNT | shape, words.bounds


@dataclass(frozen=True)
class Vocabulary:
    """The words each task holds in memory, in descending frequency order, and the corpus count of each symbol.

    The first `SHORTLIST_SIZE` words each have their own symbol. The remaining symbols are shape classes.
    """

    keys: pd.Index
    counts: np.ndarray
    symbol_counts: np.ndarray

    def symbols(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and frequency rank. Out-of-vocabulary words have rank -1."""
        ranks = self.keys.get_indexer(keys)
        return (
            np.where(
                (ranks >= 0) & (ranks < SHORTLIST_SIZE),
                ranks,
                SHORTLIST_SIZE + keys % SHAPE_COUNT,
            ),
            ranks,
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, its vocabulary, and the counts of out-of-vocabulary words seen more than once."""

    parameters: np.ndarray
    lexicon: Vocabulary
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, the pseudo-`log_likelihood` in nats, and `perplexity` for each row.

        Tokens are split on ASCII whitespace; tokens absent from the corpus get a count of 1. Null or
        blank text has a log-likelihood of 0 and a null perplexity. Duplicate rows and rows with a null
        id each get their own result. Empty input returns no rows; other columns are ignored.
        """
        score_udf = make_text_udf(
            partial(_score_texts, self.parameters, self.lexicon),
            "n long, total double, rare array<long>",
        )
        scored = docs.select("doc_id", score_udf("text").alias("score"))
        base_scores = store(
            scored.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "score.*"
            )
        )
        rare_words = lookup(
            base_scores.select("row", F.explode("rare").alias("word")),
            self.rare_counts,
            "word",
            "inner",
        )
        with_corrections = base_scores.join(
            rare_words.groupBy("row").agg(F.sum(F.log("count")).alias("rest")),
            "row",
            "left",
        )
        log_likelihood = F.col("total") + F.coalesce("rest", F.lit(0))
        return with_corrections.select(
            "doc_id",
            F.col("n").alias("n_tokens"),
            log_likelihood.alias("log_likelihood"),
            F.exp(F.try_divide(-log_likelihood, "n")).alias("perplexity"),
        )


def train_masked_model(
    docs: DataFrame,
    *,
    shards: int = 4,
    epochs: int = 1,
    rate: float = 0.02,
    lexicon_words: int = 1 << 20,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Compute word counts and train on the full corpus for `epochs` epochs.

    Documents are hash-partitioned into `shards`, which are processed sequentially. Each task trains a
    replica of the network on its own rows, and the replicas are averaged after each shard (McDonald, Hall
    and Mann, 2010). At most `lexicon_words` word counts are shipped to the tasks; the rest are joined, with
    the same result. Null text is treated as empty, rows are not deduplicated, and empty input leaves the
    network untrained.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon, min_count = _build_vocabulary(word_counts, lexicon_words)

    parameters = _init_unigram_network(lexicon, seed)
    for iteration in range(shards * epochs):
        train_fn = partial(
            _train_replica,
            parameters,
            lexicon,
            rate * (1 - iteration / (shards * epochs)),
        )
        shard = texts.where(F.pmod(F.xxhash64("text"), shards) == iteration % shards)
        replicas = shard.mapInArrow(train_fn, "tokens long, parameters array<float>")
        replica_parameters = replicas.select("tokens", F.posexplode("parameters"))
        weighted_mean = (
            F.sum(F.col("tokens") * F.col("col").cast("double")) / F.sum("tokens")
        ).alias("mean")
        if len(
            averaged := replica_parameters.groupBy("pos").agg(weighted_mean).toArrow()
        ):
            parameters = averaged.sort_by("pos")["mean"].to_numpy().astype(np.float32)
    return MaskedLanguageModel(
        parameters,
        lexicon,
        word_counts.where((F.col("count") > 1) & (F.col("count") < min_count)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.concatenate(
            [word_keys(docs["text"])[0] for docs in iter_chunks([batch])]
        )
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["word", "count"]
        )


def _build_vocabulary(word_counts: DataFrame, max_words: int) -> tuple[Vocabulary, int]:
    """Return the vocabulary and its minimum count, the smallest power of two that keeps at most `max_words` words."""
    grouped_counts = word_counts.groupBy(
        F.length(F.bin("count")).alias("bits"),
        F.pmod("word", SHAPE_COUNT).alias("shape"),
    )
    words_by_bits = np.zeros(64, np.int64)
    symbol_counts = np.zeros(network.NUM_SYMBOLS, np.int64)
    for bits, shape, num_words, num_tokens in grouped_counts.agg(
        F.count("*"), F.sum("count")
    ).collect():
        words_by_bits[bits] += num_words
        symbol_counts[SHORTLIST_SIZE + shape] += num_tokens
    min_count = next(
        1 << bits for bits in range(64) if words_by_bits[bits + 1 :].sum() <= max_words
    )

    vocab_table = (
        word_counts.where(F.col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    keys = vocab_table["word"].to_numpy()
    vocab_counts = vocab_table["count"].to_numpy()
    shortlist_counts = vocab_counts[:SHORTLIST_SIZE]
    symbol_counts[: len(shortlist_counts)] = shortlist_counts
    np.subtract.at(
        symbol_counts,
        SHORTLIST_SIZE + keys[:SHORTLIST_SIZE] % SHAPE_COUNT,
        shortlist_counts,
    )
    return Vocabulary(pd.Index(keys), vocab_counts, symbol_counts), min_count


def _init_unigram_network(lexicon: Vocabulary, seed: int) -> np.ndarray:
    """Initialize the network so that its predictions approximate the unigram distribution of symbols."""
    parameters = init_parameters(network.PARAMETER_SHAPES, seed)
    net = unpack_parameters(parameters, network.PARAMETER_SHAPES)
    smoothed_counts = lexicon.symbol_counts.reshape(network.GROUPS, -1, 1) + 0.1
    net.group_bias[:], net.member_bias[:] = np.log(smoothed_counts.sum(axis=1)), np.log(
        smoothed_counts
    )
    return parameters


def _train_replica(
    start: np.ndarray,
    lexicon: Vocabulary,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parameters, num_tokens = start.copy(), 0
    optimizer = Adam(parameters)
    for docs in iter_chunks(batches):
        keys, bounds = word_keys(docs["text"])
        for _, contexts, targets in network.iter_batches(
            lexicon.symbols(keys)[0], bounds
        ):
            optimizer.step(network.loss_gradient(parameters, contexts, targets), rate)
        num_tokens += len(keys)
    if num_tokens:
        yield pa.record_batch({"tokens": [num_tokens], "parameters": [parameters]})


def _score_texts(
    parameters: np.ndarray, lexicon: Vocabulary, texts: pa.Array
) -> pa.Array:
    """Score each text, assuming a count of 1 for out-of-vocabulary words, which are returned in `rare`."""
    keys, bounds = word_keys(texts)
    symbols, ranks = lexicon.symbols(keys)
    counts = np.ones(len(keys))
    counts[ranks >= 0] = lexicon.counts[ranks[ranks >= 0]]
    log_probs = np.log(counts / np.maximum(lexicon.symbol_counts, 1)[symbols])
    for positions, contexts, targets in network.iter_batches(symbols, bounds):
        log_probs[positions] += network.log_probabilities(parameters, contexts, targets)
    rare_positions = np.flatnonzero(ranks < 0)
    totals = np.bincount(segment_ids(bounds), log_probs, len(texts)).astype(float)
    return to_struct_array(
        n=np.diff(bounds),
        total=totals,
        rare=to_lists(keys[rare_positions], np.searchsorted(rare_positions, bounds)),
    )
