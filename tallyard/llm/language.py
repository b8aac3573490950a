"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the character n-grams, of every order up to `MAX_NGRAM_ORDER`, that two passages share,
divided by the geometric mean of their n-gram counts (Ionescu, Popescu and Cahill, 2014). Training uses a
Nystrom approximation with a few hundred landmark passages (Williams and Seeger, 2001) and one-vs-rest
regression for each language. A text's prediction combines all its passages, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.arrays import lengths_to_bounds, split_evenly
from tallyard.llm.documents import (
    iter_chunks,
    sample_texts,
    to_struct_array,
    make_text_udf,
)
from tallyard.llm.words import ALPHANUMERIC_TABLE, SPACE, WordBatch, code_points
from tallyard.operators.expansion import repartition_for_explode
from tallyard.storage.scratch import release

UNDETERMINED = "und"

MAX_NGRAM_ORDER = 4
PASSAGE_CHARACTERS = 1024

# N-grams are hashed into a feature space four times the maximum number of n-grams in a passage.
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Weights are quantized to integers up to this magnitude. A passage's sum is then exact in float32,
# so a text's score does not depend on its position in a batch.
_WEIGHT_RANGE = (1 << 24) // (MAX_NGRAM_ORDER * PASSAGE_CHARACTERS)

_PASSAGES_PER_BATCH = 128

# Number of shards the training sample is split into. Each returns one square matrix over the landmarks.
_NUM_SHARDS = 8


def normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, surround each word with single spaces, and return code points with per-text bounds."""
    normalized = WordBatch.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE).texts()
    return code_points(pc.binary_join_element_wise(" ", normalized, " ", ""))


def iter_feature_batches(
    characters: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, passage lengths and binary feature matrix for each batch of passages."""
    text_idx, lengths = split_evenly(np.diff(bounds), PASSAGE_CHARACTERS)
    padded = np.pad(characters, (0, MAX_NGRAM_ORDER))
    hashes = np.zeros_like(characters)
    feature_ids = np.empty((MAX_NGRAM_ORDER, len(characters)), np.uint16)
    for order in range(MAX_NGRAM_ORDER):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[order : order + len(characters)]
        ) * _HASH_MULTIPLIER
        feature_ids[order] = hashes >> (32 - _FEATURE_BITS)
        # An n-gram that would cross into the next text falls back to the unigram at that position.
        boundary_idx = (bounds[1:, None] - np.arange(1, order + 1)).clip(0)
        feature_ids[order, boundary_idx] = feature_ids[0, boundary_idx]
    offsets = lengths_to_bounds(lengths)
    for start in range(0, len(lengths), _PASSAGES_PER_BATCH):
        batch = slice(start, min(start + _PASSAGES_PER_BATCH, len(lengths)))
        features = np.zeros((batch.stop - start, _NUM_FEATURES), np.float32)
        row_offsets = np.repeat(
            np.arange(len(features)) * _NUM_FEATURES, lengths[batch]
        )
        features.reshape(-1)[
            row_offsets + feature_ids[:, offsets[start] : offsets[batch.stop]]
        ] = 1
        yield text_idx[batch], lengths[batch], features


def _l2_normalize_rows(features: np.ndarray) -> np.ndarray:
    return features / np.sqrt(features.sum(axis=1, keepdims=True, dtype=np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose `weights` are the landmark features times their coefficients, up to a scale factor.

    Multiplying a passage's features by `weights` is equivalent to a weighted sum of its kernel values
    against all landmarks. `alphabet` holds the characters seen in training.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    alphabet: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict a text's `language`, with that language's fraction of the positive raw scores as `score`.

        Null texts and texts without letters get `und` with a score of 0, as do all texts if the model had no
        training data. Any other text gets a trained language, with ties broken alphabetically. The score is
        scaled by the fraction of the text's characters seen in training, so an unseen script scores near zero.
        """
        return make_text_udf(self._identify, "language string, score double")(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        augmented_weights = np.column_stack(
            [self.weights, np.ones(_NUM_FEATURES, np.float32)]
        )
        raw_scores = np.zeros((len(texts), len(self.languages)))
        characters, bounds = normalize_characters(texts)
        for text_idx, lengths, features in iter_feature_batches(characters, bounds):
            sums = (features @ augmented_weights).astype(float)
            np.add.at(
                raw_scores,
                text_idx,
                sums[:, :-1] * (lengths / np.sqrt(sums[:, -1]))[:, None],
            )
        positive_scores = raw_scores.clip(0)
        score = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), np.finfo(float).tiny
        )
        is_unseen = ~np.isin(characters, self.alphabet, kind="table")
        is_non_space = characters != SPACE
        score *= 1 - np.add.reduceat(is_unseen, bounds[:-1]) / np.maximum(
            np.add.reduceat(is_non_space, bounds[:-1]), 1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        language = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        return to_struct_array(
            language=pc.if_else(has_letter, language, UNDETERMINED),
            score=pc.if_else(has_letter, score, 0),
        )


def train_language_model(
    labelled_docs: DataFrame,
    *,
    sample_bytes: int = 12 << 20,
    landmarks: int = 512,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, ignoring rows with a null in either or no letters in `text`.

    Training samples whole texts totaling at most `sample_bytes`. That budget and the `landmarks` are split
    evenly across languages. Duplicate texts count once, and an empty input gives a model that always predicts `und`.
    """
    valid_docs = labelled_docs.select(F.col("lang").alias("label"), "text").filter(
        F.col("text").rlike(r"\p{L}")
    )
    sample = sample_texts(valid_docs, sample_bytes)
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((_NUM_FEATURES, 1), np.float32),
            np.array([SPACE], np.uint32),
        )

    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    landmark_docs = sample.withColumn("turn", rank).filter(
        F.col("turn") <= max(landmarks // len(languages), 1)
    )
    landmark_rows = landmark_docs.select(
        make_text_udf(_featurize_middle_passages, "binary")("text")
    ).collect()
    landmark_bits = np.array(
        [
            np.frombuffer(bits, np.uint8)
            for bits in sorted({bytes(row[0]) for row in landmark_rows})
        ]
    )

    shards = repartition_for_explode(
        sample.withColumn("shard", F.pmod(F.hash("draw"), _NUM_SHARDS)), "shard"
    ).groupBy("shard")
    schema = "sums binary, alphabet array<long>"
    shard_stats = sorted(
        shards.applyInArrow(
            lambda shard: _compute_normal_equations(shard, landmark_bits, languages),
            schema,
        ).collect()
    )
    release(sample)
    gram, targets = np.split(
        sum(
            np.frombuffer(row.sums).reshape(len(landmark_bits), -1)
            for row in shard_stats
        ),
        [len(landmark_bits)],
        1,
    )
    basis = _l2_normalize_rows(np.unpackbits(landmark_bits, axis=1))
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(len(basis)))
    weights = basis.T @ np.linalg.solve(gram + penalty, targets).astype(np.float32)
    alphabet = np.unique(np.concatenate([row.alphabet for row in shard_stats])).astype(
        np.uint32
    )
    return LanguageModel(
        languages, np.rint(weights * (_WEIGHT_RANGE / np.abs(weights).max())), alphabet
    )


def _featurize_middle_passages(texts: pa.Array) -> pa.Array:
    """Return the bit-packed features of each text's middle passage."""
    batches = iter_feature_batches(*normalize_characters(texts))
    packed_batches = [
        (text_idx, np.packbits(features > 0, axis=1))
        for text_idx, _, features in batches
    ]
    text_idx, bits = (np.concatenate(column) for column in zip(*packed_batches))
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return pa.array([row.tobytes() for row in bits[(bounds[:-1] + bounds[1:]) // 2]])


def _compute_normal_equations(
    shard: pa.Table, landmark_bits: np.ndarray, languages: tuple[str, ...]
) -> pa.Table:
    """Return a shard's alphabet and its partial sums `K.T @ K` and `K.T @ Y`, for kernel values K and targets Y."""
    basis = _l2_normalize_rows(np.unpackbits(landmark_bits, axis=1))
    targets = np.eye(len(languages))
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    alphabet = {SPACE}
    for docs in iter_chunks(shard.sort_by("draw").to_batches()):
        labels = pc.index_in(docs["label"], pa.array(languages)).to_numpy()
        characters, bounds = normalize_characters(docs["text"])
        alphabet.update(np.flatnonzero(np.bincount(characters)).tolist())
        for text_idx, _, features in iter_feature_batches(characters, bounds):
            kernel = (_l2_normalize_rows(features) @ basis.T).astype(float)
            sums += kernel.T @ np.hstack([kernel, targets[labels[text_idx]]])
    return pa.table({"sums": [sums.tobytes()], "alphabet": [sorted(alphabet)]})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with at least `min_score`, preserving all columns."""
    predictions = docs.select(
        F.struct("*").alias("row"), model.identify("text").alias("found")
    )
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return predictions.filter(
        F.col("found.language").isin(allowed_languages)
        & (F.col("found.score") >= min_score)
    ).select("row.*")
