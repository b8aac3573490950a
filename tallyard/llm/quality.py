"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labeled only at the bag level. Passages are encoded from style features
and word embeddings, then pooled with gated attention, and the pooled vector is scored. A low-quality
section can therefore determine a long document's score without any passage-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.draws import RowRandomGenerator
from tallyard.llm.arrays import (
    lengths_to_bounds,
    split_evenly,
    from_binary,
    mix64,
    segment_ids,
    concat_ranges,
    shingles,
    to_binary,
    to_lists,
)
from tallyard.llm.documents import (
    store,
    store_with_metrics,
    to_struct_array,
    make_text_udf,
    limit_to_budget,
)
from tallyard.llm.learning import Adam, init_parameters, unpack_parameters, sigmoid
from tallyard.llm.words import VERBATIM_TABLE, WordBatch
from tallyard.storage.scratch import release

PASSAGE_WORDS = 64

# Style features per passage: relative frequencies of ASCII characters (plus one non-ASCII bin) and word
# lengths, the fraction of shingles of each width that repeat in the document, and the passage length.
_CHARACTERS = 129
_WORD_LENGTHS = 16
_REPEAT_WIDTHS = (1, 2, 4)
_NUM_STYLE_FEATURES = _CHARACTERS + _WORD_LENGTHS + len(_REPEAT_WIDTHS) + 1

# Words are hashed to embedding indices. Index 0 is reserved for padding short passages.
_VOCABULARY, _EMBEDDING = 1 << 14, 4
PASSAGE_DTYPE = np.dtype(
    [("style", np.float16, _NUM_STYLE_FEATURES), ("words", np.uint16, PASSAGE_WORDS)]
)

_HIDDEN, _ATTENTION = 32, 16
PARAMETER_SHAPES = {
    "embedding": (_EMBEDDING, _VOCABULARY),
    "encoder": (_HIDDEN, _NUM_STYLE_FEATURES + _EMBEDDING),
    "encoder_bias": (_HIDDEN,),
    "content": (_ATTENTION, _HIDDEN),
    "gate": (_ATTENTION, _HIDDEN),
    "attention": (_ATTENTION,),
    "output": (_HIDDEN,),
    "output_bias": (1,),
}

_BAGS_PER_STEP = 64
_WORD_PENALTY = 30.0


def featurize_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a `PASSAGE_DTYPE` record per passage and the bag boundaries. Text with no words yields one empty passage."""
    words = WordBatch.of(texts, VERBATIM_TABLE)
    text_indices, sizes = split_evenly(words.counts, PASSAGE_WORDS)
    hashes = words.hashes()
    word_bounds = lengths_to_bounds(sizes)

    def compute_frequencies(
        values: np.ndarray, bounds: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            segment_ids(bounds) * num_bins + values, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(np.diff(bounds), 1)[:, None]

    style_features = [
        compute_frequencies(
            np.minimum(words.content, _CHARACTERS - 1),
            words.starts[word_bounds],
            _CHARACTERS,
        ),
        compute_frequencies(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, word_bounds, _WORD_LENGTHS
        ),
        *(
            compute_frequencies(
                _repeated_shingle_mask(hashes, words.bounds, width), word_bounds, 2
            )[:, 1:]
            for width in _REPEAT_WIDTHS
        ),
        sizes[:, None] / PASSAGE_WORDS,
    ]
    passages = np.zeros(len(sizes), PASSAGE_DTYPE)
    passages["style"] = np.sqrt(np.hstack(style_features), dtype=np.float32)
    passages["words"][segment_ids(word_bounds), concat_ranges(0, sizes)] = (
        1 + hashes % (_VOCABULARY - 1)
    )
    return passages, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _repeated_shingle_mask(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words that start a shingle occurring more than once in the same text."""
    shingle_hashes, shingle_bounds = shingles(hashes, bounds, width)
    shingle_ids = (
        pa.array(shingle_hashes + mix64(segment_ids(shingle_bounds).view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[concat_ranges(bounds[:-1], np.diff(shingle_bounds))] = (
        np.bincount(shingle_ids)[shingle_ids] > 1
    )
    return is_repeated


def forward(
    parameters: np.ndarray, passages: np.ndarray, bounds: np.ndarray
) -> SimpleNamespace:
    """Return each bag's `score`, each passage's attention `weight`, and the intermediate activations."""
    net = unpack_parameters(parameters, PARAMETER_SHAPES)
    bag_ids = segment_ids(bounds)
    word_ids = passages["words"].astype(np.intp)
    word_features = [
        embedding_row[word_ids].sum(axis=1) / PASSAGE_WORDS**0.5
        for embedding_row in net.embedding
    ]
    features = np.column_stack([passages["style"], *word_features])
    encoded = np.tanh(features @ net.encoder.T + net.encoder_bias)
    content = np.tanh(encoded @ net.content.T)
    gate = sigmoid(encoded @ net.gate.T)
    attention_logits = (content * gate) @ net.attention
    weight = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bounds[:-1])[bag_ids]
    )
    weight /= np.add.reduceat(weight, bounds[:-1])[bag_ids]
    pooled = np.add.reduceat(weight[:, None] * encoded, bounds[:-1])
    score = sigmoid(pooled @ net.output + net.output_bias)
    activations = {
        "words": word_ids,
        "features": features,
        "encoded": encoded,
        "content": content,
        "gate": gate,
    }
    return SimpleNamespace(**activations, weight=weight, pooled=pooled, score=score)


def loss_gradient(
    parameters: np.ndarray, passages: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    gradient = np.empty_like(parameters)
    net = unpack_parameters(parameters, PARAMETER_SHAPES)
    grads = unpack_parameters(gradient, PARAMETER_SHAPES)
    bag_ids = segment_ids(bounds)
    outputs = forward(parameters, passages, bounds)
    d_logits = (outputs.score - labels) / len(labels)
    grads.output[:], grads.output_bias[:] = d_logits @ outputs.pooled, d_logits.sum()
    weighted_d_logits = d_logits[bag_ids] * outputs.weight
    d_attention_logits = weighted_d_logits * (
        (outputs.encoded - outputs.pooled[bag_ids]) @ net.output
    )
    grads.attention[:] = d_attention_logits @ (outputs.content * outputs.gate)
    d_content = np.outer(d_attention_logits, net.attention) * outputs.gate
    d_content_preact = d_content * (1 - outputs.content**2)
    d_gate_preact = d_content * outputs.content * (1 - outputs.gate)
    grads.content[:], grads.gate[:] = (
        d_content_preact.T @ outputs.encoded,
        d_gate_preact.T @ outputs.encoded,
    )
    d_encoder_preact = (
        np.outer(weighted_d_logits, net.output)
        + d_content_preact @ net.content
        + d_gate_preact @ net.gate
    ) * (1 - outputs.encoded**2)
    grads.encoder[:], grads.encoder_bias[:] = (
        d_encoder_preact.T @ outputs.features,
        d_encoder_preact.sum(axis=0),
    )
    for grad_row, d_word_feature in zip(
        grads.embedding,
        (d_encoder_preact @ net.encoder[:, _NUM_STYLE_FEATURES:]).T
        / PASSAGE_WORDS**0.5,
    ):
        grad_row[:] = np.bincount(
            outputs.words.ravel(), np.repeat(d_word_feature, PASSAGE_WORDS), _VOCABULARY
        )
    return gradient


@dataclass(frozen=True)
class QualityModel:
    parameters: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's `score` (the probability of label 1) and per-passage `attention` weights.

        Long texts are not truncated, and identical texts get identical scores. Null text is treated as
        empty. A model fitted on an empty training set always scores 0.5.
        """
        return make_text_udf(self._assess, "score double, attention array<double>")(
            text
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        passages, bounds = featurize_passages(texts)
        outputs = forward(self.parameters.astype(float), passages, bounds)
        return to_struct_array(
            score=outputs.score.round(9), attention=to_lists(outputs.weight, bounds)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_passages: int = 120_000,
    steps: int = 1500,
    rate: float = 0.01,
    decay: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict `labels.quality` (0 or 1) from the texts in `docs`, joined on `doc_id`.

    Training samples at most `max_documents` whole documents, with at most `max_passages` passages in total.
    Label rows with nulls are dropped, conflicting labels are averaged, and duplicate documents count once.
    """
    training_bags = _sample_training_bags(docs, labels, max_documents, max_passages)
    if not len(training_bags):
        return QualityModel(np.zeros_like(init_parameters(PARAMETER_SHAPES, seed)))
    passages, bounds = from_binary(training_bags["passages"], PASSAGE_DTYPE)
    targets = training_bags["quality"].to_numpy().astype(np.float32)
    return QualityModel(_fit(passages, bounds, targets, steps, rate, decay, seed))


def _fit(
    passages: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
    weight_decay: float,
    seed: int,
) -> np.ndarray:
    parameters = init_parameters(PARAMETER_SHAPES, seed)
    rng = np.random.default_rng(seed)
    bag_sizes = np.diff(bounds)
    # Regularize the embedding more strongly on small training sets, where it could memorize each document.
    weight_decays = np.full_like(parameters, weight_decay)
    unpack_parameters(weight_decays, PARAMETER_SHAPES).embedding[:] = (
        _WORD_PENALTY / len(labels)
    )
    optimizer = Adam(parameters)
    for step in range(steps):
        bag_ids = rng.choice(
            len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
        )
        batch_passages = passages[concat_ranges(bounds[bag_ids], bag_sizes[bag_ids])]
        gradient = loss_gradient(
            parameters,
            batch_passages,
            lengths_to_bounds(bag_sizes[bag_ids]),
            labels[bag_ids],
        )
        optimizer.step(
            gradient + weight_decays * parameters, learning_rate * (1 - step / steps)
        )
    return parameters


def _serialize_passages(texts: pa.Array) -> pa.Array:
    return to_binary(*featurize_passages(texts))


def _sample_training_bags(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Sample and featurize labeled documents. Ids are sampled before the join, so the corpus is never shuffled."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    valid_labels, metrics = store_with_metrics(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")),
        count=F.count("*"),
    )
    with_sample_key = valid_labels.withColumns(
        {
            "label": F.lit(""),
            "lot": RowRandomGenerator(0, "quality", ("doc_id",)).fraction("draw"),
        }
    )
    candidates = with_sample_key.filter(F.col("lot") * metrics["count"] < max_documents)
    sampled_labels = candidates.join(
        limit_to_budget(candidates, F.lit(1), max_documents), ["label", "lot"]
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    bags = store(
        texts.withColumn(
            "passages", make_text_udf(_serialize_passages, "binary")("text")
        ).drop("text")
    )
    keys_within_budget = limit_to_budget(
        bags, F.octet_length("passages") / PASSAGE_DTYPE.itemsize, max_passages
    )
    training_bags = bags.join(
        F.broadcast(keys_within_budget), ["label", "lot"]
    ).toArrow()
    release(valid_labels, bags)
    return training_bags.sort_by([("lot", "ascending"), ("passages", "ascending")])
