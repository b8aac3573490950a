"""Detect credentials using regex patterns, plus character-level Markov models for random-looking tokens.

Training and scanning use only Spark's built-in functions, and a scan needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import as_column, record
from tallyard.llm.documents import sample_texts
from tallyard.llm.spans import let, find_regex_matches, replace_spans, prefix_scan
from tallyard.operators.expansion import repartition_for_explode

# Patterns for a value assigned to a credential-like name, a cloud access key id, and a hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"

# This order breaks ties between spans with the same start. The last kind is detected by the Markov models.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Candidate tokens scored by the models, and their character classes.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Log-ratios are stored as integers in hundredths of a bit, so that sums are exact.
_SCORE_UNITS_PER_BIT = 100


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus identifiers."""

    log_ratios: tuple[int, ...]

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in bits, of a token made of characters from the candidate alphabet."""
        ratio_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<long>"
        )
        states = F.transform(
            F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET)) - 1
        )
        scores = _steps(
            states, lambda prev, curr: ratio_table[prev * len(_ALPHABET) + curr]
        )
        return (
            F.aggregate(scores, F.lit(0).cast("long"), lambda acc, score: acc + score)
            / _SCORE_UNITS_PER_BIT
        )


def _steps(states: Column, pair_fn: Callable[[Column, Column], Column]) -> Column:
    """Apply `pair_fn(prev, curr)` to each pair of adjacent array elements."""
    return let(
        states,
        lambda arr: F.transform(
            F.slice(arr, 2, F.size(arr)), lambda curr, i: pair_fn(arr[i], curr)
        ),
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on `token` values labelled by `is_random`. Rows with a null are ignored.

    With no samples the chains are identical, so no token is classified as random.
    """
    transitions = samples.select(
        "is_random", F.explode(_steps(F.split("token", ""), F.concat)).alias("step")
    )
    counts = (
        transitions.filter(F.translate("step", _ALPHABET, "") == "")
        .groupBy("is_random", "step")
        .count()
        .collect()
    )
    random_probs, identifier_probs = (
        _transition_probabilities(
            Counter(
                {
                    bigram: count
                    for label, bigram, count in counts
                    if label == target_label
                }
            )
        )
        for target_label in (True, False)
    )
    return RandomnessModel(
        tuple(
            round(_SCORE_UNITS_PER_BIT * math.log2(p / q))
            for p, q in zip(random_probs, identifier_probs)
        )
    )


def _transition_probabilities(counts: Counter[str]) -> list[float]:
    """Average character-level and class-level transition probabilities, so unseen words still score as words."""
    class_counts: Counter[tuple[str, str]] = Counter()
    for (prev, curr), count in counts.items():
        class_counts[_CHAR_TO_CLASS[prev], _CHAR_TO_CLASS[curr]] += count
    probabilities = []
    for prev, prev_class in _CHAR_TO_CLASS.items():
        char_total = sum(counts[prev + curr] + 1 for curr in _ALPHABET)
        class_total = sum(
            class_counts[prev_class, curr_class] + len(curr_class)
            for curr_class in _CHAR_CLASSES
        )
        for curr, curr_class in _CHAR_TO_CLASS.items():
            class_prob = (
                class_counts[prev_class, curr_class] / len(curr_class) + 1
            ) / class_total
            probabilities.append(
                ((counts[prev + curr] + 1) / char_total + class_prob) / 2
            )
    return probabilities


def samples_from_corpus(docs: DataFrame, *, sample_bytes: int = 256 << 10) -> DataFrame:
    """Generate labelled training tokens from at most `sample_bytes` of an unlabelled corpus.

    Identifiers are corpus words, alone or combined using common naming conventions. Random strings
    are digests of those words, in encodings commonly used for keys.
    """
    texts = repartition_for_explode(
        sample_texts(docs.select(F.lit("").alias("label"), "text"), sample_bytes),
        "draw",
    )
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), 0)
    word_pairs = texts.select(
        F.inline(_steps(words, lambda first, second: record(one=first, other=second)))
    )
    first, second = F.col("one"), F.col("other")
    hex_digest = F.sha1(F.concat(first, second))
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.translate(base64, "+/", "")
    numbered = F.concat_ws("_", first, second, F.pmod(F.hash(first, second), 100))
    delimited = [F.concat_ws(separator, first, second) for separator in "_-/"]
    identifiers = [
        first,
        F.concat(first, F.initcap(second)),
        F.upper(delimited[0]),
        numbered,
        *delimited,
    ]
    random_tokens = [
        hex_digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    labelled = [record(token=token, is_random=False) for token in identifiers]
    labelled += [record(token=token, is_random=True) for token in random_tokens]
    return word_pairs.select(F.inline(F.array(*labelled)))


def secret_spans(
    text: Column | str, model: RandomnessModel, *, min_bits: float = 16.0
) -> Column:
    """Return secrets as (`start`, `end`, `kind`) spans in code points, sorted by start, then `SECRET_KINDS` order.

    Patterns are matched independently, so their spans may overlap. A token is `random` if its log-likelihood
    ratio is at least `min_bits` and no other span contains it. The whole text is scanned; a null or empty
    text returns no spans.
    """
    text = F.coalesce(text, F.lit(""))
    assignment_matches = F.filter(
        find_regex_matches(text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    random_matches = F.filter(
        find_regex_matches(text, CANDIDATE_PATTERN),
        lambda match: model.bits(match["value"]) >= min_bits,
    )

    def tag_matches(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda match: record(
                start=match["start"],
                rank=rank,
                end=match["end"],
                kind=SECRET_KINDS[rank],
            ),
        )

    def drop_contained_random(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (span["kind"] != "random")
            | (i == 0)
            | (span["end"] > max_ends[i - 1]),
        )

    matches_by_kind = [
        assignment_matches,
        find_regex_matches(text, ACCESS_KEY_PATTERN),
        find_regex_matches(text, HEX_PATTERN),
        random_matches,
    ]
    spans = let(
        F.sort_array(
            F.concat(
                *(
                    tag_matches(matches, rank)
                    for rank, matches in enumerate(matches_by_kind)
                )
            )
        ),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_contained_random(sorted_spans, max_ends),
        ),
    )
    return F.transform(spans, lambda span: span.dropFields("rank"))


def redact_secrets(
    text: Column | str,
    model: RandomnessModel,
    *,
    marker: str = "[SECRET]",
    **options: float,
) -> Column:
    """Replace each range covered by `secret_spans` with `marker`. Other text and nulls are unchanged."""
    return replace_spans(as_column(text), secret_spans(text, model, **options), marker)
