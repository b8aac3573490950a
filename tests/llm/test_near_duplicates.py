"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyard.llm import near_duplicates
from tallyard.llm.arrays import lengths_to_bounds
from tallyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyard.llm.sketching import bands_needed, compute_fast_sketches
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_rows, random_words
from tests.support import row_multiset, rows


def brute_force_near_duplicates(table, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in table]
    group_ids = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        n_shared = len(left & right)
        if 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(seed, n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [new_word] * rng.randint(0, 1)
    return words


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, as_on_a_cluster, width):
    original = random_words("original", 120)
    chain_words = random_words("sliding", 400)
    notice = random_words("notice", 60)
    variants = [apply_random_edits(original, i % 14 + 1, i) for i in range(250)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    boilerplate = [notice + random_words(i, 4 + i % 20) for i in range(100)]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *[random_words("copied", 30)] * 200,
        "Two Words",
        "two  words",
        "two",
        "Éa",
        "éa",
    ]
    random.Random(0).shuffle(texts)
    table = [*make_numbered_rows(texts), *EDGE_CASE_ROWS, (9004, "two words")]
    assert row_multiset(
        near_duplicate_groups(documents(spark, table), shingle_words=width)
    ) == brute_force_near_duplicates(table, width)


def test_large_clusters_and_shared_boilerplate_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    words = random_words("families", 450)
    notice = random_words("notice", 150)
    # The two originals' similarity is so close to the threshold that only some variants of each match the other.
    variants = [
        apply_random_edits(original, 1 + n % 3, n)
        for original in (words[:400], words[42:442])
        for n in range(600)
    ]
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    table = make_numbered_rows(
        [*variants, *(notice + random_words(seed, 25) for seed in range(800))]
    )
    assert (
        near_duplicate_groups(documents(spark, table), shingle_words=2)
        .filter("kept")
        .count()
        == 1 + 800
    )
    assert sum(pair_counts) < 10 * len(table)


def test_similarity_threshold_is_inclusive(spark):
    words = random_words("threshold", 101)
    groups_df = near_duplicate_groups(
        documents(spark, make_numbered_rows([words, words[:81], words[21:]])),
        shingle_words=2,
    )
    assert sorted(rows(groups_df)) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 79, 2, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words("kept", 200))
    docs = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, f"{text} more"),
            (5, None),
            (6, None),
            (None, "no id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        docs.filter("doc_id IS DISTINCT FROM 4").distinct()
    )


def test_empty_corpus(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard(union):
    sketch_size = 128
    trials = 200
    n_shared = union * 3 // 5
    hashes = np.random.default_rng(union).integers(0, 2**63, (trials, union), np.uint64)
    n_exclusive = (union - n_shared) // 2
    left, right = (
        compute_fast_sketches(
            subset.ravel(),
            lengths_to_bounds([union - n_exclusive] * trials),
            sketch_size,
        )
        for subset in (hashes[:, n_exclusive:], hashes[:, :-n_exclusive])
    )
    estimates = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() <= 1.15 * np.sqrt(0.6 * 0.4 / sketch_size)


def test_band_count_is_minimal_for_false_negative_rate():
    bands = bands_needed(0.8, 6, 1e-5)
    assert (1 - 0.8**6) ** bands <= 1e-5 < (1 - 0.8**6) ** (bands - 1)
