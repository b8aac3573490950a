"""Test that tokenization and sequence packing round-trip exactly and respect all capacity limits."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm import packing
from tallyard.llm.jobs import packed_pieces
from tallyard.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from tallyard.llm.tokenizing import DEFAULT_VOCABULARY, Encoder, tokenize_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    read_vocabulary,
)
from tests.support import to_pandas_df, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    ".",
    ",",
    "!?",
]
FRAGMENTS += ["a", "The", "'s", "'", "12", "é", "—", "漢", "🙂", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_vocabulary(request.param)), Tokenizer.from_str(
        read_vocabulary(request.param)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@example(texts=["\n\n", ".", "a\n\n<|endoftext|>"])
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    [(_, ids, bounds)] = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 1000)
    table = [
        *make_numbered_rows(
            [*(random_words(n, n) for n in range(150)), " a" * 127, " a" * 128]
        ),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack(
        tokenize_pieces(documents(spark, table), max_tokens=128),
        SequenceCapacity(tokens=128, documents=4),
    )
    sequences = {row[0]: row[1:] for row in rows(assemble_sequences(packed_df))}
    for ids, doc_ids, offsets in sequences.values():
        assert len(ids) <= 4 * 128 and len(doc_ids) <= 4 and offsets[0] == 0

    actual = Counter(
        (
            doc_id,
            piece,
            start,
            sequences[sequence_id][0][4 * offset : 4 * (offset + length)],
        )
        for doc_id, piece, start, length, _, sequence_id, offset in rows(packed_df)
    )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter()
    for doc_id, text in table:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(range(len(ids) % 128 or 128, len(ids) + 1, 128)):
            expected[
                doc_id, piece, max(end - 128, 0), ids[max(end - 128, 0) : end].tobytes()
            ] += 1
    assert actual == expected
    assert sum(len(ids) for ids, _, _ in sequences.values()) == sum(
        len(key[3]) for key in expected.elements()
    )


@pytest.mark.parametrize("weights", [(1.0, 0.0, 0.0), (1.0, 1.0, 1.0), (0.1, 0.0, 1.0)])
def test_best_fit_selects_sequence_with_smallest_residual(weights):
    capacity = SequenceCapacity(
        tokens=100, documents=5, attention=3000, weights=weights
    )
    lengths = random.Random(0).choices(range(1, 55), k=300)
    residuals = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), capacity)
    ):
        demand = np.array([length, 1, length**2])
        norms = {
            candidate_id: np.dot(weights, ((residual - demand) / capacity.limits) ** 2)
            for candidate_id, residual in residuals.items()
            if (residual >= demand).all()
        }
        assert (
            norms[sequence_id] == pytest.approx(min(norms.values()))
            if norms
            else sequence_id not in residuals
        )
        assert offset == 100 - residuals.setdefault(sequence_id, capacity.limits)[0]
        residuals[sequence_id] -= demand


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        pack_best_fit(np.array([60]), SequenceCapacity(tokens=100, attention=3000))


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_df = to_pandas_df(packed_pieces(spark, sample_dir))
    assert packed_df.groupby("sequence_id").length.sum().max() == 2048
    assert packed_df.sequence_id.nunique() <= 1.003 * packed_df.length.sum() / 2048 + 1


def test_empty_corpus(spark):
    assert pack(tokenize_pieces(documents(spark, []))).count() == 0
