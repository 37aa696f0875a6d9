from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tillstream.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from tillstream.llm.round_robin import CREDIT_PER_TOKEN, DeficitRoundRobin
from tillstream.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SOURCES = ["web", "web", "web", "books", "books", None]
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(0, 4000),
    *(random_text(seed, seed % 40) for seed in range(150)),
]
ROWS = [(doc_id, SOURCES[doc_id % 6], text) for doc_id, text in enumerate(TEXTS)]
TEST_SEQUENCE_LENGTH = 64


def reference_round_robin(
    sizes: list[int], weights: list[int], round_tokens: int
) -> list[int]:
    """Return each token's queue index in output order, using the standard iterative deficit round-robin algorithm."""
    remaining, deficits, order, active = list(sizes), [0] * len(sizes), [], None
    while any(remaining):
        if active != (
            active := [queue for queue, tokens in enumerate(remaining) if tokens]
        ):
            credits_needed = [
                tokens * CREDIT_PER_TOKEN - deficit
                for tokens, deficit in zip(remaining, deficits)
            ]
            shares = (
                weights if any(weights[queue] for queue in active) else credits_needed
            )
            total = sum(shares[queue] for queue in active)
            quanta = [
                math.ceil(share / total * round_tokens * CREDIT_PER_TOKEN)
                for share in shares
            ]
        for queue in active:
            token_budget, deficits[queue] = divmod(
                deficits[queue] + quanta[queue], CREDIT_PER_TOKEN
            )
            order += [queue] * min(token_budget, remaining[queue])
            remaining[queue] -= min(token_budget, remaining[queue])
    return order


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 50)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_closed_form_matches_iterative_deficit_round_robin(queues, round_tokens):
    sizes, weights = map(list, zip(*queues))
    schedule = DeficitRoundRobin.plan(sizes, weights, round_tokens)
    order = np.array(reference_round_robin(sizes, weights, round_tokens))
    for queue in np.flatnonzero(sizes):
        tokens = np.arange(sizes[queue])
        rounds = schedule.round_of(queue, tokens)
        positions = (
            schedule.turn_start(queue, rounds) + tokens - schedule.served(queue, rounds)
        )
        assert positions.tolist() == np.flatnonzero(order == queue).tolist()


def pack_rows(spark, encoder, rows=ROWS, partitions=3, **options):
    input_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions),
        "ids",
        "queue",
        "slot",
    )
    return pack_documents(
        input_df, encoder, sequence_length=TEST_SEQUENCE_LENGTH, **options
    )


def get_sequence_mixtures(pieces_df) -> list[Counter]:
    mixtures = defaultdict(Counter)
    for piece in pieces_df.collect():
        mixtures[piece.sequence_id][piece.source] += piece.length
    return [mixtures[sequence_id] for sequence_id in range(len(mixtures))]


@pytest.mark.parametrize(
    "options", [{}, {"most_queues": 1}, {"mixture": {"books": 3, None: 1, "absent": 9}}]
)
def test_sequences_are_full_and_documents_round_trip(spark, encoder, ids_of, options):
    sequences = (
        assemble_sequences(
            pack_rows(spark, encoder, **options), TEST_SEQUENCE_LENGTH, pad_id=7
        )
        .orderBy("sequence_id")
        .collect()
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    reconstructed = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        num_tokens = 0
        for piece in sequence.pieces:
            assert piece.length > 0 and (piece.offset, piece.start) == (
                num_tokens,
                len(reconstructed[piece.doc_id]),
            )
            num_tokens += piece.length
            reconstructed[piece.doc_id] += ids[piece.offset : num_tokens]
        assert ids[num_tokens:] == [7] * (TEST_SEQUENCE_LENGTH - num_tokens) and (
            num_tokens == TEST_SEQUENCE_LENGTH or sequence is sequences[-1]
        )
    assert reconstructed == {doc_id: ids_of(text) for doc_id, _, text in ROWS}


def test_each_sequence_matches_corpus_mixture(spark, encoder):
    mixtures = get_sequence_mixtures(pack_rows(spark, encoder))
    totals = sum(mixtures, Counter())
    cumulative = Counter()
    for num_sequences, mixture in enumerate(mixtures[:-1], 1):
        cumulative += mixture
        for source, tokens in totals.items():
            quantum = TEST_SEQUENCE_LENGTH * tokens / totals.total()
            assert (
                abs(mixture[source] - quantum) < 3
                and abs(cumulative[source] - num_sequences * quantum) < 3
            )


def test_target_weights_apply_until_source_is_exhausted(spark, encoder):
    mixtures = get_sequence_mixtures(
        pack_rows(spark, encoder, mixture={"books": 3, "web": 1})
    )
    with_books = [mixture for mixture in mixtures if mixture["books"]]
    assert len(with_books) > 20 and all(
        mixture == {"books": 48, "web": 16} for mixture in with_books[:-1]
    )
    assert mixtures[len(with_books)] == {"web": TEST_SEQUENCE_LENGTH} and set(
        mixtures[-1]
    ) == {None}


def test_output_depends_on_seed_but_not_partitioning(spark, encoder):
    baseline = rows_of(pack_rows(spark, encoder, partitions=1))
    assert (
        baseline
        == rows_of(pack_rows(spark, encoder, ROWS[::-1], partitions=7))
        != rows_of(pack_rows(spark, encoder, seed=1))
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, encoder, ids_of):
    pieces = (
        pack_rows(spark, encoder, [(None, None, "same words")] * 3)
        .orderBy("offset")
        .collect()
    )
    num_tokens = len(ids_of("same words"))
    placements = [(piece.doc_id, piece.offset, piece.length) for piece in pieces]
    assert placements == [(None, i * num_tokens, num_tokens) for i in range(3)]
    assert pack_rows(spark, encoder, []).collect() == []
    with pytest.raises(ValueError, match="weights"):
        pack_rows(spark, encoder, mixture={"web": -1})
