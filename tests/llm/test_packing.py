import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, create_documents_df
from tillsight.llm.corpus import resolve_tokenizer_path
from tillsight.llm.packing import assemble_sequences, pack, tokenize_into_pieces
from tillsight.llm.packing_plan import build_linear_groups, plan_packing
from tillsight.llm.queries import PACKING_TOKENIZER, packed_documents


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_sequences(placements, capacity) -> int:
    """Count sequences, asserting that (sequence, offset, length) placements fill them from 0 without gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, num_groups) -> int:
    plan = plan_packing(histogram, capacity, num_groups)
    ranks = sorted(
        (run.length, run.first_rank + n) for run in plan for n in range(run.pieces)
    )
    assert ranks == sorted(
        (length, rank)
        for length, num_pieces in histogram.items()
        for rank in range(num_pieces)
    )
    placements = [
        (
            run.first_sequence + n // run.each,
            run.first_offset + n % run.each * run.length,
            run.length,
        )
        for run in plan
        for n in range(run.pieces)
    ]
    return count_sequences(placements, capacity)


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
@settings(deadline=None)
def test_plan_assigns_each_piece_exactly_once(histogram, groups):
    count_planned_sequences(histogram, 60, groups)


def test_linear_groups_have_equal_size_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 3, 7: 1, 5: 1}, 3) == {
        9: {9: 1, 8: 1},
        8: {8: 2},
        7: {7: 1, 5: 1},
    }


def test_configuration_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pack the 40s in pairs and the 30s in threes, using 350 sequences.
    assert count_planned_sequences({40: 300, 30: 600}, 100, 3) == 300


def test_long_tailed_corpus_is_packed_near_optimally():
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) + 1, 4096
    ).tolist()
    assert (
        count_planned_sequences(Counter(lengths), 4096, 256)
        <= 1.003 * sum(lengths) / 4096
    )


def test_rounding_up_adds_no_sequences_when_small_pieces_fill_gaps():
    # If rounded up to 61, each piece of length 29 would need its own sequence.
    assert count_planned_sequences({61: 60, 29: 60, 9: 60}, 100, 1) == 60


def test_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 100) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096, 256)
    assert len(plan) < 50_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )


def test_splits_and_packs_sample_documents(spark, sample_dir, sample_texts):
    rows = packed_documents(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_texts.items(), 4096)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= sum(row.length for row in rows) // 4096 + 2


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows(20_000)
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 64
    )
    packed_df = pack(
        pieces_df.withColumns({"rank": lit("mine"), "offset": lit("replaced")}), 64
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, list(expected_pieces(rows, 64)))
    assert {row.rank for row in packed_df.collect()} == {"mine"}
    packed_df.unpersist()


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokenize_into_pieces(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            spark.createDataFrame(
                [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            64,
        )
