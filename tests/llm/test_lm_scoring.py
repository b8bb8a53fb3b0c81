import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    create_documents_df,
    words,
)
from tillsight.llm.adam import Adam
from tillsight.llm.lm_scoring import TrainingConfig, score_documents
from tillsight.llm.queries import language_model_scores
from tillsight.llm.recurrent import END_SYMBOL, Network, NetworkShape

SMALL_SHAPE = NetworkShape(hidden=6, classes=3, members=4, backpropagation_steps=8)


def compute_unigram_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


@pytest.fixture
def network():
    num_params = len(
        Network.untrained(SMALL_SHAPE, np.ones(SMALL_SHAPE.symbols)).values
    )
    return Network(SMALL_SHAPE, np.random.default_rng(1).normal(0, 0.5, num_params))


def compute_log_likelihoods(network, *texts):
    stream = np.concatenate([[*text, END_SYMBOL] for text in texts]).astype(np.uint16)
    return network.log_likelihoods(
        stream, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def compute_reference_log_likelihood(network, text):
    weights, state = network._weights, np.zeros(SMALL_SHAPE.hidden)
    for prev_symbol, symbol in zip([END_SYMBOL, *text], [*text, END_SYMBOL]):
        input_proj = (
            weights.from_input @ weights.embedding[prev_symbol]
            + weights.gate_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights.from_state @ state).reshape(3, -1)
        reset_gate, update_gate = 1 / (
            1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_SHAPE.members)
        class_scores, member_scores = (
            np.exp(matrix @ [*state, 1])
            for matrix in (weights.to_class, weights.to_member[class_id])
        )
        yield math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )


def test_hidden_state_persists_within_documents_and_resets_between_them(network):
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(1, SMALL_SHAPE.symbols, length)
        for length in (3, 0, 9000, 40, 1, 700)
    ]
    expected = [
        value
        for text in texts
        for value in compute_reference_log_likelihood(network, text)
    ]
    assert compute_log_likelihoods(network, *texts) == pytest.approx(expected, abs=1e-3)


def test_next_symbol_probabilities_sum_to_one(network):
    texts = [[5, 7]] + [[5, 7, symbol] for symbol in range(1, SMALL_SHAPE.symbols)]
    assert sum(
        math.exp(compute_log_likelihoods(network, text)[2]) for text in texts
    ) == pytest.approx(1, abs=1e-5)


def test_backpropagation_matches_finite_differences(network):
    class Recorder:
        def step(self, gradients, rate):
            [self.gradient] = gradients

    recorder = Recorder()
    texts = ([3, 9, 3, 11], [4, 6])
    network.train(
        np.array([*texts[0], END_SYMBOL, *texts[1], END_SYMBOL], np.uint16), recorder, 0
    )

    def compute_loss(delta):
        return -compute_log_likelihoods(
            Network(SMALL_SHAPE, network.values + delta), *texts
        ).mean(dtype=np.float64)

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.01
        for delta in 0.005 * np.eye(len(network.values))
    ]
    assert recorder.gradient == pytest.approx(numerical_gradient, abs=3e-4)


def test_training_learns_dependencies_across_tokens():
    first_tokens = np.random.default_rng(0).integers(1, 3, 6000)
    stream = np.concatenate(
        [[token, 5, 5, 5, token + 8, END_SYMBOL] for token in first_tokens]
    ).astype(np.uint16)
    network = Network.untrained(SMALL_SHAPE, np.ones(SMALL_SHAPE.symbols))
    optimizer = Adam([network.values])
    for _ in range(4):
        network.train(stream, optimizer, 0.03)
    assert compute_log_likelihoods(network, [1, 5, 5, 5, 9])[4] > math.log(0.9)
    assert compute_log_likelihoods(network, [2, 5, 5, 5, 9])[4] < math.log(0.1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    rows = language_model_scores(spark, sample_dir).collect()
    expected = compute_unigram_scores(
        sample_texts.items(), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_same_rows([row[:-1] for row in rows], list(expected))
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


@pytest.mark.parametrize(
    "held_out_from", [5, -100], ids=["some_held_out", "all_ids_held_out"]
)
def test_edge_case_rows_have_finite_scores(spark, held_out_from):
    rows = make_edge_case_rows(20_000)
    scored_rows = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") >= held_out_from,
        TrainingConfig(SMALL_SHAPE),
        9000,
    ).collect()
    expected = compute_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id >= held_out_from
    )
    assert_same_rows([row[:-1] for row in scored_rows], list(expected))
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True), TrainingConfig(SMALL_SHAPE)
    ).collect()
    assert (row.n_known, row.train_tokens, row.score) == (
        0,
        0,
        pytest.approx(-3 * math.log10(SMALL_SHAPE.symbols)),
    )
    assert score_documents(
        create_documents_df(spark, []), lit(False), TrainingConfig(SMALL_SHAPE)
    ).isEmpty()
