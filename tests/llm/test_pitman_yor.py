import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from loadshift.llm import queries
from loadshift.llm.bigram_tiles import DIRECT_TILES_SETTING
from loadshift.llm.packing import unpack_numbers
from loadshift.llm.pitman_yor import Prior, fit_pitman_yor
from loadshift.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    log_stirling,
    sample_new_table_weights,
    sample_table_counts,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    make_dirty_documents_df,
    with_clashing_columns,
    with_edge_case_texts,
)


def tokenize_text(text: str | None) -> list[str | None]:
    return [*brute_force.split_words(brute_force.lowercase_ascii(text)), None]


def assert_unigram_stats(actual: dict, texts: dict, training: list[str | None]) -> None:
    counts = Counter(token for text in training for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        token_counts = [counts[token] for token in tokenize_text(texts[doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )
        assert -math.inf < row.score < 0


def test_block_sampling_matches_per_customer_gibbs_distribution():
    discount = 0.6
    strength = 2.0
    customers = [6, 3]
    parent_probs = np.array([0.3, 0.05])
    rng = random.Random(1)
    seating = [[count] for count in customers]
    gibbs_samples = []
    for _ in range(6000):
        for dish, sizes in [*enumerate(seating)] * 4:
            sizes[rng.choices(range(len(sizes)), sizes)[0]] -= 1
            sizes[:] = [size for size in sizes if size]
            new_table_weight = (
                strength + discount * sum(map(len, seating))
            ) * parent_probs[dish]
            choice = rng.choices(
                range(len(sizes) + 1),
                [*(size - discount for size in sizes), new_table_weight],
            )[0]
            sizes[choice : choice + 1] = [sum(sizes[choice : choice + 1]) + 1]
        gibbs_samples.append([len(sizes) for sizes in seating])

    np_rng = np.random.default_rng(1)
    block_samples = [np.ones(2)]
    for _ in range(6000):
        weights = (
            sample_new_table_weights(
                block_samples[-1].sum(), discount, strength, np_rng
            )
            * parent_probs
        )
        block_samples.append(
            sample_table_counts(np.array(customers), weights, discount, np_rng)
        )
    assert np.mean(block_samples, axis=0) == pytest.approx(
        np.mean(gibbs_samples, axis=0), rel=0.04
    )
    assert np.std(block_samples, axis=0) == pytest.approx(
        np.std(gibbs_samples, axis=0), rel=0.06
    )


@pytest.mark.parametrize("weight", [0.01, 1.0, 10.0, 100.0, 5000.0])
def test_large_count_approximation_is_close_to_exact_mean(weight):
    customers = 2 * MAX_EXACT_CUSTOMERS
    tables = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, 0.75)[customers, 1:] + tables * math.log(
        weight
    )
    exact_mean = np.average(tables, weights=np.exp(log_weights - log_weights.max()))
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, weight),
        0.75,
        np.random.default_rng(2),
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.05)


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    """Training on one two-word text gives each context one observation and the parent distribution three."""
    model = fit_pitman_yor(
        table(spark, {1: "a b"}),
        Prior(0.5, 1.0),
        Prior(0.25, 2.0),
        burn_in=0,
        samples=2,
    )
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    unigram_prob = (1 - 0.25) / (2 + 3) + oov_prob
    backoff = (1 + 0.5) / (1 + 1)
    bigram_prob = (1 - 0.5) / (1 + 1) + backoff * unigram_prob
    actual = collect_by_id(model.score(table(spark, {1: "A b", 2: None, 3: "new b"})))
    expected = [
        bigram_prob**3,
        backoff * unigram_prob,
        backoff * oov_prob * unigram_prob * bigram_prob,
    ]
    assert [10 ** actual[doc_id].score for doc_id in (1, 2, 3)] == pytest.approx(
        expected
    )
    assert actual[1].perplexity == pytest.approx(1 / bigram_prob)


@pytest.fixture(scope="module")
def training() -> dict:
    return with_edge_case_texts(
        [
            *(generate_text(seed, 100, vocabulary=20) for seed in range(30)),
            "ping pong " * 2000,
        ]
    )


@pytest.fixture(scope="module")
def tiled_model(spark, training):
    return fit_pitman_yor(
        with_clashing_columns(table(spark, training)),
        burn_in=1,
        samples=2,
        tile_bytes=2000,
    )


def test_splitting_hot_tiles_preserves_edge_case_scores(spark, training, tiled_model):
    texts = with_edge_case_texts(
        ["ping pong " * 9, "ping ping " * 9, generate_text(99, 60_000, vocabulary=30)]
    )
    unsplit, split = (
        collect_by_id(tiled_model.score(make_dirty_documents_df(spark, texts), limit))
        for limit in (10**6, 1000)
    )
    assert tiled_model.counts.side > 2
    assert_unigram_stats(split, texts, list(training.values()))
    assert [split[doc_id].score for doc_id in texts] == pytest.approx(
        [unsplit[doc_id].score for doc_id in texts]
    )
    likely_id, unlikely_id = list(texts)[:2]
    assert unsplit[likely_id].perplexity < 3 < 20 < unsplit[unlikely_id].perplexity


def test_context_table_total_equals_parent_customer_total(tiled_model):
    for state in tiled_model.states:
        bands = [
            unpack_numbers(packed).reshape(3, -1)
            for packed in state.toArrow()["seating"]
        ]
        tables, parent_customers, parent_tables = np.hstack(bands)
        assert tables.sum() == parent_customers.sum() < tiled_model.tokens
        assert (np.minimum(parent_customers, 1) <= parent_tables).all() and (
            parent_tables <= parent_customers
        ).all()
    assert len(set(tiled_model.chain.totals)) > 2


def test_scores_are_independent_of_partitioning_and_token_routing(
    spark, training, tiled_model, setting
):
    documents = table(spark, training)
    first = collect_by_id(tiled_model.score(documents))
    setting(DIRECT_TILES_SETTING, 1)
    repartitioned = documents.repartition(5)
    second = collect_by_id(
        fit_pitman_yor(repartitioned, burn_in=1, samples=2, tile_bytes=2000).score(
            repartitioned
        )
    )
    assert [first[key].score for key in training] == pytest.approx(
        [second[key].score for key in training], rel=1e-12
    )


def test_handles_empty_input(spark, tiled_model):
    assert tiled_model.score(table(spark, {})).collect() == []
    untrained = fit_pitman_yor(table(spark, {}), burn_in=0, samples=1)
    assert [
        tuple(row) for row in untrained.score(table(spark, {1: "a b"})).collect()
    ] == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_language_model_query_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training = [text for doc_id, text in sample_texts.items() if doc_id not in held_out]
    assert_unigram_stats(actual, sample_texts, training)
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    assert {row.train_tokens for row in actual.values()} == {
        sum(len(tokenize_text(text)) for text in training)
    }
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out) > 0
    )
