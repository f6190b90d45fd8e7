import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadshift.llm import queries
from loadshift.llm.automaton import build_automaton, matching_statistics
from loadshift.llm.substring_dedup import remove_earlier_passages
from loadshift.llm.suffix_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_text,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_edge_case_texts,
)


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_returns_longest_matches_in_earlier_sequences(
    sequences, text, cutoff
):
    def get_longest_match_length(end: int) -> int:
        lengths = (
            end - start
            for start in range(end)
            if any(text[start:end] in seq for seq in sequences[:cutoff])
        )
        return max(lengths, default=0)

    statistics = matching_statistics(
        build_automaton(enumerate(sequences)), text, cutoff
    )
    assert statistics == [get_longest_match_length(end + 1) for end in range(len(text))]


@pytest.fixture(scope="module")
def passages() -> dict:
    """Return a corpus with near-threshold overlaps, a frequent passage, duplicates, periodic text and a very long text."""
    source = generate_text(1, 400).split()
    common_passage = generate_text(2, 70)
    excerpts = [
        f"{generate_text(size, 30)}\n{'  '.join(source[size : 2 * size])}\t{generate_text(-size, 9)}"
        for size in range(47, 54)
    ]
    overlapping = [
        f"{generate_text(100 + seed, 60)} {common_passage} {generate_text(200 + seed, 60)}"
        for seed in range(40)
    ]
    edited = " ".join([*source[:120], "CHANGED", *source[121:170], *source[171:]])
    periodic = [
        "la " * 300,
        "la " * 50,
        "la " * 49,
        "a b " * 80,
        "b a " * 25,
        f"{generate_text(3, 60)} " * 3,
    ]
    long_text = f"{generate_text(4, 60_000)} {common_passage}"
    return with_edge_case_texts(
        [
            " ".join(source),
            *excerpts,
            *overlapping,
            edited,
            edited,
            edited.upper(),
            *periodic,
            long_text,
        ]
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"broadcast_words": 0},
        {"shard_words": 300},
        {"shard_words": 300, "broadcast_words": 0},
    ],
)
def test_removes_duplicate_passages_with_broadcast_shuffled_or_oversized_shards(
    spark, passages, limits
):
    result = remove_earlier_passages(
        make_dirty_documents_df(spark, passages), **limits
    ).drop("spans")
    assert collect_values_by_id(result) == brute_force.deduplicate_passages(
        passages, 50
    )


@pytest.mark.parametrize("width", [1, 7])
def test_removes_duplicate_passages_from_highly_repetitive_text(spark, width):
    texts = with_edge_case_texts(
        generate_text(seed, 40, vocabulary=3) for seed in range(60)
    )
    result = remove_earlier_passages(
        table(spark, texts), width, shard_words=40, broadcast_words=0
    ).drop("spans")
    assert collect_values_by_id(result) == brute_force.deduplicate_passages(
        texts, width
    )


@pytest.mark.parametrize("task_anchors", [4096, 8])
def test_byte_deduplication_is_exact_even_when_split_across_tasks(
    spark, passages, task_anchors
):
    source = generate_text(5, 4000)
    excerpts = [
        f"<{source[500 * step : 500 * step + 390 + step]}>" for step in range(20)
    ]
    halves = [source[-450:-200], source[-200:]]
    multibyte_cases = ["é" + source[12_000:12_399], "©" + source[12_000:12_399]]
    texts = with_edge_case_texts(
        [
            *passages.values(),
            source,
            *excerpts,
            *halves,
            *multibyte_cases,
            "y" * 400,
            "z" * 401,
        ]
    )
    result = remove_repeats(
        make_dirty_documents_df(spark, texts), task_anchors=task_anchors
    )
    assert collect_values_by_id(result) == brute_force.remove_repeated_spans(texts, 400)


@pytest.mark.parametrize("width", [1, 3, 13])
def test_removes_repeated_bytes_from_highly_repetitive_text(spark, width):
    rng = random.Random(width)
    texts = with_edge_case_texts(
        "".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(50)
    )
    result = remove_repeats(table(spark, texts), width, task_anchors=16)
    assert collect_values_by_id(result) == brute_force.remove_repeated_spans(
        texts, width
    )


@pytest.mark.parametrize("operator", [remove_earlier_passages, remove_repeats])
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(table(spark, {})).collect() == []
    assert [tuple(row[:4]) for row in operator(table(spark, {1: None})).collect()] == [
        (1, 0, 0, [])
    ]


def test_repeated_passages_query_matches_brute_force(spark, sample_dir, sample_texts):
    deduplicated = brute_force.deduplicate_passages(sample_texts, 50)
    expected = {
        doc_id: (size, num_removed, brute_force.sha256(text))
        for doc_id, (size, num_removed, text) in deduplicated.items()
    }
    assert (
        collect_values_by_id(queries.repeated_passages(spark, sample_dir)) == expected
    )


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_values_by_id(queries.repeated_bytes(spark, sample_dir)) == {
        doc_id: (size, num_removed, len(spans), brute_force.sha256(text))
        for doc_id, (
            size,
            num_removed,
            spans,
            text,
        ) in brute_force.remove_repeated_spans(sample_texts, 400).items()
    }
