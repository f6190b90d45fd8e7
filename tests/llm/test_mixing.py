from collections import Counter
from itertools import accumulate

import pytest

from loadshift.llm import queries
from loadshift.llm.corpus import read
from loadshift.llm.mixing import cyclic_weights, fixed_weights, mix_sources
from loadshift.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, with_clashing_columns


def make_corpus(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )


def make_corpus_with_sizes(spark, sizes: dict[str | None, list[int]]):
    texts = [
        ("word " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return make_corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])


def test_redistributes_excess_budget_from_capped_sources(spark):
    """Split 1,400 words by weights 1, 2, 3, 1: b is capped at 30, then a at 450, and the others split the rest evenly."""
    documents = make_corpus_with_sizes(
        spark, {"Z": [10] * 100, "a": [5] * 30, "b": [10], None: [8] * 30}
    )
    rows = mix_sources(documents, cyclic_weights((1, 2, 3))).per_document().collect()
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert targets == pytest.approx({"Z": 460, "a": 450, "b": 30, None: 460})
    assert sampled_words == {"Z": 460, "a": 450, "b": 30, None: 464}
    assert {row.copies for row in rows if row.source is None} == {1, 2}


def test_mix_is_deterministic_and_proportional_at_every_prefix(spark):
    documents = make_corpus_with_sizes(
        spark, {"big": [3] * 900, "small": [2] * 100, "unwanted": [5]}
    )
    weights = {"big": 3, "small": 1}
    mix = mix_sources(documents, fixed_weights(weights), budget=2000)
    sampled = mix.draws.join(mix.offered, "doc_id").orderBy("mix_offset").collect()
    assert [row.mix_offset + row.size for row in sampled] == list(
        accumulate(row.size for row in sampled)
    )
    assert abs(sampled[-1].mix_offset + sampled[-1].size - 2000) <= 1
    small_source_words = accumulate(
        row.size * (row.source == "small") for row in sampled
    )
    assert all(
        abs(words - (row.mix_offset + row.size) / 4) <= 3
        for words, row in zip(small_source_words, sampled)
    )
    assert {row.source for row in sampled} == {"big", "small"}

    rerun, reseeded = (
        mix_sources(documents.repartition(5), fixed_weights(weights), 2000, seed=n)
        for n in (42, 43)
    )
    assert (
        set(mix.draws.collect())
        == set(rerun.draws.collect())
        != set(reseeded.draws.collect())
    )


def test_handles_null_blank_duplicate_and_oversized_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x y", "b"),
        (3, "x y", "b"),
        (None, "x", "b"),
        (4, "x " * 99_998, None),
    ]
    result = collect_by_id(
        mix_sources(make_corpus(spark, rows), cyclic_weights((1, 2, 3))).per_document()
    )
    actual = {
        doc_id: (row.size, round(row.target), row.taken)
        for doc_id, row in result.items()
    }
    assert actual == {
        1: (0, 0, 0),
        2: (0, 0, 0),
        3: (2, 6, 6),
        4: (99_998, 99_994, 99_998),
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(make_corpus(spark, rows), cyclic_weights((1, 2, 3)))
    assert (mix.draws.count(), mix.offered.count()) == (0, len(rows))


def test_source_mix_query_meets_targets(spark, sample_dir):
    rows = (
        queries.source_mix(spark, sample_dir)
        .join(read(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.size == len(brute_force.split_words(row.text)) and row.taken <= 3 * row.size
        for row in rows
    )
    source_groups = [
        [row for row in rows if row.source == name]
        for name in sorted({row.source for row in rows})
    ]
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        sum(row.size for row in rows)
    )
    target_per_weight = max(
        group[0].target / (i % 3 + 1) for i, group in enumerate(source_groups)
    )
    for i, group in enumerate(source_groups):
        assert group[0].source_size == sum(row.size for row in group)
        assert group[0].target == pytest.approx(
            min(3 * group[0].source_size, target_per_weight * (i % 3 + 1))
        )
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) + 0.1 * group[0].target
        )
