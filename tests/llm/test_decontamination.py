import pytest

from loadshift.llm import queries
from loadshift.llm.corpus import read
from loadshift.llm.decontamination import find_overlap
from loadshift.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_clashing_columns,
    with_edge_case_texts,
)

QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Who's É?"),
    (None, "unnamed item"),
    (3, None),
    (4, "?!"),
    (5, "tie"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_overlap_matches_brute_force_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    words = QUESTION.split()
    texts = [
        ", ".join(words).upper(),
        " ".join(words[3:15]),
        " ".join(words[3:16]),
        "WHO S É who s é",
        "who s",
    ]
    texts = with_edge_case_texts(
        [*texts, "an unnamed_item", f"{generate_text(2, 60_000)} {QUESTION} {QUESTION}"]
    )
    overlap = find_overlap(
        make_dirty_documents_df(spark, texts),
        benchmark(spark),
        broadcast_bytes=broadcast_bytes,
    )
    actual_df = overlap.report().select("doc_id", "n_words", "hit_words", "item_ids")
    assert collect_values_by_id(actual_df) == brute_force.find_benchmark_matches(
        texts, BENCHMARK_ITEMS, 13
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    documents_df = table(
        spark,
        {
            1: f"{QUESTION} {generate_text(3, 570)}",
            2: f"{QUESTION} {generate_text(3, 571)}",
            3: None,
        },
    )
    assert sorted(
        collect_by_id(
            find_overlap(documents_df, benchmark(spark)).drop_documents(documents_df)
        )
    ) == [2, 3]


def test_cut_spans_preserves_remaining_text(spark):
    documents_df = table(
        spark,
        {1: f"- Before,\n{QUESTION}. After!", 2: "Clean  text", 3: None, 4: QUESTION},
    )
    cleaned_df = find_overlap(documents_df, benchmark(spark)).cut_spans(documents_df)
    assert dict(cleaned_df.collect()) == {
        1: "- Before,\nAfter!",
        2: "Clean  text",
        3: "",
        4: "",
    }


def test_empty_tables(spark):
    assert find_overlap(table(spark, {}), benchmark(spark)).report().collect() == []
    report_df = find_overlap(table(spark, {1: QUESTION}), benchmark(spark, [])).report()
    assert collect_values_by_id(report_df) == {1: (30, [], 0, False, [])}


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected_matches = brute_force.find_benchmark_matches(
        sample_texts, read(spark, sample_dir, "benchmark").collect(), 13
    )
    assert collect_values_by_id(queries.benchmark_overlap(spark, sample_dir)) == {
        doc_id: (
            num_words,
            len(positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            20 * len(positions) >= max(num_words, 1),
        )
        for doc_id, (num_words, positions, item_ids) in expected_matches.items()
    }
