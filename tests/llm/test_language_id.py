import random
import zlib

import pyarrow as pa
import pytest

from loadshift.llm import queries
from loadshift.llm.corpus import read
from loadshift.llm.language_id import LANE_BYTES, count_phrases, fit_language_model
from loadshift.sources.tables import create_small_df
from tests.llm.corpora import (
    collect_by_id,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": ["ka", "ti", "ro", " "],
    "bb": ["ak", "it", "or", " "],
    "el": ["λα", "μι", "ρο", " "],
}


def generate_language_text(language: str, seed: int, num_syllables: int = 200) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=num_syllables))


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rows = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return [*rows, rows[0], (None, "xx"), ("123", "yy"), ("unlabelled", None)]


@pytest.mark.parametrize("lane_bytes", [1, 5, LANE_BYTES])
def test_phrase_counts_match_naive_greedy_parse(spark, monkeypatch, lane_bytes):
    monkeypatch.setattr("loadshift.llm.language_id.LANE_BYTES", lane_bytes)

    def count_greedy_phrases(data: bytes, reference: bytes) -> int:
        num_phrases = start = 0
        while start < len(data):
            end = start + 1
            while end < len(data) and data[start : end + 1] in reference:
                end += 1
            num_phrases, start = num_phrases + 1, end
        return num_phrases

    references = [generate_language_text(language, 1, 50) for language in SYLLABLES]
    model = fit_language_model(
        make_labelled_df(spark, list(zip(references, SYLLABLES)))
    )
    texts = [
        "",
        "?",
        "k?a",
        *references,
        *(generate_language_text(language, 2, 3000) for language in SYLLABLES),
    ]
    texts += [
        (references[0][:period] * 4000)[: 3 * LANE_BYTES + extra_bytes]
        for period in (1, 2, 7, 60)
        for extra_bytes in (0, 1)
    ]
    expected = [
        [count_greedy_phrases(text.encode(), reference.encode()) for text in texts]
        for reference in references
    ]
    assert count_phrases(pa.array(texts), model.automata.value).tolist() == expected


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, examples
):
    mixed_language_text = generate_language_text(
        "aa", 98, 2000
    ) + generate_language_text("bb", 98, 200_000)
    texts = {
        1: generate_language_text("aa", 99).upper(),
        2: mixed_language_text,
        3: generate_language_text("el", 99),
        4: None,
        5: "",
        6: "12 + 3 😀",
    }
    model = fit_language_model(make_labelled_df(spark, examples))
    predictions = collect_by_id(model.predict(table(spark, texts)))
    assert [predictions[doc_id].lang_pred for doc_id in texts] == [
        "aa",
        "bb",
        "el",
        "und",
        "und",
        "und",
    ]
    assert [predictions[doc_id].score for doc_id in texts] == pytest.approx(
        [1, 1, 1, 0, 0, 0]
    )

    dirty_df = make_dirty_documents_df(spark, texts)
    identified_df = model.keep_identified(dirty_df)
    assert identified_df.columns == dirty_df.columns
    assert sorted(str(row.doc_id) for row in identified_df.collect()) == [
        "1",
        "1",
        "2",
        "3",
        "None",
    ]


def test_training_sample_is_bounded_and_independent_of_row_order(spark, examples):
    automata, reordered_automata = (
        fit_language_model(
            make_labelled_df(spark, rows), sample_rows=10, model_bytes=3000
        ).automata.value
        for rows in (examples, examples[::-1])
    )
    assert automata.equals(reordered_automata)
    assert automata["lang"].to_pylist() == list(SYLLABLES)
    assert all(1000 <= size <= 1256 for size in automata["size"].to_pylist())


def test_model_is_unchanged_with_auto_broadcast_disabled(spark, examples, setting):
    expected = fit_language_model(
        make_labelled_df(spark, examples), sample_rows=10
    ).automata.value
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert fit_language_model(
        make_labelled_df(spark, examples), sample_rows=10
    ).automata.value.equals(expected)


def test_ties_and_empty_tables(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("same", "zz"), ("same", "mm")])
    )
    assert collect_values_by_id(tied_model.predict(table(spark, {1: "same"}))) == {
        1: ("mm", 0.5)
    }
    assert tied_model.predict(table(spark, {})).collect() == []
    assert collect_values_by_id(
        fit_language_model(make_labelled_df(spark, [])).predict(
            table(spark, {1: "same"})
        )
    ) == {1: ("und", 0)}


def test_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        queries.languages(spark, sample_dir)
        .join(read(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
