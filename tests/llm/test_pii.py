"""All addresses and numbers in these tests are synthetic."""

import random

import pytest

from loadshift.llm import queries
from loadshift.llm.pii import BASE_DETECTORS, find_pii, mask_pii
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_edge_case_texts,
)


def spans_by_id(spark, texts, **options) -> dict[int, list[tuple]]:
    rows_by_id = collect_by_id(find_pii(table(spark, texts), **options))
    return {
        doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for doc_id, row in rows_by_id.items()
    }


def test_base_detectors_match_reference_regexes_on_random_text(spark):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "é",
        "😀",
        "\n",
    ]
    parts += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+31 20 555",
        "5550123",
        "10.0.0.1",
        " order ",
    ]
    rng = random.Random(1)
    texts = with_edge_case_texts(
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)
    )
    expected = {
        doc_id: brute_force.find_base_pii_spans(text) for doc_id, text in texts.items()
    }
    assert spans_by_id(spark, texts, detectors=BASE_DETECTORS) == expected
    assert {kind for spans in expected.values() for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_character_runs_and_many_spans(spark):
    texts = {
        1: "7" * 300_000,
        2: "a" * 300_000 + " @",
        3: "x@y" + ".z" * 100_000,
        4: "é u@v.w, " * 20_000,
    }
    actual = spans_by_id(spark, texts)
    assert (actual[1], actual[2], actual[3]) == ([], [], [("email", 0, 200_003)])
    assert actual[4] == [("email", 9 * i + 2, 9 * i + 7) for i in range(20_000)]
    assert (
        collect_by_id(mask_pii(table(spark, texts)))[4].text == "é <EMAIL>, " * 20_000
    )


def test_extended_detectors_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "NL91ABNA0417164300": "<IBAN>",
        "NL92ABNA0417164300": "NL92ABNA0417164300",
        "SSN: 123-45-6789": "SSN: <SSN>",
        "part 123-45-6789": "part 123-45-6789",
        "SSN: 666-45-6789": "SSN: 666-45-6789",
        "dummy SSN 123-45-6789": "dummy SSN 123-45-6789",
        "(212) 555-0123 is my phone": "<LOCAL_PHONE> is my phone",
        "scores 212 555 0123": "scores 212 555 0123",
        "call +1 (212) 555-0123": "call <PHONE>",
        "😀 4111111111111111@b.org, é 10.0.0.1": "😀 <EMAIL>, é <IP>",
        "4111111111111112": "4111111111111112",
    }
    masked = collect_by_id(mask_pii(table(spark, dict(enumerate(cases)))))
    assert [masked[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_context_adjusts_confidence_score(spark):
    actual = collect_by_id(
        find_pii(
            table(spark, {1: "Host 1.2.3.4", 2: "see 1.2.3.4", 3: "version 1.2.3.4"})
        )
    )
    assert [actual[doc_id].spans[0].score for doc_id in (1, 2, 3)] == pytest.approx(
        [1.0, 0.7, 0.55]
    )


def test_masking_preserves_rows_columns_and_text_without_pii(spark):
    documents = make_dirty_documents_df(spark, with_edge_case_texts(["nothing here"]))
    assert sorted(mask_pii(documents).collect(), key=repr) == sorted(
        documents.collect(), key=repr
    )
    assert find_pii(documents).count() == documents.count()
    assert mask_pii(table(spark, {})).collect() == []


def test_pii_query_matches_brute_force_without_python_udf_or_shuffle(
    spark, sample_dir, sample_texts
):
    def build_expected_row(text: str) -> tuple:
        spans = brute_force.find_base_pii_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(kind == detector.kind for kind, *_ in spans)
            for detector in BASE_DETECTORS
        )
        return (*counts, brute_force.sha256(formatted_spans), formatted_spans)

    result = queries.personal_data(spark, sample_dir)
    assert collect_values_by_id(result) == {
        doc_id: build_expected_row(text) for doc_id, text in sample_texts.items()
    }
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
