"""The email address in these test documents is synthetic."""

import pytest

import corpus_pipeline
from loadshift.llm.corpus import DOCUMENT_COLUMNS
from loadshift.sources.tables import create_small_df, table_path
from tests.llm.corpora import generate_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(1, 30)


@pytest.fixture
def data_dir(spark, folder) -> str:
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        table_path(folder, "benchmark")
    )
    return folder


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        "12 34",
        long_text,
        f"{long_text} more",
        f"{QUESTION} indeed",
        "Write to a@b.org",
        "clean",
    ]
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    rows += [
        rows[7],
        (8, "no labels at all", None, None, None),
        (None, "no id", "en", "web", 5),
    ]
    docs = with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_df = spark.read.parquet(f"{data_dir}/{name}")
        assert tuple(stage_df.columns[:5]) == DOCUMENT_COLUMNS and (
            len(stage_df.columns) == 5 or name == "source_mixing"
        )
        docs, outputs[name] = (
            with_clashing_columns(stage_df),
            stage_df.orderBy("doc_id").collect(),
        )

    assert [row.doc_id for row in outputs["language_id"]] == [None, 3, 4, 5, 6, 7, 7, 8]
    assert [row.doc_id for row in outputs["simhash_near_dedup"]] == [3, 5, 6, 7, 8]
    assert [row.doc_id for row in outputs["benchmark_decontamination"]] == [3, 6, 7, 8]
    assert [(row.text, row.n_chars) for row in outputs["pii"][1:3]] == [
        ("Write to <EMAIL>", 16),
        ("clean", 5),
    ]
    sampled_ids = [row.doc_id for row in outputs["source_mixing"]]
    assert (sampled_ids.count(3), sampled_ids.count(8)) == (1, 3)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert (result.columns, result.count()) == (
        [*DOCUMENT_COLUMNS, "epoch", "mix_offset"],
        0,
    )
