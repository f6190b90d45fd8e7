import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadshift.llm import queries
from loadshift.llm.token_counts import TokenizerFile, count_tokens, build_token_counter
from tests.llm.corpora import (
    generate_text,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_edge_case_texts,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.load(get_tokenizer_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def counters(tokenizer):
    return build_token_counter(
        tokenizer.library, tokenizer.definition
    ), make_reference_counter(queries.TOKENIZER)


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\x1c\x85\xa0᠎​　'sa1.é😀", "  ", "the", "<|endoftext|>"]
        )
    )
)
def test_per_word_counting_matches_reference_tokenizer(counters, parts):
    counter, reference_counter = counters
    assert counter(["".join(parts)]) == [reference_counter("".join(parts))]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, folder, name):
    texts = with_edge_case_texts(["It's <|endoftext|> here", generate_text(1, 60_000)])
    reference_counter = make_reference_counter(name)
    result = count_tokens(
        make_dirty_documents_df(spark, texts),
        TokenizerFile.load(get_tokenizer_path(name)),
        folder,
    )
    assert collect_values_by_id(result) == {
        doc_id: (len((text or "").encode()), reference_counter(text))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("broadcast_ids", [100, -1])
def test_appends_only_distinct_cache_misses_per_tokenizer(
    spark, folder, tokenizer, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("loadshift.llm.token_counts._BROADCAST_IDS", broadcast_ids)

    def run_and_get_cache_size(
        texts: dict, tokenizer_file: TokenizerFile, **options
    ) -> int:
        count_tokens(table(spark, texts), tokenizer_file, folder, **options)
        return spark.read.parquet(folder).count()

    assert run_and_get_cache_size({1: "one", 2: "one", 3: None, 4: ""}, tokenizer) == 2
    assert run_and_get_cache_size({5: "one", 6: "two"}, tokenizer) == 3
    assert run_and_get_cache_size({7: "TWO"}, tokenizer, normalise=F.lower) == 3
    assert (
        run_and_get_cache_size(
            {5: "one"}, TokenizerFile.load(get_tokenizer_path("piece_bpe_32k.model"))
        )
        == 4
    )


def test_uses_cached_count_despite_duplicate_cache_entries(spark, folder, tokenizer):
    cache_entries = spark.range(2).selectExpr(
        "unhex(sha2('one', 256)) AS digest", "77L AS n_tokens"
    )
    cache_entries.write.parquet(f"{folder}/tokenizer={tokenizer.digest()}")
    assert collect_values_by_id(
        count_tokens(table(spark, {1: "one", 2: "two"}), tokenizer, folder)
    ) == {1: (3, 77), 2: (3, 1)}


def test_handles_empty_input_and_rejects_unknown_file_type(spark, folder, tokenizer):
    assert count_tokens(table(spark, {}), tokenizer, folder).collect() == []
    with pytest.raises(ValueError, match="must end in"):
        TokenizerFile.load("vocabulary.txt")


def test_token_counts_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, counters
):
    counts = {doc_id: counters[1](text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: (len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    }
    assert collect_values_by_id(queries.token_counts(spark, sample_dir)) == expected
