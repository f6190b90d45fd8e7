"""Count tokens using a digest-keyed cache to avoid re-encoding the same content with the same tokenizer.

The cache is a Parquet directory of ``(digest, n_tokens)``, partitioned by tokenizer version. The join key is the
SHA-256 of a document's normalised content. One document is encoded per distinct cache miss, and the new counts
are appended. Concurrent or repeated runs may append duplicate counts, which is harmless.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadshift.llm.arrays import slice_batches_by_size
from loadshift.llm.corpus import get_texts_by_id
from loadshift.llm.partitioning import Salts
from loadshift.llm.scratch import ScratchTables
from loadshift.sources import files

TokenCounter = Callable[[list[str]], list[int]]

_CACHE_SCHEMA = "digest binary, n_tokens long"
_SLICE_BYTES = 256 << 10
_WORD_CACHE_SIZE = 1_000_000
_BROADCAST_IDS = 2_000_000
_COPIES_PER_TASK = 1_000_000
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")


@dataclass(frozen=True)
class TokenizerFile:
    """A serialised tokenizer definition and the library that loads it."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, path: str) -> "TokenizerFile":
        """Read a ``.json`` file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``."""
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in libraries:
            raise ValueError(f"A tokenizer file must end in .json or .model: {path}")
        return cls(libraries[Path(path).suffix], Path(path).read_bytes())

    def digest(self) -> str:
        """Return a hash of the tokenizer definition and the library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for ``(doc_id, text)``, without special tokens, truncation or padding.

    Content is normalised to valid UTF-8, and null is treated as empty text, which has no tokens. ``normalise``
    is then applied before both hashing and counting; ``n_bytes`` is the size of the original text. Long texts are
    counted in full. Rows are deduplicated by id and null ids are dropped; empty input returns no rows.
    """
    spark = documents.sparkSession
    scratch = ScratchTables("tokens")
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest()}"
    contents = get_texts_by_id(documents).withColumn(
        "content", normalise(F.make_valid_utf8("text"))
    )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    digests = scratch.store(
        contents.select(
            "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest
        )
    )

    distinct_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_misses = scratch.store(
        distinct_digests.join(
            _read_cached_counts(spark, cache_path), "digest", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        uncached = _get_cache_miss_rows(contents, digests, cache_misses).select(
            digest, "content"
        )
        _encode_cache_misses(uncached, tokenizer).write.mode("append").parquet(
            cache_path
        )
    scratch.discard(cache_misses)

    salts = Salts.measure(digests, "digest", F.lit(1), _COPIES_PER_TASK)
    counts = (
        _read_cached_counts(spark, cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    joined = salts.deal(digests, F.xxhash64("doc_id")).join(
        salts.copy(counts), ["digest", "salt"]
    )
    return joined.select("doc_id", "n_bytes", "n_tokens")


def build_token_counter(library: str, definition: bytes) -> TokenCounter:
    """Return a function that counts the tokens in each text of a batch."""
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [
            len(ids) for ids in processor.encode(texts, num_threads=1)
        ]
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch(texts: list[str]) -> list[int]:
        return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]

    return (
        _with_word_cache(count_batch)
        if _splits_before_spaces(json.loads(definition))
        else count_batch
    )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        *([cache_path] if files.exists(spark, cache_path) else [])
    )


def _get_cache_miss_rows(
    contents: DataFrame, digests: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Return the rows to encode. Texts are not shuffled if the ids to encode or to skip fit in a broadcast."""
    miss_ids = cache_misses.select("doc_id")
    miss_count = cache_misses.count()
    skip_count = digests.count() - miss_count
    if min(miss_count, skip_count) > _BROADCAST_IDS:
        return contents.join(miss_ids, "doc_id", "left_semi")
    if miss_count <= skip_count:
        return contents.join(F.broadcast(miss_ids), "doc_id", "left_semi")
    skip_ids = digests.select("doc_id").join(miss_ids, "doc_id", "left_anti")
    return contents.join(F.broadcast(skip_ids), "doc_id", "left_anti")


def _encode_cache_misses(uncached: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_tokenizer = uncached.sparkSession.sparkContext.broadcast(
        (tokenizer.library, tokenizer.definition)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_batch = build_token_counter(*broadcast_tokenizer.value)
        for batch in slice_batches_by_size(batches, "content", _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": count_batch(batch["content"].to_pylist()),
                }
            )

    return uncached.mapInArrow(encode_batches, _CACHE_SCHEMA)


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a space after a word always starts a new token."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in definition.get("added_tokens", ())
        )
    )


def _with_word_cache(count_batch: TokenCounter) -> TokenCounter:
    """Cache token counts per distinct word. Results are unchanged provided the tokenizer splits before spaces."""
    cache: dict[str, int] = {}

    def count_with_cache(texts: list[str]) -> list[int]:
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        word_lists = [_SPACE_AFTER_WORD.split(text) for text in texts]
        first_word_counts = count_batch([words.pop(0) for words in word_lists])
        uncached_words = [
            word for word in set(chain.from_iterable(word_lists)) if word not in cache
        ]
        cache.update(
            zip(uncached_words, count_batch([f" {word}" for word in uncached_words]))
        )
        return [
            count + sum(map(cache.__getitem__, words))
            for count, words in zip(first_word_counts, word_lists)
        ]

    return count_with_cache
