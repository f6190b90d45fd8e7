"""Exact unigram and bigram counts for a corpus, partitioned as a block matrix.

Words are hashed into ``side`` bands, and each (context, word) bigram maps to the tile indexed by its two bands.
This spreads a very frequent word's bigrams across a full row and column of tiles, and each tile needs only two
vocabulary bands. Tasks process one slice of text at a time and shuffle one packed block per slice and tile.

With many tiles these blocks would be tiny, so tokens are first regrouped by tile row into new slices, each of
which emits only to the tiles in that row. This adds a shuffle but does not affect the results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.llm.arrays import group_indices, runs, slice_batches_by_size, split_words
from loadshift.llm.packing import (
    pack_numbers,
    pack_tokens,
    pack_words,
    unpack_numbers,
    unpack_tokens,
    unpack_words,
)
from loadshift.llm.partitioning import cogroup
from loadshift.llm.scratch import ScratchTables
from loadshift.session import get_int_setting

DIRECT_TILES_SETTING = "spark.loadshift.bigrams.maxDirectTiles"
DEFAULT_DIRECT_TILES = 4096

# End-of-text token, also used as the context of a text's first word. It cannot collide with a real word.
END = "\n"

_SLICE_BYTES = 6 << 20
_TOKEN_BLOCK_SCHEMA = "tile long, slice long, share double, contexts binary, words binary, doc_ids array<long>, lengths binary"


@dataclass(frozen=True)
class BigramCounts:
    """Unigram counts by band and bigram counts by tile.

    ``bands`` is ``(band, size, total, words, counts)`` with sorted words; ``tiles`` is ``(tile, cells, counts)``.
    Cell indices are ``context index * size of the word's band + word index`` and are delta-encoded.
    """

    side: int
    bands: DataFrame
    tiles: DataFrame


class _Slice(NamedTuple):
    """A batch of dictionary-encoded tokens.

    ``words`` is the vocabulary and ``band`` gives each entry's band. Each token has a ``doc_id``, plus
    ``context`` and ``word`` indices into the vocabulary.
    """

    side: int
    words: pa.StringArray
    band: np.ndarray
    context: np.ndarray
    word: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.RecordBatch, num_bands: int) -> "_Slice":
        """Tokenise texts by lowercasing ASCII letters, splitting on whitespace and appending ``END``."""
        words, lengths = split_words(pc.ascii_lower(texts["text"]))
        encoded = words.dictionary_encode()
        vocab = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        word = np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), len(vocab) - 1)
        doc_id = np.repeat(texts["doc_id"].to_numpy(), lengths + 1)
        return cls(
            num_bands,
            vocab,
            _assign_bands(vocab, num_bands),
            np.roll(word, 1),
            word,
            doc_id,
        )

    @classmethod
    def of_blocks(cls, blocks: pa.Table, num_bands: int) -> "_Slice":
        """Merge packed token blocks into a single slice."""
        block_words, codes = _unpack_token_blocks(
            [*blocks["contexts"], *blocks["words"]]
        )
        encoded = block_words.dictionary_encode()
        context, word = encoded.indices.to_numpy()[codes].reshape(2, -1)
        doc_id = np.repeat(
            pc.list_flatten(blocks["doc_ids"]).to_numpy(),
            unpack_number_blocks(blocks["lengths"]),
        )
        return cls(
            num_bands,
            encoded.dictionary,
            _assign_bands(encoded.dictionary, num_bands),
            context,
            word,
            doc_id,
        )

    def tile(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.band[context] * self.side + self.band[word]


def count_bigrams(texts: DataFrame, tile_bytes: int) -> BigramCounts:
    """Count unigrams and bigrams in the ``text`` column, using about one tile per ``tile_bytes`` of text."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_bands = math.ceil(math.sqrt(total_bytes / tile_bytes))
    scratch = ScratchTables("bigrams")
    texts = texts.withColumn("doc_id", F.xxhash64("text"))
    bands = scratch.store(_count_words(texts, num_bands))
    bigram_blocks = _map_slices_to_tiles(
        texts,
        num_bands,
        _emit_bigram_blocks,
        "tile long, contexts binary, words binary, counts binary",
    )
    cogrouped = cogroup(
        bigram_blocks,
        replicate_bands_to_tiles(bands.select("band", "size", "words"), num_bands),
        ["tile"],
    )
    tiles = scratch.store(
        cogrouped.applyInArrow(_merge_tile, "tile long, cells binary, counts binary")
    )
    return BigramCounts(num_bands, bands, tiles)


def replicate_bands_to_tiles(bands: DataFrame, num_bands: int) -> DataFrame:
    """Replicate each band to every tile that uses it for contexts (``axis`` 0) or words (``axis`` 1)."""
    band_pairs = bands.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    tile_ids = F.array(
        F.col("band") * num_bands + F.col("other"),
        F.col("other") * num_bands + F.col("band"),
    )
    return band_pairs.select(
        *bands.columns, F.posexplode(tile_ids).alias("axis", "tile")
    )


def count_tokens_per_tile(texts: DataFrame, num_bands: int) -> DataFrame:
    """Compute partial ``(tile, tokens)`` counts from ``(doc_id, text)`` rows."""

    def emit_counts(own: _Slice) -> Iterator[dict]:
        tiles, token_counts = np.unique(
            own.tile(own.context, own.word), return_counts=True
        )
        yield {"tile": tiles.astype(np.int64), "tokens": token_counts}

    slice_counts = _map_slices(
        texts, num_bands, emit_counts, "tile array<long>, tokens array<long>"
    )
    return slice_counts.select(F.inline(F.arrays_zip("tile", "tokens")))


def build_token_blocks(texts: DataFrame, num_bands: int) -> DataFrame:
    """Pack the tokens of ``(doc_id, text)`` rows and their contexts into blocks by ``slice`` and ``tile``.

    Each block's document IDs are run-length encoded as ``doc_ids`` and ``lengths``.
    """
    return _map_slices_to_tiles(
        _sort_deterministically(texts),
        num_bands,
        _emit_tile_blocks,
        _TOKEN_BLOCK_SCHEMA,
    )


def lookup_token_indices(
    blocks: pa.ChunkedArray, band_words: pa.BinaryScalar
) -> np.ndarray:
    """Look up each packed token's index in a band. Out-of-vocabulary words map to one past the last index."""
    vocab, (block_words, codes) = unpack_words(band_words), _unpack_token_blocks(blocks)
    return pc.index_in(block_words, vocab).fill_null(len(vocab)).to_numpy()[codes]


def unpack_number_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate the integers from all blocks."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpack_numbers, blocks)])


def _unpack_token_blocks(
    blocks: pa.ChunkedArray | list[pa.BinaryScalar],
) -> tuple[pa.StringArray, np.ndarray]:
    words, codes = zip(
        (pa.array([], pa.string()), np.zeros(0, np.int64)), *map(unpack_tokens, blocks)
    )
    offsets = accumulate(map(len, words), initial=0)
    return pa.concat_arrays(words), np.concatenate(
        [offset + block_codes for offset, block_codes in zip(offsets, codes)],
        dtype=np.int32,
    )


def _assign_bands(words: pa.StringArray, num_bands: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.view(pa.binary()).to_numpy(False)), np.int64
    )
    return (hashes % num_bands).astype(np.int32)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so task retries produce the same slices, since block routing can depend on them."""
    return texts.sortWithinPartitions("doc_id")


def _map_slices(
    texts: DataFrame,
    num_bands: int,
    emit: Callable[[_Slice], Iterator[dict]],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(emit(_Slice.of_texts(chunk, num_bands)))
            )

    return texts.mapInArrow(process_partition, schema)


def _map_slices_to_tiles(
    texts: DataFrame,
    num_bands: int,
    emit: Callable[[_Slice], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Emit per-tile blocks like :func:`_map_slices`, regrouping by tile row first if there are many tiles.

    Skewed tile rows are split into more slices.
    """
    if num_bands**2 <= get_int_setting(
        texts.sparkSession, DIRECT_TILES_SETTING, DEFAULT_DIRECT_TILES
    ):
        return _map_slices(texts, num_bands, emit, schema)

    def merge_and_emit(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(emit(_Slice.of_blocks(blocks.sort_by("slice"), num_bands)))
        )

    row_blocks = _map_slices(
        _sort_deterministically(texts), num_bands, _emit_row_blocks, _TOKEN_BLOCK_SCHEMA
    )
    salt = F.pmod(
        "slice", F.greatest(F.ceil(F.col("share") * num_bands**2), F.lit(num_bands))
    )
    return (
        row_blocks.withColumn("part", salt)
        .groupBy("tile", "part")
        .applyInArrow(merge_and_emit, schema)
    )


def _slice_id(own: _Slice) -> int:
    return (
        xxhash.xxh64_intdigest(f"{own.doc_id[0]} {own.band[own.context[0]]}".encode())
        >> 1
    )


def _emit_row_blocks(own: _Slice) -> Iterator[dict]:
    return _emit_token_blocks(own, own.band[own.context])


def _emit_tile_blocks(own: _Slice) -> Iterator[dict]:
    return _emit_token_blocks(own, own.tile(own.context, own.word))


def _emit_token_blocks(own: _Slice, partition_keys: np.ndarray) -> Iterator[dict]:
    for tile, indices in group_indices(partition_keys):
        starts, stops = runs(own.doc_id[indices])
        yield {
            "tile": tile,
            "slice": _slice_id(own),
            "share": len(indices) / len(partition_keys),
            "contexts": pack_tokens(own.words, own.context[indices]),
            "words": pack_tokens(own.words, own.word[indices]),
            "doc_ids": own.doc_id[indices[starts]],
            "lengths": pack_numbers(stops - starts),
        }


def _emit_bigram_blocks(own: _Slice) -> Iterator[dict]:
    bigrams, counts = np.unique(
        own.context.astype(np.int64) * len(own.words) + own.word, return_counts=True
    )
    context, word = np.divmod(bigrams, len(own.words))
    for tile, indices in group_indices(own.tile(context, word)):
        contexts, words = (
            pack_tokens(own.words, codes[indices]) for codes in (context, word)
        )
        yield {
            "tile": tile,
            "contexts": contexts,
            "words": words,
            "counts": pack_numbers(counts[indices]),
        }


def _emit_word_blocks(own: _Slice) -> Iterator[dict]:
    counts = np.bincount(own.word)
    for band, indices in group_indices(own.band):
        packed = {
            "words": pack_words(own.words.take(indices)),
            "counts": pack_numbers(counts[indices]),
        }
        yield {"band": band, **packed}


def _count_words(texts: DataFrame, num_bands: int) -> DataFrame:
    """Count words, returning one row per band, including empty bands."""
    empty_columns = F.lit(pack_words(pa.array([], pa.string()))), F.lit(
        pack_numbers(np.zeros(0, np.int64))
    )
    empty_bands = texts.sparkSession.range(num_bands, numPartitions=1).select(
        "id", *empty_columns
    )
    blocks = _map_slices(
        texts, num_bands, _emit_word_blocks, "band long, words binary, counts binary"
    ).union(empty_bands)
    schema = "band long, size long, total long, words binary, counts binary"
    return (
        blocks.repartition(num_bands, "band")
        .groupBy("band")
        .applyInArrow(_merge_band, schema)
    )


def _merge_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a band's word counts incrementally, keeping task memory close to the band's vocabulary size."""
    words = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    for blocks in batches:
        encoded = pa.concat_arrays(
            [words, *map(unpack_words, blocks["words"])]
        ).dictionary_encode()
        partial_counts = np.append(counts, unpack_number_blocks(blocks["counts"]))
        words = encoded.dictionary
        counts = np.bincount(encoded.indices.to_numpy(), partial_counts).astype(
            np.int64
        )
    order = pc.sort_indices(words).to_numpy()
    packed = {
        "words": pack_words(words.take(order)),
        "counts": pack_numbers(counts[order]),
    }
    yield pa.RecordBatch.from_pylist(
        [
            {
                "band": blocks["band"][0],
                "size": len(words),
                "total": counts.sum(),
                **packed,
            }
        ]
    )


def _merge_tile(blocks: pa.Table, bands: pa.Table) -> pa.Table:
    context_band, word_band = bands.sort_by("axis")["words"]
    cells = (
        lookup_token_indices(blocks["contexts"], context_band).astype(np.int64)
        * bands.sort_by("axis")["size"][1].as_py()
    )
    cells, inverse = np.unique(
        cells + lookup_token_indices(blocks["words"], word_band), return_inverse=True
    )
    counts = np.bincount(inverse, unpack_number_blocks(blocks["counts"])).astype(
        np.int64
    )
    packed = {
        "cells": pack_numbers(np.diff(cells, prepend=0)),
        "counts": pack_numbers(counts),
    }
    return pa.Table.from_pylist([{"tile": bands["tile"][0], **packed}])
