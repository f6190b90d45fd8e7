"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that
follow it. All share a parent unigram restaurant, which gets one customer per child table and backs off to a
uniform distribution over the vocabulary plus one unknown word. No unigrams or bigrams are pruned.

Each Gibbs sweep is one Spark job. Every tile of the count matrix resamples its table counts from the previous
sweep's totals for its row and column bands. Each band then sums the new counts and resamples its part of the
parent. Only these per-word totals are stored: a tile's seating is recomputed from them and the seed on demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.llm.arrays import to_list_array
from loadshift.llm.bigram_tiles import (
    BigramCounts,
    count_bigrams,
    lookup_token_indices,
    unpack_number_blocks,
    count_tokens_per_tile,
    replicate_bands_to_tiles,
    build_token_blocks,
)
from loadshift.llm.corpus import text_or_empty, get_texts_by_id
from loadshift.llm.packing import pack_numbers, unpack_numbers
from loadshift.llm.partitioning import Salts, cogroup
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.seating import sample_new_table_weights, sample_table_counts
from loadshift.operators.relational import union_by_name
from loadshift.schemas import to_ddl

_STATE_SCHEMA = (
    "band long, sweep long, parent_customers long, parent_tables long, seating binary"
)
_SUM_COLUMN_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}

# Independent random streams within a sweep.
_RESTAURANTS, _PARENT_WEIGHTS, _DISHES, _PARENT_RESTAURANT, _PARENT_DISHES = range(5)


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters, with ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float


class _Seating(NamedTuple):
    """Per-word counts for a band: tables in the word's own restaurant, and its customers and tables in the parent."""

    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


@dataclass(frozen=True)
class _ChainState:
    """State shared by all tasks: priors, corpus size and the parent's (customers, tables) totals per sweep."""

    context: Prior
    parent: Prior
    seed: int
    side: int
    tokens: int
    vocabulary: int
    totals: Sequence[tuple[int, int]]

    def rng(self, sweep: int, stream: int, partition: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, stream, partition])

    def parent_mass(self, seating: _Seating, sweep: int) -> tuple[np.ndarray, float]:
        """Return the numerators and denominator of the parent's predictive probabilities after a sweep."""
        (customers, tables), (discount, strength) = self.totals[sweep], self.parent
        uniform_mass = (strength + discount * tables) / (self.vocabulary + 1)
        return (
            seating.parent_customers - discount * seating.parent_tables + uniform_mass,
            strength + customers,
        )

    def seat_tile(self, tile: "_Tile", sweep: int) -> np.ndarray:
        """Sample the table count of each bigram in a tile. Sweep 0 initializes the counts to typical values."""
        if sweep == 0:
            return (tile.customers**self.context.discount).astype(np.int64)
        row, column = divmod(tile.number, self.side)
        tables = tile.seating(0, sweep - 1).tables
        new_table_weights = sample_new_table_weights(
            tables, *self.context, self.rng(sweep, _RESTAURANTS, row)
        )
        mass, total = self.parent_mass(tile.seating(1, sweep - 1), sweep - 1)
        parent_weights = self.rng(sweep, _PARENT_WEIGHTS, column).gamma(mass) / total
        weights = new_table_weights[tile.context] * parent_weights[tile.word]
        return sample_table_counts(
            tile.customers,
            weights,
            self.context.discount,
            self.rng(sweep, _DISHES, tile.number),
        )

    def seat_parent(self, customers: np.ndarray, band: int, sweep: int) -> np.ndarray:
        """Sample the parent's table count for each word in a band for the given sweep."""
        if sweep == 0:
            return np.minimum(customers, 1)
        new_table_weight = sample_new_table_weights(
            self.totals[sweep - 1][1], *self.parent, self.rng(sweep, _PARENT_RESTAURANT)
        )
        weights = np.full(len(customers), new_table_weight / (self.vocabulary + 1))
        return sample_table_counts(
            customers,
            weights,
            self.parent.discount,
            self.rng(sweep, _PARENT_DISHES, band),
        )


class _Tile:
    """A tile's bigram counts and the rows of its two bands, parsed from :func:`_build_tile_rows` output."""

    def __init__(self, rows: pa.Table) -> None:
        keys = zip(rows["axis"].to_pylist(), rows["sweep"].to_pylist())
        self._rows = {key: rows.slice(index, 1) for index, key in enumerate(keys)}
        self.number = rows["tile"][0].as_py()
        self.sizes = [self.band(axis, "size").as_py() for axis in (0, 1)]
        self.customers = unpack_numbers(self._rows[None, None]["counts"][0])
        self.cells = np.cumsum(unpack_numbers(self._rows[None, None]["cells"][0]))
        self.context, self.word = (
            indices.astype(np.int32)
            for indices in np.divmod(self.cells, max(self.sizes[1], 1))
        )

    def band(self, axis: int, column: str) -> pa.Scalar:
        return self._rows[axis, None][column][0]

    def seating(self, axis: int, sweep: int) -> _Seating:
        return _Seating(
            *unpack_numbers(self._rows[axis, sweep]["seating"][0]).reshape(3, -1)
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: corpus counts, plus the totals from the last burn-in sweep and each sampling sweep."""

    counts: BigramCounts
    states: Sequence[DataFrame]
    chain: _ChainState

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.chain.tokens

    def score(
        self, documents: DataFrame, tokens_per_task: int = 3_000_000
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for ``(doc_id, text)`` rows.

        ``score`` is the sum of log10 token probabilities, each probability averaged over the Gibbs samples.
        ``base_score`` is the same sum under an add-one smoothed unigram model, and ``n_known`` counts
        in-vocabulary tokens. Null or empty text is scored as a single end-of-text token, and long texts are not
        truncated. Rows are deduplicated by ID and null IDs are dropped; empty input yields no rows. A tile with
        more than ``tokens_per_task`` tokens to score is split across tasks by salting.
        """
        chain, num_bands = self.chain, self.counts.side
        sweeps = range(len(chain.totals))[1 - len(self.states) :]

        def score_tile(blocks: pa.Table, model_rows: pa.Table) -> pa.Table:
            return _score_blocks(blocks, _Tile(model_rows), chain, sweeps)

        texts = get_texts_by_id(documents)
        salts = Salts.measure(
            count_tokens_per_tile(texts, num_bands),
            "tile",
            F.col("tokens"),
            tokens_per_task,
        )
        blocks = salts.deal(build_token_blocks(texts, num_bands), F.xxhash64("slice"))
        model_rows = salts.copy(
            _build_tile_rows(self.counts, self.counts.bands, self.states)
        )
        schema = to_ddl(
            {"slice": "long"}
            | {name: f"array<{dtype}>" for name, dtype in _SUM_COLUMN_TYPES.items()}
        )
        scored = cogroup(blocks, model_rows, ["tile", "salt"]).applyInArrow(
            score_tile, schema
        )
        partial_sums = scored.groupBy("slice").applyInArrow(
            _sum_slice, to_ddl(_SUM_COLUMN_TYPES)
        )
        sums = partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
        )
        return sums.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def fit_pitman_yor(
    documents: DataFrame,
    context_prior: Prior = Prior(0.75, 100.0),
    parent_prior: Prior = Prior(0.6, 100.0),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 42,
    tile_bytes: int = 12 << 20,
) -> PitmanYorModel:
    """Fit the model on every row's ``text``, including duplicates.

    Tokens are ASCII-lowercased words followed by an end-of-text token. The model depends on the texts and the
    seed, not on row order or partitioning. With empty input, it assigns probability 1 to the unknown word.
    """
    counts = count_bigrams(documents.select(text_or_empty().alias("text")), tile_bytes)
    num_tokens, vocab_size = counts.bands.agg(F.sum("total"), F.sum("size")).first()
    scratch = ScratchTables("seatings")
    states = []
    totals = []
    chain = _ChainState(
        context_prior, parent_prior, seed, counts.side, num_tokens, vocab_size, totals
    )
    for sweep in range(1 + burn_in + samples):
        states.append(scratch.store(_run_sweep(counts, states[-1:], chain, sweep)))
        totals.append(
            tuple(
                states[-1]
                .agg(F.sum("parent_customers"), F.sum("parent_tables"))
                .first()
            )
        )
    scratch.discard(*states[:burn_in])
    return PitmanYorModel(counts, states[burn_in:], chain)


def _build_tile_rows(
    counts: BigramCounts, bands: DataFrame, states: Sequence[DataFrame]
) -> DataFrame:
    """Return each tile's count row plus, for each axis, its band row and one state row per sweep."""
    band_rows = union_by_name(
        [bands.withColumn("sweep", F.lit(None).cast("long")), *states]
    )
    return union_by_name(
        [counts.tiles, replicate_bands_to_tiles(band_rows, counts.side)]
    )


def _run_sweep(
    counts: BigramCounts,
    previous_states: Sequence[DataFrame],
    chain: _ChainState,
    sweep: int,
) -> DataFrame:
    def resample_tile(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows)
        tables = chain.seat_tile(tile, sweep)
        sums = (
            np.bincount(index, tables, size + 1)
            for index, size in zip((tile.context, tile.word), tile.sizes)
        )
        packed = [pack_numbers(axis_sums.astype(np.int64)) for axis_sums in sums]
        return pa.table(
            {"band": divmod(tile.number, chain.side), "axis": [0, 1], "tables": packed}
        )

    def resample_parent(sums: pa.Table) -> pa.Table:
        band = sums["band"][0].as_py()
        by_axis = sums.sort_by("axis")["tables"]
        tables, customers = (
            sum(map(unpack_numbers, half))
            for half in (by_axis[: chain.side], by_axis[chain.side :])
        )
        seating = _Seating(tables, customers, chain.seat_parent(customers, band, sweep))
        totals = {
            "parent_customers": customers.sum(),
            "parent_tables": seating.parent_tables.sum(),
        }
        packed = pack_numbers(np.stack(seating))
        return pa.Table.from_pylist(
            [{"band": band, "sweep": sweep, **totals, "seating": packed}]
        )

    tiles = _build_tile_rows(
        counts, counts.bands.select("band", "size"), previous_states
    ).groupBy("tile")
    sums = tiles.applyInArrow(resample_tile, "band long, axis long, tables binary")
    return sums.groupBy("band").applyInArrow(resample_parent, _STATE_SCHEMA)


def _score_blocks(
    blocks: pa.Table, tile: _Tile, chain: _ChainState, sweeps: range
) -> pa.Table:
    """Compute per-document partial sums for each block. The last entry of per-word arrays is for unknown words."""
    context, word = (
        lookup_token_indices(blocks[name], tile.band(axis, "words"))
        for axis, name in enumerate(("contexts", "words"))
    )
    context_counts, word_counts = (
        np.append(unpack_numbers(tile.band(axis, "counts")), 0) for axis in (0, 1)
    )
    discount, strength = chain.context

    discounted_counts = np.append(tile.customers, 0.0)
    mass = np.zeros(len(word))
    for sweep in sweeps:
        discounted_counts[:-1] -= discount / len(sweeps) * chain.seat_tile(tile, sweep)
        parent_mass, total = chain.parent_mass(tile.seating(1, sweep), sweep)
        mass += (strength + discount * tile.seating(0, sweep).tables)[context] * (
            parent_mass / total / len(sweeps)
        )[word]
    mass += discounted_counts[_lookup_dish_indices(tile, context, word)]
    unigram_probs = (word_counts + 1) / (chain.tokens + chain.vocabulary + 1)

    lengths = unpack_number_blocks(blocks["lengths"])
    starts = np.cumsum(lengths) - lengths
    doc_ids = blocks["doc_ids"].combine_chunks()
    sums = {
        "doc_id": doc_ids.flatten(),
        "n_tokens": lengths,
        "n_known": np.add.reduceat(word < tile.sizes[1], starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(unigram_probs)[word], starts),
        "score": np.add.reduceat(
            np.log10(mass / (strength + context_counts)[context]), starts
        ),
    }
    sizes = doc_ids.value_lengths().to_numpy()
    return pa.table(
        {
            "slice": blocks["slice"],
            **{name: to_list_array(values, sizes) for name, values in sums.items()},
        }
    )


def _sum_slice(blocks: pa.Table) -> pa.Table:
    partials = pa.table(
        {name: pc.list_flatten(blocks[name]) for name in _SUM_COLUMN_TYPES}
    )
    sums = partials.group_by("doc_id", use_threads=False).aggregate(
        [(name, "sum") for name in partials.column_names[1:]]
    )
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    )


def _lookup_dish_indices(
    tile: _Tile, context_indices: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Return each (context, word) pair's index among the tile's dishes (observed bigrams), or -1 if absent."""
    cells = context_indices.astype(np.int64) * tile.sizes[1] + word_indices
    return np.where(
        word_indices < tile.sizes[1],
        pc.index_in(cells, pa.array(tile.cells)).fill_null(-1),
        -1,
    )
