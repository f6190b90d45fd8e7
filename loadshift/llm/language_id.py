"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled text. A document is greedily parsed into the longest
phrases the automaton accepts. The phrase count times the log of the training text length estimates the bits
needed to encode the document in that language, and the language with the lowest cost is predicted. Prediction
is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.llm.arrays import flatten_bytes, ranges, slice_batches_by_size
from loadshift.llm.automaton import build_automaton
from loadshift.llm.scratch import ScratchTables
from loadshift.operators.relational import join_lookup, top_n_per_group

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorised parsing. The lane size does not affect the result.
LANE_BYTES = 1024

_PASSAGE_PATTERN = r"(?s).{1,128}"
_SLICE_BYTES = 8 << 20
_AUTOMATON_SCHEMA = (
    "lang string, size long, source array<int>, symbol array<int>, target array<int>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast Arrow table of each language's training size in bytes and its automaton transitions."""

    automata: Broadcast

    def guess(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its likelihood normalised over all languages.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order.
        """
        automata = self.automata

        @F.arrow_udf("lang_pred string, score double")
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = slice_batches_by_size(
                    [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
                )
                yield pa.concat_arrays(
                    [
                        _predict_language(chunk["text"], automata.value)
                        for chunk in chunks
                    ]
                )

        return cross_parse(
            F.when(_has_letter(text), F.make_valid_utf8(text)).otherwise("")
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for each ``(doc_id, text)`` row, based only on its full text.

        Duplicate rows and null ids are preserved. Empty input returns no rows.
        """
        return documents.select(
            "doc_id", self.guess(F.col("text")).alias("guess")
        ).select("doc_id", "guess.*")

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose ``text`` has a predicted language with a score of at least ``min_score``."""
        prediction = F.array(self.guess(F.col("text")))
        return documents.where(
            F.exists(
                prediction,
                lambda pred: (pred["score"] > 0) & (pred["score"] >= min_score),
            )
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 1000,
    language_bytes: int = 64 << 10,
    model_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit a model on deduplicated ``(text, lang)`` rows, skipping those with a null language or no letters.

    For each language, passages are sampled round-robin from the ``sample_rows`` texts with the smallest hashes
    until ``language_bytes`` is reached. With many languages, that limit is lowered to an equal share of
    ``model_bytes``, which bounds the data collected and broadcast.
    """
    valid_rows = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    hashed = valid_rows.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("lot")
    )
    language_counts = ScratchTables("languages").store(
        hashed.groupBy("lang").agg(F.count_distinct("lot").alias("texts"))
    )
    byte_budget = min(language_bytes, model_bytes // max(language_counts.count(), 1))

    # Prefilter by hash so the task that ranks a language gets only about twice the sample size, whatever the skew.
    is_candidate = F.col("lot") / 2.0**64 + 0.5 <= (2 * sample_rows + 50) / F.col(
        "texts"
    )
    candidates = (
        join_lookup(hashed, language_counts, ["lang"], "lot")
        .where(is_candidate)
        .distinct()
    )
    sample = top_n_per_group(candidates, ["lang"], ["lot"], sample_rows, "draw")
    automata = (
        _sample_passages(sample, byte_budget)
        .groupBy("lang")
        .applyInArrow(_fit_automaton, _AUTOMATON_SCHEMA)
    )
    return LanguageModel(
        labelled.sparkSession.sparkContext.broadcast(automata.toArrow().sort_by("lang"))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_passages(sample: DataFrame, byte_budget: int) -> DataFrame:
    """Sample passages from anywhere in the texts, round-robin so that no single text dominates a language."""
    passages = sample.select(
        "lang",
        "lot",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
            "passage"
        ),
    )
    passage_rank = F.row_number().over(
        Window.partitionBy("lang", "lot").orderBy(F.xxhash64("passage"))
    )
    size = F.octet_length("passage")
    byte_offset = (
        F.sum(size).over(Window.partitionBy("lang").orderBy("turn", "lot")) - size
    )
    return (
        passages.withColumn("turn", passage_rank)
        .withColumn("filled", byte_offset)
        .where(F.col("filled") < byte_budget)
    )


def _fit_automaton(passages: pa.Table) -> pa.Table:
    texts = sorted(pc.utf8_lower(passages["passage"]).cast(pa.binary()).to_pylist())
    automaton = build_automaton(enumerate(texts))
    transitions = np.array(
        [
            (state, *edge)
            for state, edges in enumerate(automaton.moves)
            for edge in edges.items()
        ],
        np.int32,
    )
    columns = {
        name: [column]
        for name, column in zip(("source", "symbol", "target"), transitions.T.copy())
    }
    return pa.table(
        {"lang": passages["lang"][:1], "size": [sum(map(len, texts))], **columns}
    )


def _predict_language(texts: pa.Array, automata: pa.Table) -> pa.StructArray:
    languages = np.array([*automata["lang"].to_pylist(), UNDETERMINED], object)
    best_index = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    if automata.num_rows:
        phrase_counts = count_phrases(pc.utf8_lower(texts), automata)
        bits = phrase_counts * np.log2(automata["size"].to_numpy() + 256)[:, None]
        has_phrases = phrase_counts[0] > 0
        best_index[has_phrases] = bits.argmin(axis=0)[has_phrases]
        score[has_phrases] = (
            1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)[has_phrases]
        )
    return pa.StructArray.from_arrays(
        [pa.array(languages[best_index], pa.string()), score], ["lang_pred", "score"]
    )


def count_phrases(texts: pa.Array, automata: pa.Table) -> np.ndarray:
    """Count phrases for each automaton (row) and text (column). All lanes advance together, one byte per step."""
    data, offsets = flatten_bytes(texts)
    lanes_per_text = -(-np.diff(offsets) // LANE_BYTES)
    text_index = np.repeat(np.arange(len(texts)), lanes_per_text)
    starts = (
        offsets[text_index]
        + ranges(np.zeros_like(lanes_per_text), lanes_per_text) * LANE_BYTES
    )
    lengths = np.minimum(offsets[text_index + 1] - starts, LANE_BYTES)
    longest_first = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[longest_first]
    sorted_lengths = lengths[longest_first]
    text_order = np.argsort(longest_first)
    symbols_by_step = [
        data[sorted_starts[sorted_lengths > step] + step]
        for step in range(sorted_lengths.max(initial=0))
    ]
    continuation_lanes = np.flatnonzero(starts > offsets[text_index]).tolist()
    continuations = {
        lane: data.data[starts[lane] : starts[lane] + lengths[lane]]
        for lane in continuation_lanes
    }

    counts = np.zeros((automata.num_rows, len(texts)))
    for row in range(automata.num_rows):
        transitions = (
            automata[name][row].values.to_numpy()
            for name in ("source", "symbol", "target")
        )
        table, byte_to_column, width = _build_transition_table(*transitions)
        state = np.zeros(len(starts), np.int32)
        phrase_counts = np.zeros(len(starts), np.int32)
        for symbols in symbols_by_step:
            active = slice(len(symbols))
            state[active] = table.take(state[active] + byte_to_column.take(symbols))
            phrase_counts[active] += state[active] < width * width
        excess = _count_excess_phrases(
            continuations,
            state[text_order].tolist(),
            table.data,
            byte_to_column.tolist(),
            width * width,
        )
        counts[row] = np.bincount(
            text_index, phrase_counts[text_order] - excess, len(texts)
        )
    return counts


def _count_excess_phrases(
    continuations: dict[int, memoryview],
    end_states: list[int],
    table: memoryview,
    byte_to_column: list[int],
    phrase_start_limit: int,
) -> np.ndarray:
    """Return each lane's phrase overcount from restarting the parse instead of resuming from the previous lane.

    Both parses are replayed until their states converge, usually within a few phrases.
    """
    excess = np.zeros(len(end_states), np.int32)
    for lane, symbols in continuations.items():
        resumed = end_states[lane - 1]
        restarted = 0
        lane_excess = 0
        for symbol in symbols:
            resumed = table[resumed + byte_to_column[symbol]]
            restarted = table[restarted + byte_to_column[symbol]]
            if resumed == restarted:
                break
            lane_excess += (restarted < phrase_start_limit) - (
                resumed < phrase_start_limit
            )
        else:
            end_states[lane] = resumed
        excess[lane] = lane_excess
    return excess


def _build_transition_table(
    source: np.ndarray, symbol: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a flat transition table of row offsets, where a missing transition starts a new phrase.

    Column 0 represents all bytes outside the language's alphabet. The first ``width`` rows are phrase-start
    states, one for each column's byte. The automaton's own states follow.
    """
    alphabet = np.unique(symbol)
    width = len(alphabet) + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[alphabet] = np.arange(1, width)
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
    )
    table[source + width, byte_to_column[symbol]] = (target + width) * width
    table[byte_to_column[symbol[source == 0]]] = table[target[source == 0] + width]
    return table.ravel(), byte_to_column, width
