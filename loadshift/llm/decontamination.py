"""Detect benchmark contamination in training documents using only built-in Spark functions.

The benchmark's normalised n-grams are broadcast as a hash table. Each document window is hashed and joined
map-side, then compared with the n-gram's words to rule out hash collisions. Only matches are shuffled.
A benchmark larger than ``broadcast_bytes`` is sharded by hash, and the corpus is scanned once per shard.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.documents import bind_once
from loadshift.llm.corpus import text_or_empty, get_texts_by_id
from loadshift.llm.scratch import ScratchTables
from loadshift.operators.relational import union_by_name

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class BenchmarkOverlap:
    """N-gram matches between documents and a benchmark.

    ``hits`` has ``(doc_id, n_words, start, width, gram)`` for each verified match. Every document has at least
    one row, with a null ``gram`` if nothing matched. ``grams`` has ``(gram, item_id)``.
    """

    hits: DataFrame
    grams: DataFrame

    def coverage(self, one_word_in: int = 20) -> DataFrame:
        """Return ``(doc_id, n_words, hit_words, n_hit, contaminated)`` for each document.

        ``hit_words`` holds the sorted, zero-based positions of matched words. A document is contaminated
        if it has matches and they cover at least ``1 / one_word_in`` of its words.
        """
        positions = F.when(
            F.col("gram").isNotNull(),
            F.sequence("start", F.col("start") + F.col("width") - 1),
        )
        hit_positions = self.hits.select(
            "doc_id", "n_words", F.explode_outer(positions).alias("place")
        )
        doc_coverage = hit_positions.groupBy("doc_id", "n_words").agg(
            F.sort_array(F.collect_set("place")).alias("hit_words")
        )
        n_hit = F.size("hit_words").cast("long")
        is_contaminated = (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))
        return doc_coverage.withColumns(
            {"n_hit": n_hit, "contaminated": is_contaminated}
        )

    def report(self, one_word_in: int = 20) -> DataFrame:
        """Return :meth:`coverage` plus ``item_ids``, the sorted string IDs of the matching benchmark items."""
        matches = self.hits.select("doc_id", "gram").distinct().join(self.grams, "gram")
        items = matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        joined = self.coverage(one_word_in).join(items, "doc_id", "left")
        return joined.withColumn("item_ids", F.coalesce("item_ids", F.array()))

    def drop_documents(self, documents: DataFrame, one_word_in: int = 20) -> DataFrame:
        """Filter out contaminated documents by ``doc_id``."""
        contaminated_ids = (
            self.coverage(one_word_in).where("contaminated").select("doc_id")
        )
        return documents.join(
            ScratchTables("contaminated").store(contaminated_ids), "doc_id", "left_anti"
        )

    def cut_spans(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, text)`` without matched words and their trailing separators. Null text becomes empty."""
        text = F.col("text")
        prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        unmatched_positions = F.array_except(
            F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), "hit_words"
        )
        unmatched_words = bind_once(
            F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
            lambda words: F.transform(
                unmatched_positions, lambda position: words[position]
            ),
        )
        cleaned_text = F.when(F.col("hit_words").isNull(), text).otherwise(
            F.concat(prefix, F.array_join(unmatched_words, ""))
        )
        joined = get_texts_by_id(documents).join(
            self.coverage().where("n_hit > 0"), "doc_id", "left"
        )
        return joined.select("doc_id", cleaned_text.alias("text"))


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    broadcast_bytes: int = 128 << 20,
) -> BenchmarkOverlap:
    """Match ``(doc_id, text)`` documents against the ``window``-word n-grams of ``(item_id, text)`` items.

    ASCII letters are lowercased and ASCII punctuation separates words. A non-empty item shorter than ``window``
    forms a single n-gram. Null and empty texts have no words, and long texts are not truncated. Documents are
    deduplicated by ID, and those with a null ID are dropped. Items sharing an ID count as one item; items with
    a null ID still match but are not listed. An empty benchmark yields no matches, and an empty corpus no rows.
    """
    scratch = ScratchTables("overlap")
    ngrams = scratch.store(_build_benchmark_ngrams(benchmark, window))
    ngram_lookup = ngrams.select("hash", "gram").distinct()
    widths = sorted(ngrams.agg(F.collect_set("width")).first()[0]) or [window]
    estimated_bytes = (
        ngram_lookup.agg(F.sum(F.octet_length("gram") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )
    num_shards = estimated_bytes // broadcast_bytes + 1

    windows = _build_windows(get_texts_by_id(documents), widths)
    hits = [
        scratch.store(
            _match_windows(
                windows, ngram_lookup.where(F.pmod("hash", F.lit(num_shards)) == shard)
            )
        )
        for shard in range(num_shards)
    ]
    return BenchmarkOverlap(union_by_name(hits), ngrams.select("gram", "item_id"))


def _words() -> Column:
    lowercased = F.translate(text_or_empty(), _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _with_window_starts(df: DataFrame) -> DataFrame:
    """Explode to one row per window ``start``. Texts shorter than the window still get a row at 0."""
    last_start = F.greatest(F.size("words") - F.col("width"), F.lit(0))
    return df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words()).where(
        F.size("words") > 0
    )
    windows = _with_window_starts(
        items.withColumn("width", F.least(F.size("words"), F.lit(window)))
    )
    words = _window_words()
    return windows.select(
        "item_id",
        "width",
        F.xxhash64(words).alias("hash"),
        F.array_join(words, " ").alias("gram"),
    ).distinct()


def _build_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    return _with_window_starts(
        texts.select("doc_id", _words()).withColumn("width", F.explode(F.lit(widths)))
    )


def _match_windows(windows: DataFrame, ngram_lookup: DataFrame) -> DataFrame:
    """Broadcast-join windows to benchmark n-grams by hash and verify each match.

    Each document's first window is kept even without a match, so its word count comes from the same scan.
    """
    words = _window_words()
    joined = windows.join(
        F.broadcast(ngram_lookup), F.xxhash64(words) == F.col("hash"), "left"
    )
    candidates = joined.where(F.col("gram").isNotNull() | (F.col("start") == 0))
    is_exact_match = (F.size(words) == F.col("width")) & (
        F.array_join(words, " ") == F.col("gram")
    )
    n_words = F.size("words").cast("long").alias("n_words")
    return candidates.select(
        "doc_id",
        n_words,
        "start",
        "width",
        F.when(is_exact_match, F.col("gram")).alias("gram"),
    )
