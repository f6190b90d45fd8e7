"""Detect and mask PII using only built-in Spark functions, without a shuffle.

Regular expressions find candidate spans, validators such as Luhn and mod-97 confirm them, and context words
adjust the score. The patterns are possessive and match only from the start of a character run, so long runs
of letters or digits are processed in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.documents import bind_once
from loadshift.llm.expressions import prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.15

# Words that suggest a placeholder value or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one PII type.

    ``trigger`` is a cheap prefilter regex that must match every text that ``pattern`` matches. ``score`` is the
    base score of a match that passes ``validator``, before adjusting for ``cues`` and negative context words.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    cues: tuple[str, ...]
    validator: Callable[[Column], Column] = F.isnotnull


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the check digits (ISO 7064) of an IBAN without spaces, mapping letters to 10 through 35."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


# These four base scores are high enough that negative context cannot push a validated match below ``MIN_SCORE``.
BASE_DETECTORS = (
    PiiDetector(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.85,
        cues=("contact", "email", "mail"),
    ),
    PiiDetector(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=r"[0-9]\.[0-9]",
        score=0.7,
        cues=("address", "host", "ip", "server"),
        validator=_is_ip,
    ),
    PiiDetector(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        score=0.75,
        cues=("amex", "card", "credit", "debit", "mastercard", "visa"),
        validator=_is_card,
    ),
    PiiDetector(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.7,
        cues=("call", "fax", "mobile", "phone", "tel"),
        validator=_is_phone,
    ),
)

# A validated IBAN reaches ``MIN_SCORE`` on its own; SSNs and local phone numbers need a context cue.
DETECTORS = (
    *BASE_DETECTORS,
    PiiDetector(
        kind="iban",
        pattern=r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        trigger="[A-Z][0-9]",
        score=0.85,
        cues=("account", "bank", "iban"),
        validator=_is_iban,
    ),
    PiiDetector(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        trigger="-[0-9]{2}-",
        score=0.3,
        cues=("social security", "ssn", "taxpayer"),
        validator=_is_ssn,
    ),
    PiiDetector(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        trigger="[0-9][ .-][0-9]{4}",
        score=0.3,
        cues=("call", "fax", "mobile", "phone", "tel"),
    ),
)

_SPANS_SCHEMA = "array<struct<start:long,priority:int,end:long,kind:string,score:double,byte_start:long,byte_end:long>>"


def find_pii_spans(
    text: Column,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, sorted by start offset and then detector order.

    Each span has ``kind``, ``score``, zero-based code point offsets ``start`` and ``end``, and UTF-8 offsets
    ``byte_start`` and ``byte_end``. End offsets are exclusive. Matches of one kind are leftmost and
    non-overlapping; substrings of a match that fails validation are not retried. Different kinds may overlap.
    """
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    spans_by_kind = (
        F.when(
            text.rlike(detector.trigger),
            _find_validated_spans(text, detector, priority),
        ).otherwise(empty_spans)
        for priority, detector in enumerate(detectors)
    )
    return F.sort_array(
        F.filter(F.concat(*spans_by_kind), lambda span: span["score"] >= min_score)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans share the first span's tag."""

    def build_masked_text(bound_spans: Column, bound_inputs: Column) -> Column:
        text_bytes = bound_inputs["data"]
        offsets = bound_inputs["done"]

        def concat_gap_and_tag(span: Column, index: Column) -> Column:
            gap = F.substr(
                text_bytes, offsets[index] + 1, span["byte_start"] - offsets[index]
            ).cast("string")
            tagged = F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["byte_start"] >= offsets[index], tagged)

        suffix = F.substr(text_bytes, F.element_at(offsets, -1) + 1).cast("string")
        return F.concat(
            F.array_join(F.transform(bound_spans, concat_gap_and_tag), ""), suffix
        )

    def apply_mask(bound_spans: Column) -> Column:
        inputs = F.struct(
            text.cast("binary").alias("data"),
            prefix_scan(bound_spans["byte_end"], F.greatest).alias("done"),
        )
        return F.when(F.size(bound_spans) == 0, text).otherwise(
            bind_once(inputs, lambda x: build_masked_text(bound_spans, x))
        )

    return bind_once(spans, apply_mask)


def find_pii(
    documents: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row; see :func:`find_pii_spans`.

    Rows are scanned independently and without truncation, so duplicate rows and null IDs are preserved. Null
    or empty text yields no spans, and empty input yields no rows.
    """
    return documents.select(
        "doc_id", find_pii_spans(F.col("text"), detectors, min_score).alias("spans")
    )


def mask_pii(
    documents: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with tags, preserving all rows and columns. Null text stays null."""
    text = F.col("text")
    return documents.withColumn(
        "text", mask_spans(text, find_pii_spans(text, detectors, min_score))
    )


def _find_validated_spans(text: Column, detector: PiiDetector, priority: int) -> Column:
    """Return validated spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""

    def compute_ends(segments: Column, length_fn: Callable[[Column], Column]) -> Column:
        lengths = F.transform(
            segments["matches"],
            lambda match, i: length_fn(segments["gaps"][i]) + length_fn(match),
        )
        return prefix_scan(lengths, add)

    def build_spans(segments: Column, end_offsets: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            char_end = end_offsets["chars"][index + 1]
            byte_end = end_offsets["bytes"][index + 1]
            fields = F.struct(
                (char_end - F.length(match)).alias("start"),
                F.lit(priority).alias("priority"),
                char_end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                _score_match(
                    detector, segments["gaps"][index], segments["gaps"][index + 1]
                ).alias("score"),
                (byte_end - F.octet_length(match)).alias("byte_start"),
                byte_end.alias("byte_end"),
            )
            return F.when(detector.validator(match), fields)

        return F.filter(
            F.transform(segments["matches"], build_span), lambda span: span.isNotNull()
        )

    def locate_matches(segments: Column) -> Column:
        ends = F.struct(
            compute_ends(segments, F.length).alias("chars"),
            compute_ends(segments, F.octet_length).alias("bytes"),
        )
        return bind_once(ends, lambda end_offsets: build_spans(segments, end_offsets))

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return bind_once(
        F.struct(
            matches.alias("matches"), F.split(text, detector.pattern).alias("gaps")
        ),
        locate_matches,
    )


def _score_match(
    detector: PiiDetector, text_before: Column, text_after: Column
) -> Column:
    """Score a match using up to ``CONTEXT_CHARS`` on each side, stopping at other matches of the same pattern."""
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, window_size), F.left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    score = (
        contains_any(detector.cues) * CONTEXT_BONUS
        - contains_any(NEGATIVE_CONTEXT_WORDS) * NEGATIVE_CONTEXT_PENALTY
        + detector.score
    )
    return F.least(score, F.lit(1.0))
