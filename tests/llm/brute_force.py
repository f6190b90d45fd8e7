"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Mapping

import xxhash

Texts = Mapping[int, str | None]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def fingerprint(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    items = fingerprints.items()
    return components(
        fingerprints,
        (
            (a, b)
            for a, x in items
            for b, y in items
            if (x ^ y).bit_count() <= max_distance
        ),
    )


def deduplicate_passages(texts: Texts, width: int) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        doc_windows = windows(words, width)
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window in seen
            for offset in range(width)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id] = len(words), len(removed_positions), deduplicated_text
        seen.update(doc_windows)
    return result


def remove_repeated_spans(
    texts: Texts, width: int
) -> dict[int, tuple[int, int, list[tuple[int, int]], bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in windows(data, width)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, width)):
            if counts[window] > 1:
                duplicate_mask[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        result[doc_id] = (
            len(data),
            sum(duplicate_mask),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return result


def find_benchmark_matches(
    texts: Texts, items: Iterable[tuple], width: int
) -> dict[int, tuple[int, list[int], list[str]]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matches = [
            (start, ngram)
            for size in ngram_sizes
            for start, ngram in enumerate(windows(words, size))
            if ngram in item_ids_by_ngram
        ]
        positions = sorted(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        result[doc_id] = (
            len(words),
            positions,
            sorted({item for _, ngram in matches for item in item_ids_by_ngram[ngram]}),
        )
    return result


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
