"""Content-defined anchors: text positions chosen so that identical windows select the same anchor.

A window's anchor is its leftmost minimum hash (winnowing; Schleimer et al., 2003). Adjacent windows usually
share an anchor, so a small set of anchors covers all windows, and a window can repeat only if its anchor does.
"""

from typing import NamedTuple

import numpy as np

from loadshift.llm.arrays import ranges, runs

# The odd 64-bit integer closest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``: text index ``row``, start ``first``, count ``windows``."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def anchor_windows(
    hashes: np.ndarray, text_offsets: np.ndarray, window_size: int, num_candidates: int
) -> AnchoredRuns:
    """Anchor each window of each text at the minimum of the window's first ``num_candidates`` hashes."""
    rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    starts = ranges(
        text_offsets[:-1], np.maximum(np.diff(text_offsets) - window_size + 1, 0)
    )
    anchors = (rolling_min[starts] & _LOW_32_BITS_MASK).view(np.int64)
    run_starts, run_ends = runs(anchors)
    return AnchoredRuns(
        np.searchsorted(text_offsets, starts[run_starts], "right") - 1,
        starts[run_starts],
        run_ends - run_starts,
        anchors[run_starts],
    )


def hash_at_offsets(
    hashes: np.ndarray, starts: np.ndarray, offsets: range
) -> np.ndarray:
    """Combine the hashes at the given offsets from each start into one signed 64-bit hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        combined = mix(combined + hashes[starts + offset])
    return combined.view(np.int64)
