"""Rolling statistics over rows already sorted by Spark. This module runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rolling_statistics(
    batches: Iterable[tuple[pa.Array, pa.Array]], window_size: int
) -> Iterator[pa.StructArray]:
    """Yield the rolling ``mean`` and sample standard ``deviation`` for each batch of values and flags.

    Rows whose flag is false get null. Results are bit-for-bit identical to Spark's ``avg`` and ``stddev_samp``.
    """
    carryover = pa.nulls(window_size - 1, pa.float64())
    for values, flags in batches:
        buffer = pa.concat_arrays([carryover, values])
        carryover = buffer[len(values) :]
        null_mask = pa.array(~flags.to_numpy(zero_copy_only=False))
        yield pa.StructArray.from_arrays(
            _compute_window_statistics(buffer, window_size),
            ["mean", "deviation"],
            mask=null_mask,
        )


def _compute_window_statistics(values: pa.Array, window_size: int) -> list[pa.Array]:
    """Compute each window's mean and sample standard deviation with vectorized Welford updates, ignoring nulls."""
    filled = values.fill_null(0.0).to_numpy()
    valid_mask = values.is_valid().to_numpy(zero_copy_only=False)
    num_windows = len(values) - window_size + 1
    count, total, mean, m2 = np.zeros((4, num_windows))
    with np.errstate(all="ignore"):
        for offset in range(window_size):
            x, is_valid = (
                filled[offset : offset + num_windows],
                valid_mask[offset : offset + num_windows],
            )
            count += is_valid
            total += x
            delta = np.where(is_valid, x - mean, 0.0)
            mean_update = delta / np.maximum(count, 1)
            mean += mean_update
            m2 += delta * (delta - mean_update)
        return [
            pa.array(total / count, mask=count < 1),
            pa.array(np.sqrt(m2 / (count - 1)), mask=count < 2),
        ]
