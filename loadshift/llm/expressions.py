"""Column expressions that process long arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshift.functions.documents import bind_once

MergeFunction = Callable[[Column, Column], Column]


def prefix_scan(values: Column, merge: MergeFunction) -> Column:
    """Return the n + 1 cumulative results of an associative ``merge`` over n integers, starting with 0.

    Appending to an array copies it, so the values are scanned in blocks of about sqrt(n) elements.
    """

    def scan_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 16
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), block_size
        )
        return F.aggregate(
            block_starts,
            F.array(F.lit(0).cast("long")),
            lambda acc, start: F.concat(
                F.slice(acc, 1, start - 1),
                _sequential_scan(
                    F.slice(items, start, block_size), F.element_at(acc, -1), merge
                ),
            ),
        )

    return bind_once(values, scan_blocks)


def _sequential_scan(values: Column, initial: Column, merge: MergeFunction) -> Column:
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.array_append(acc, merge(F.element_at(acc, -1), x)),
    )
