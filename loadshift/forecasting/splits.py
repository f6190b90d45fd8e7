"""Chronological train, validation and test splits.

Cutoffs fall between distinct target hours and are shared by all zones, so future data from one zone
cannot leak into predictions for another.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.errors import ReconciliationError
from loadshift.forecasting.features import (
    HOURS_PER_ROW,
    TARGET_TIME,
    build_feature_matrix,
)
from loadshift.functions.clock import epoch_hour_to_datetime, time_literal
from loadshift.operators.gaps import (
    HOURS_PER_WORD,
    build_hour_bitmaps,
    with_consecutive_run_ends,
)
from loadshift.schemas import TIME

TRAIN_FRACTION = 0.8
FOLDS = 4


@dataclass(frozen=True)
class TimeSplit:
    """A split that trains on target hours before ``cut`` and holds out those in ``[cut, end)``."""

    cut: datetime
    end: datetime = datetime.max

    @property
    def is_training(self) -> Column:
        return F.col(TARGET_TIME) < time_literal(self.cut)

    @property
    def is_held_out(self) -> Column:
        return ~self.is_training & (F.col(TARGET_TIME) < time_literal(self.end))

    def side(self, held_out_name: str = "test") -> Column:
        """Label each row ``train`` or ``held_out_name``, or null at or after ``end``."""
        return F.when(self.is_training, "train").when(self.is_held_out, held_out_name)


class Timeline:
    """The sorted, distinct target hours of a table.

    Stored as a bitmap with one bit per hour, so its size scales with the time range, not the row count.
    """

    def __init__(self, words: Iterable[tuple[int, int]]):
        self._words = sorted(words)
        self._hours_before = [
            0,
            *accumulate(
                (bits % 2**HOURS_PER_WORD).bit_count() for _, bits in self._words
            ),
        ]

    @classmethod
    def of(cls, df: DataFrame) -> "Timeline":
        """Build a timeline from a DataFrame's target time column."""
        return cls(
            map(tuple, build_hour_bitmaps(df, keys=(), time=TARGET_TIME).collect())
        )

    @classmethod
    def of_history(cls, hourly_df: DataFrame) -> "Timeline":
        """Build the feature matrix's timeline from hourly history without computing the matrix."""
        target_bitmaps = (
            with_consecutive_run_ends(build_hour_bitmaps(hourly_df), HOURS_PER_ROW)
            .groupBy("word_start")
            .agg(F.bit_or("ends"))
        )
        return cls(map(tuple, target_bitmaps.collect()))

    def __len__(self) -> int:
        return self._hours_before[-1]

    def hour(self, index: int) -> datetime:
        """Return the hour at a zero-based index, or ``datetime.max`` if the index is past the end."""
        if index >= len(self):
            return datetime.max
        word_index = bisect_right(self._hours_before, index) - 1
        start, bits = self._words[word_index]
        offsets = [offset for offset in range(HOURS_PER_WORD) if bits >> offset & 1]
        return epoch_hour_to_datetime(
            start + offsets[index - self._hours_before[word_index]]
        )

    def test_split(self, train_fraction: float = TRAIN_FRACTION) -> TimeSplit:
        """Return a split that trains on the earliest ``train_fraction`` of hours and tests on the rest."""
        return TimeSplit(self.hour(self._training_hours(train_fraction)))

    def folds(
        self, num_folds: int = FOLDS, train_fraction: float = TRAIN_FRACTION
    ) -> list[TimeSplit]:
        """Return expanding-window folds with equal-length validation periods leading up to the test period.

        Returns an empty list if there are too few training hours to give each period at least one.
        """
        end = self._training_hours(train_fraction)
        fold_size = end // (num_folds + 1)
        starts = range(end - num_folds * fold_size, end, fold_size) if fold_size else ()
        return [
            TimeSplit(self.hour(start), self.hour(start + fold_size))
            for start in starts
        ]

    def _training_hours(self, train_fraction: float) -> int:
        return math.floor(len(self) * Fraction(str(train_fraction)))


def train_test_split(
    hourly_df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Build the train and test feature matrices, each reading only the hours it needs."""
    cutoff = Timeline.of_history(hourly_df).test_split(train_fraction).cut
    lookback_start = cutoff - timedelta(hours=HOURS_PER_ROW - 1)
    return (
        build_feature_matrix(hourly_df.where(F.col(TIME) < time_literal(cutoff))),
        build_feature_matrix(
            hourly_df.where(F.col(TIME) >= time_literal(lookback_start))
        ),
    )


def assign_folds(df: DataFrame, folds: list[TimeSplit]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``fold_index`` and ``fold_role``."""
    roles = F.array(*(fold.side("validation") for fold in folds)).cast("array<string>")
    return df.select("*", F.posexplode(roles).alias("fold_index", "fold_role")).dropna(
        subset="fold_role"
    )


def require_time_order(train_df: DataFrame, held_out_df: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless all training times precede all held-out times."""
    times = train_df.select(F.col(TARGET_TIME).alias("training")).unionByName(
        held_out_df.select(F.col(TARGET_TIME).alias("held_out")),
        allowMissingColumns=True,
    )
    if times.agg(F.max("training") >= F.min("held_out")).first()[0]:
        raise ReconciliationError("Training hours reach into the held-out period")
