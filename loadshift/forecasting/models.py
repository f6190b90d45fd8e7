"""Candidate models. Fitting one returns a ``PipelineModel`` that includes its preprocessing stages."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.concurrency import run_concurrently
from loadshift.errors import InsufficientHistoryError
from loadshift.forecasting.boosting import Booster, Source, bin_edges, grow
from loadshift.forecasting.features import FEATURES, LAST_PRICE, TARGET, TARGET_TIME
from loadshift.forecasting.forest import grow_forest
from loadshift.forecasting.histograms import BINS, binned
from loadshift.forecasting.linear import fit_linear
from loadshift.forecasting.metrics import PREDICTED
from loadshift.forecasting.preprocessing import Scaling
from loadshift.schemas import ZONE
from loadshift.session import get_int_setting
from loadshift.sources.scratch import checkpoint
from loadshift.sources.tables import create_small_df

SEED = 42

FOREST_DEPTH_SETTING = "spark.loadshift.forest.maxDepth"
FOREST_BINS_SETTING = "spark.loadshift.forest.maxBins"
DEFAULT_FOREST_DEPTH = 8
DEFAULT_FOREST_BINS = 32

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": TARGET,
    "predictionCol": PREDICTED,
}
_MAX_ROWS_PER_TASK = 500_000
_TASKS_FOR_SMALL_SETS = 8

# Sample size for computing bin edges, and the sampling seed that MLlib derives from ``SEED``.
_EDGE_SAMPLE_ROWS = 10_000
_EDGE_SAMPLE_SEED = 444206279

# Below this fraction of the target variance, an MSE computed by subtraction loses too much precision.
_MIN_REMAINING_FRACTION = 1e-6


class TrainingSet:
    """Training data, with the scaler and sorted checkpoints shared by all models fitted on it."""

    def __init__(
        self, rows: DataFrame, subset_of: tuple["TrainingSet", Column] | None = None
    ):
        self.rows = rows
        stats = rows.agg(
            F.count("*"), F.avg(TARGET), F.var_pop(TARGET), F.max(F.abs(TARGET))
        ).first()
        self.size, self.mean_target, self.target_variance, self.largest_target = stats
        if not self.size:
            raise InsufficientHistoryError(
                "There are no training rows: each needs 25 consecutive stored hours"
            )
        self._part_of = subset_of
        self._by_task_count: dict[int, DataFrame] = {}
        self._lock = Lock()

    def where(self, condition: Column) -> "TrainingSet":
        """Return a filtered subset that reuses this training set's checkpoints."""
        return TrainingSet(self.rows.where(condition), (self, condition))

    @cached_property
    def scaler(self) -> SQLTransformer:
        """A pipeline stage that adds the imputed and scaled features. Tree models don't need it."""
        scaling = Scaling.fit(self.rows, FEATURES)
        return _build_column_transformer(
            {
                scaled: scaling.sql(name)
                for name, scaled in zip(FEATURES, _SCALED_FEATURES)
            }
        )

    def fit(
        self,
        estimator: Estimator,
        preprocessors: list[Transformer],
        fewest_rows_per_task: int,
    ) -> PipelineModel:
        """Fit an MLlib regressor. Training makes hundreds of passes, so partitions must not be too small."""
        return _fit_pipeline(
            estimator, preprocessors, self.ordered(fewest_rows_per_task)
        )

    def ordered(self, fewest_rows_per_task: int) -> DataFrame:
        """Return the rows in deterministic order, checkpointed once and shared by concurrent fits."""
        if self._part_of:
            parent, condition = self._part_of
            return parent.ordered(fewest_rows_per_task).where(condition)
        num_partitions = self.task_count(fewest_rows_per_task)
        with self._lock:
            if num_partitions not in self._by_task_count:
                self._by_task_count[num_partitions] = checkpoint(
                    _repartition_deterministically(self.rows, num_partitions)
                )
            return self._by_task_count[num_partitions]

    def task_count(self, fewest_rows_per_task: int) -> int:
        """Return the partition count of the ordered rows. A subset inherits its parent's count."""
        if self._part_of:
            return self._part_of[0].task_count(fewest_rows_per_task)
        min_partitions = min(_TASKS_FOR_SMALL_SETS, self.size // fewest_rows_per_task)
        return max(min_partitions, math.ceil(self.size / _MAX_ROWS_PER_TASK))


class ModelCandidate(Protocol):
    """A model type and its hyperparameters."""

    def fit(self, training: TrainingSet) -> PipelineModel:
        """Fit a model that adds a ``predicted`` column to a feature DataFrame."""


@dataclass(frozen=True)
class LinearCandidate:
    """Ordinary least squares with an intercept."""

    def fit(self, training: TrainingSet) -> PipelineModel:
        scaler = training.scaler
        linear_model = fit_linear(scaler.transform(training.rows), _SCALED_FEATURES)
        return PipelineModel(
            [scaler, _build_column_transformer({PREDICTED: linear_model.sql()})]
        )


@dataclass(frozen=True)
class RandomForestCandidate:
    """Bagged regression trees that consider all features at every split.

    Depth is capped because each additional level doubles the statistics that every task sends. ``max_depth``
    defaults to the value in the Spark session config, which also sets the number of bins per feature.
    """

    tree_count: int = 200
    max_depth: int | None = None

    def fit(self, training: TrainingSet) -> PipelineModel:
        spark = training.rows.sparkSession
        depth = self.max_depth or get_int_setting(
            spark, FOREST_DEPTH_SETTING, DEFAULT_FOREST_DEPTH
        )
        bins = get_int_setting(spark, FOREST_BINS_SETTING, DEFAULT_FOREST_BINS)
        if self.tree_count < 1 or depth < 0 or bins < 2:
            raise ValueError(
                "A forest needs at least one tree, two bins and a depth that is not negative"
            )
        source = _build_training_source(training, 0, bins, fewest_rows_per_task=2_000)
        return PipelineModel([grow_forest(source, self.tree_count, depth, SEED)])


@dataclass(frozen=True, order=True)
class GradientBoostingCandidate:
    """Gradient-boosted trees with squared loss. More conservative hyperparameters sort first.

    The prediction starts from the mean training target. Each of the ``tree_count`` trees is fitted to the current
    residuals, and its contribution is scaled by ``learning_rate``.
    """

    learning_rate: float = 0.1
    max_depth: int = 3
    tree_count: int = 100

    def fit(self, training: TrainingSet) -> PipelineModel:
        return fit_boosted([(self, training)])[0]


@dataclass(frozen=True)
class RegressorCandidate:
    """Adapter that fits any other MLlib regressor on imputed and scaled features."""

    estimator: Estimator

    def fit(self, training: TrainingSet) -> PipelineModel:
        return training.fit(
            self.estimator,
            [training.scaler, _build_vector_assembler(_SCALED_FEATURES)],
            fewest_rows_per_task=10_000,
        )


def fit_boosted(
    fits: Sequence[tuple[GradientBoostingCandidate, TrainingSet]],
) -> list[PipelineModel]:
    """Fit each candidate on its training set. Data passes are shared, so the longest fit determines their number."""
    if not fits:
        return []
    jobs = {
        (training, candidate.max_depth): partial(
            _build_training_source, training, candidate.max_depth
        )
        for candidate, training in fits
    }
    sources = run_concurrently(fits[0][1].rows.sparkSession, jobs)
    boosters = [
        Booster(
            list(sources).index((training, candidate.max_depth)),
            candidate.learning_rate,
            candidate.max_depth,
            candidate.tree_count,
        )
        for candidate, training in fits
    ]
    return [
        PipelineModel([ensemble]) for ensemble in grow(list(sources.values()), boosters)
    ]


def fit_all(fits: Sequence[tuple[ModelCandidate, TrainingSet]]) -> list[PipelineModel]:
    """Fit each candidate on its training set. Boosted fits share data passes, and the others run concurrently."""
    if not fits:
        return []
    boosted_fits = [
        fit
        for fit in dict.fromkeys(fits)
        if isinstance(fit[0], GradientBoostingCandidate)
    ]
    jobs = {fit: partial(fit[0].fit, fit[1]) for fit in fits if fit not in boosted_fits}
    models = run_concurrently(
        fits[0][1].rows.sparkSession,
        {GradientBoostingCandidate: partial(fit_boosted, boosted_fits), **jobs},
    )
    models |= dict(zip(boosted_fits, models.pop(GradientBoostingCandidate)))
    return [models[fit] for fit in fits]


def rmse_by_tree_count(boosted_model: PipelineModel, rows: DataFrame) -> list[float]:
    """Compute the RMSE on ``rows`` after each boosting iteration, in a single pass."""
    return boosted_model.stages[-1].rmse_by_tree_count(rows)


def training_rmse_by_tree_count(
    boosted_model: PipelineModel, training: TrainingSet
) -> list[float]:
    """Compute :func:`rmse_by_tree_count` on the model's training set, reusing recorded gains where precision allows."""
    mse = (
        training.target_variance
        - np.cumsum(boosted_model.stages[-1].gains) / training.size
    )
    if len(mse) and mse[-1] > training.target_variance * _MIN_REMAINING_FRACTION:
        return np.sqrt(mse).tolist()
    return rmse_by_tree_count(boosted_model, training.rows)


def _build_training_source(
    training: TrainingSet,
    depth: int,
    bins: int = BINS,
    fewest_rows_per_task: int = 40_000,
) -> Source:
    """Build a ``Source`` over all training rows, with bin edges from a sample of about 10,000 rows.

    Sampling matches that of models saved with MLlib's booster, so refitting reproduces their trees. This requires
    the JVM's RDD sampler and ``depth`` copies of the first row with near-zero weight. Only a hash of the features
    is sorted and sampled; the feature values for the sampled hashes are looked up afterwards.
    """
    hashed_df = training.rows.withColumn("digest", F.xxhash64(*FEATURES))
    spark = training.rows.sparkSession
    padding_weight = 2.0 ** (training.size.bit_length() - 40)
    weights_col = F.when(
        F.monotonically_increasing_id() == 0, F.lit([1.0] + [padding_weight] * depth)
    ).otherwise(F.lit([1.0]))
    sorted_df = _repartition_deterministically(
        hashed_df, training.task_count(fewest_rows_per_task)
    )
    sample_df = sorted_df.withColumn("weights", weights_col).select(
        "digest", F.explode("weights")
    )
    fraction = min(_EDGE_SAMPLE_ROWS / (training.size + depth), 1.0)
    if fraction < 1:
        sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, _EDGE_SAMPLE_SEED)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    sample_rows = sample_df.collect()
    matched_df = hashed_df.join(
        F.broadcast(
            create_small_df(spark, sample_rows, "digest bigint, weight double")
        ),
        "digest",
        "semi",
    )
    features_by_digest = {
        digest: values
        for digest, *values in matched_df.select("digest", *FEATURES)
        .distinct()
        .collect()
    }
    *features, weights = np.array(
        [(*features_by_digest[digest], weight) for digest, weight in sample_rows],
        dtype=float,
    ).T
    edges = [
        bin_edges(
            values, weights, fraction * (training.size + depth * padding_weight), bins
        )
        for values in features
    ]
    return Source(
        training.rows,
        training.size,
        training.mean_target,
        edges,
        binned(np.array(features), edges),
    )


def _repartition_deterministically(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort by row values only, so sampling is reproducible across clusters and after executor loss.

    Adjacent rows with similar prices follow the same tree branches, which improves cache locality.
    """
    partitioned_df = rows.repartition(num_partitions, ZONE, TARGET_TIME)
    return partitioned_df.sortWithinPartitions(
        LAST_PRICE, "hour_sin", "hour_cos", ZONE, TARGET_TIME
    )


def _fit_pipeline(
    estimator: Estimator, preprocessors: list[Transformer], rows: DataFrame
) -> PipelineModel:
    param_map = {
        estimator.getParam(name): column for name, column in _COLUMN_PARAMS.items()
    }
    return PipelineModel(
        [
            *preprocessors,
            estimator.fit(PipelineModel(preprocessors).transform(rows), param_map),
        ]
    )


def _build_vector_assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _build_column_transformer(column_exprs: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
