"""The three regression algorithms and their hyperparameters. Each is fitted with MLlib and returns a
``PipelineModel`` that adds ``prediction`` to a DataFrame with the feature columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.models.features import FEATURES
from tripmesh.operators.columns import replicate_rows
from tripmesh.sources.scratch import enable_checkpoints
from tripmesh.validation import require_finite

DEFAULT_SEED = 42

# Number of tree training tasks for medium-sized datasets. Subsamples are drawn per task,
# so this is a model hyperparameter and does not scale with cluster size.
DEFAULT_TASKS = 8

# Tree training shuffles one histogram per task and level, so each task needs enough rows to justify the overhead.
_MIN_ROWS_PER_TASK = 2_000

# Each pass waits for its last task. Multiples of this number fill complete task waves on most core counts.
_TASK_STEP = 12

# A feature is treated as constant if its standard deviation is below this fraction of its mean.
_ROUNDING_TOLERANCE = 1e-12


class TrainingSet(NamedTuple):
    """A DataFrame of features and labels, with its label column name and row count."""

    rows: DataFrame
    label: str
    n_rows: int


class LinearFormula(NamedTuple):
    """An intercept and one weight per feature."""

    intercept: float
    weights: Sequence[float]

    def as_model(self) -> PipelineModel:
        """Convert the formula to a SQL-based model that scores in generated code, without assembling vectors."""
        terms = (
            f"{float(weight)!r}D * {name}"
            for weight, name in zip(self.weights, FEATURES, strict=True)
        )
        formula = " + ".join([f"{float(self.intercept)!r}D", *terms])
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {formula} AS prediction FROM __THIS__"
                )
            ]
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with squared error loss."""

    name: ClassVar[str] = "gbt"
    most_rows_per_task: ClassVar[int] = 400_000
    rounds: int = 100
    max_depth: int = 8
    max_bins: int = 64
    subsampling: float = 0.8
    tasks: int = DEFAULT_TASKS

    def fit(self, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> PipelineModel:
        """Fit one tree per boosting round on the residuals of the previous trees."""
        return _fit_trees(GBTRegressor(maxIter=self.rounds), self, training_set, seed)


@dataclass(frozen=True)
class RandomForest:
    """A random forest."""

    name: ClassVar[str] = "rf"
    # Each pass reads all of a task's rows, with a subsample count and node id per tree: about 1.3 kB per row.
    most_rows_per_task: ClassVar[int] = 200_000
    trees: int = 80
    max_depth: int = 10
    max_bins: int = 64
    subsampling: float = 0.8
    tasks: int = DEFAULT_TASKS

    def fit(self, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> PipelineModel:
        """Fit all trees at once. Caching node ids avoids traversing from the roots at every level."""
        return _fit_trees(
            RandomForestRegressor(numTrees=self.trees, cacheNodeIds=True),
            self,
            training_set,
            seed,
        )


@dataclass(frozen=True)
class Linear:
    """Least squares with an intercept, and an optional elastic-net penalty on the standardized weights."""

    name: ClassVar[str] = "lr"
    max_iterations: int = 100
    penalty: float = 0.0
    l1_share: float = 0.0

    def fit(self, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> PipelineModel:
        """Fit the model using :meth:`solve`. The seed is unused."""
        return self.solve(
            training_set, compute_feature_statistics(training_set.rows)
        ).as_model()

    def solve(
        self, training_set: TrainingSet, statistics: dict[str, tuple[float, float]]
    ) -> LinearFormula:
        """Solve for the intercept and weights. Constant features get weight 0.

        Features are centered first. A city's coordinates vary so little around their mean that the normal
        equations would otherwise lose most of their precision.
        """
        means = {
            name: mean for name, (mean, stddev) in statistics.items() if stddev > 0
        }
        if not means:
            return LinearFormula(
                training_set.rows.agg(F.avg(training_set.label)).first()[0],
                [0.0] * len(FEATURES),
            )
        centered_df = training_set.rows.select(
            training_set.label,
            *((F.col(name) - means[name]).alias(name) for name in means),
        )
        model = LinearRegression(
            labelCol=training_set.label,
            maxIter=self.max_iterations,
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
        ).fit(
            VectorAssembler(inputCols=list(means), outputCol="features").transform(
                centered_df
            )
        )
        weights = dict(zip(means, model.coefficients.toArray().tolist(), strict=True))
        intercept = model.intercept - math.fsum(
            weights[name] * means[name] for name in means
        )
        return LinearFormula(intercept, [weights.get(name, 0.0) for name in FEATURES])


Algorithm = BoostedTrees | RandomForest | Linear
ALGORITHMS = {
    algorithm_cls.name: algorithm_cls
    for algorithm_cls in (BoostedTrees, RandomForest, Linear)
}


def compute_feature_statistics(df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each feature's mean and population standard deviation, which is exactly 0 for constant features."""
    stats_row = df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    statistics = {}
    for name, (mean, stddev) in zip(FEATURES, stats_row, strict=True):
        require_finite(f"the spread of {name}", stddev)
        statistics[name] = (
            mean,
            stddev if stddev > _ROUNDING_TOLERANCE * abs(mean) else 0.0,
        )
    return statistics


def compute_num_training_tasks(
    settings: BoostedTrees | RandomForest, n_rows: int
) -> int:
    """Return the number of training tasks for ``n_rows``, keeping rows per task bounded at any dataset size."""
    min_tasks = math.ceil(n_rows / settings.most_rows_per_task)
    if min_tasks > settings.tasks:
        return math.ceil(min_tasks / _TASK_STEP) * _TASK_STEP
    return min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), settings.tasks)


def _fit_trees(
    estimator: GBTRegressor | RandomForestRegressor,
    settings: BoostedTrees | RandomForest,
    training_set: TrainingSet,
    seed: int,
) -> PipelineModel:
    """Fit a tree ensemble on an evenly partitioned checkpoint of the feature vectors.

    Training takes hundreds of passes that zip rows by position. Checkpointing preserves row order after executor
    loss and truncates the lineage that tasks would otherwise carry. Rows are partitioned by content and sorted
    within partitions, so the same seed and data produce the same subsamples on any cluster.

    For boosting, a dataset that needs more tasks than the ``tasks`` setting is sorted by label first. Rows with similar
    labels mostly reach the same nodes, which keeps those nodes' histograms in the CPU cache.
    """
    enable_checkpoints(training_set.rows.sparkSession)
    num_tasks = compute_num_training_tasks(settings, training_set.n_rows)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    columns = (*FEATURES, training_set.label)
    sort_columns = (
        (training_set.label, *FEATURES)
        if num_tasks > settings.tasks and isinstance(settings, BoostedTrees)
        else columns
    )
    partitioned_df = replicate_rows(
        training_set.rows.groupBy(*columns).count(), "count", num_tasks
    ).sortWithinPartitions(*sort_columns)
    vectors_df = (
        assembler.transform(partitioned_df)
        .select("features", training_set.label)
        .checkpoint()
    )
    estimator.setParams(
        labelCol=training_set.label,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        subsamplingRate=settings.subsampling,
        seed=seed,
    )
    return PipelineModel([assembler, estimator.fit(vectors_df)])
