"""Time-based holdout of labelled trips, for training models on earlier data and evaluating them on later data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.models.algorithms import TrainingSet
from tripmesh.models.features import (
    FEATURES,
    INPUT_FEATURES,
    Target,
    usable_trips,
    with_features,
)
from tripmesh.models.metrics import Metrics, collect_metrics
from tripmesh.models.split import (
    MIN_SPLIT_ROWS,
    Fractions,
    SplitStats,
    compute_split_stats,
    split_by_time,
)
from tripmesh.operators.columns import explode_cases
from tripmesh.validation import require_finite

BASELINE = "baseline"


@dataclass(frozen=True)
class Holdout:
    """The valid trips for one target, tagged with ``split_name``, and the statistics of each split."""

    target: Target
    trips: DataFrame
    parts: Mapping[str, SplitStats]

    @classmethod
    def of(
        cls,
        trips: DataFrame,
        target: Target,
        fractions: Fractions = Fractions(),
        min_rows: int = MIN_SPLIT_ROWS,
    ) -> Holdout:
        """Split trips, dropping all post-trip columns except the label. Raise if a split has under ``min_rows`` rows."""
        valid_df = usable_trips(trips, target)
        selected_columns = [
            name
            for name in ("trip_id", "start_time", *INPUT_FEATURES, target.label)
            if name in valid_df.columns
        ]
        split_df = split_by_time(valid_df.select(*selected_columns), fractions)
        split_stats = compute_split_stats(split_df, target.label)
        row_counts = {name: stats.n_rows for name, stats in split_stats.items()}
        if min(row_counts.values()) < min_rows:
            raise ValueError(
                f"every split needs at least {min_rows} rows, but they have {row_counts}"
            )
        require_finite(
            f"the training mean of {target.label}", split_stats["train"].label_mean
        )
        return cls(target, split_df, split_stats)

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the trips DataFrame."""
        return self.trips.sparkSession

    @property
    def train_mean(self) -> float:
        """The mean label of the training split, used as the baseline prediction."""
        return self.parts["train"].label_mean

    def featured(self, *split_names: str) -> DataFrame:
        """Return the rows of the given splits with their feature columns."""
        return self._with_features.where(self._in_splits(*split_names))

    def training_set(self) -> TrainingSet:
        """Return the training split with only its feature and label columns."""
        label = self.target.label
        return TrainingSet(
            self.featured("train").select(*FEATURES, label),
            label,
            self.parts["train"].n_rows,
        )

    def measure(
        self, models: Mapping[str, PipelineModel]
    ) -> dict[tuple[str, str], Metrics]:
        """Compute metrics by model and split in one pass: each model on validation and test, the baseline on test."""
        holdout_df = (
            self.featured("validation", "test")
            if models
            else self.trips.where(self._in_splits("test"))
        )
        scored_df = score_models(
            holdout_df, self.target, models, {BASELINE: F.lit(self.train_mean)}
        )
        should_evaluate = (F.col("model") != BASELINE) | (F.col("split_name") == "test")
        return collect_metrics(
            scored_df.where(should_evaluate), ["model", "split_name"], self.target
        )

    @cached_property
    def _with_features(self) -> DataFrame:
        return with_features(self.trips)

    def _in_splits(self, *split_names: str) -> Column:
        """Build a filter for the given splits. The time range is logically redundant but enables file skipping."""
        min_start = min(self.parts[name].first_start for name in split_names)
        max_start = max(self.parts[name].last_start for name in split_names)
        return F.col("split_name").isin(*split_names) & F.col("start_time").between(
            min_start.isoformat(), max_start.isoformat()
        )


def score_models(
    features_df: DataFrame,
    target: Target,
    models: Mapping[str, PipelineModel],
    constant_predictions: Mapping[str, Column],
) -> DataFrame:
    """Return one scored row per trip and ``model`` in a single scan. ``constant_predictions`` need no fitted model."""
    predictions = dict(constant_predictions)
    for index, (name, model) in enumerate(models.items()):
        features_df = model.transform(features_df).select(
            *features_df.columns, F.col("prediction").alias(f"prediction_{index}")
        )
        predictions[name] = F.col(f"prediction_{index}")
    cases = [
        {"model": F.lit(name), "prediction": prediction}
        for name, prediction in predictions.items()
    ]
    return features_df.select(
        "*", F.col(target.label).alias("label_value"), explode_cases(cases)
    )
