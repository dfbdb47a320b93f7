"""Measure feature drift between a model's training data and its scoring requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.models.features import FEATURES, usable_trips, with_features
from tripmesh.models.holdout import Holdout


def compute_feature_drift(holdout: Holdout, requests: DataFrame) -> DataFrame:
    """Return each feature's mean and standard deviation in the training set and in the usable requests.

    ``mean_shift`` is the change in the mean, measured in training standard deviations. It is null for features
    that are constant in the training set.
    """
    train_df = holdout.featured("train").select(
        *FEATURES, F.lit(True).alias("in_train")
    )
    request_df = with_features(usable_trips(requests)).select(
        *FEATURES, F.lit(False).alias("in_train")
    )

    def build_drift_stats(name: str) -> Column:
        train, request = (
            F.when(condition, F.col(name).cast("double"))
            for condition in (F.col("in_train"), ~F.col("in_train"))
        )
        mean_shift = F.try_divide(F.avg(request) - F.avg(train), F.stddev_pop(train))
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(train).alias("train_mean"),
            F.stddev_pop(train).alias("train_std"),
            F.avg(request).alias("request_mean"),
            F.stddev_pop(request).alias("request_std"),
            F.when(F.min(train) < F.max(train), mean_shift).alias("mean_shift"),
        )

    stats_df = train_df.unionByName(request_df).agg(
        F.array(*map(build_drift_stats, FEATURES)).alias("features")
    )
    return stats_df.select(F.inline("features"))
