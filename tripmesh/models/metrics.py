"""Regression metrics for scored rows, which have the columns ``label_value`` and ``prediction``.

A single aggregation computes all metrics for all groups, regardless of the number of models or splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import times
from tripmesh.models.features import FARE, Target
from tripmesh.operators.columns import alias_columns
from tripmesh.validation import require_finite

Metrics = dict[str, float | None]

RUN_KEY = ("run_id", "target_alias")

# MAPE excludes labels at or below this threshold, whose percentage errors would dominate the mean.
MAPE_LABEL_THRESHOLD = 1.0

# The approximate median has a relative rank error of at most 1 / accuracy.
_MEDIAN_ACCURACY = 1000


def metric_columns() -> dict[str, Column]:
    """Return an aggregate expression for each metric, ignoring rows with a null label or prediction."""
    error = F.col("prediction") - F.col("label_value")
    abs_error = F.abs(error)
    mse = F.avg(error * error)
    label = F.when(error.isNotNull(), F.col("label_value"))
    return {
        "n_rows": F.count(error),
        "mean_error": F.avg(error),
        "rmse": F.sqrt(mse),
        "mae": F.avg(abs_error),
        "r2": F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, F.var_pop(label))
        ),
        "median_absolute_error": F.percentile_approx(abs_error, 0.5, _MEDIAN_ACCURACY),
        "mape_percent": F.avg(
            F.when(label > MAPE_LABEL_THRESHOLD, F.try_divide(100 * abs_error, label))
        ),
    }


def metric_schema(target: Target) -> dict[str, str]:
    """Return the names and data types of the metrics reported for a target."""
    metric_names = ["rmse", "mae", "r2", "median_absolute_error"] + [
        "mape_percent"
    ] * target.has_percentage_error
    return {"n_rows": "bigint", **dict.fromkeys(metric_names, "double")}


def aggregate_metrics(
    scored_df: DataFrame, group_by: Sequence[Column | str], metric_names: Sequence[str]
) -> DataFrame:
    """Compute the given metrics per group. They are null without scored rows; R-squared is also null for constant labels."""
    aggregations = metric_columns()
    return scored_df.groupBy(*group_by).agg(
        *alias_columns({name: aggregations[name] for name in metric_names})
    )


def collect_metrics(
    scored_df: DataFrame, group_by: Sequence[str], target: Target, min_rows: int = 1
) -> dict[tuple[str, ...], Metrics]:
    """Collect metrics for a few models or splits to the driver. Each is finite, or None if undefined for the labels."""
    metric_names = list(metric_schema(target))
    rows = aggregate_metrics(scored_df, group_by, metric_names).collect()
    min_group_size = min((row.n_rows for row in rows), default=0)
    if min_group_size < min_rows:
        raise ValueError(
            f"measuring needs at least {min_rows} usable rows, but there are {min_group_size}"
        )
    metrics_by_group = {
        row[: len(group_by)]: {name: row[name] for name in metric_names} for row in rows
    }
    for group, metrics in metrics_by_group.items():
        for name, value in metrics.items():
            if value is not None:
                require_finite(f"{name} of {' on '.join(group)}", value)
    return metrics_by_group


def require_r2(metrics_by_group: Mapping[tuple[str, ...], Metrics]) -> None:
    """Raise if R-squared is undefined for any group, which happens when its labels have zero variance."""
    for group, metrics in metrics_by_group.items():
        require_finite(f"r2 of {' on '.join(group)}", metrics["r2"])


def compute_run_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R-squared per scored run, plus MAPE for fare runs."""
    metrics_df = aggregate_metrics(
        scored_df, RUN_KEY, ["n_rows", "rmse", "mae", "r2", "mape_percent"]
    )
    return metrics_df.withColumn(
        "mape_percent",
        F.when(F.col("target_alias") == FARE.alias, F.col("mape_percent")),
    )


def compute_errors_over_time(scored_df: DataFrame) -> DataFrame:
    """Compute mean error, MAE and RMSE by run, month and rush-hour flag."""
    start_time = F.col("start_time")
    period_columns = {
        **times.year_and_month(start_time),
        "is_rush_hour": times.rush_hour_flag(times.utc_hour(start_time)),
    }
    valid_df = scored_df.where(
        F.col("label_value").isNotNull() & F.col("prediction").isNotNull()
    )
    return aggregate_metrics(
        valid_df,
        [*RUN_KEY, *alias_columns(period_columns)],
        ["n_rows", "mean_error", "mae", "rmse"],
    )
