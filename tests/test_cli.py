"""End-to-end tests for CLI commands, chained as a scheduler would run them."""

import shutil

import pytest

from tests.comparison import assert_same_result, connect
from tests.rows import table, collect_tuples
from tripmesh import cli
from tripmesh.models.store import read_run_record
from tripmesh.operators.gold import build_gold
from tripmesh.queries.loads_sql import GOLD_FROM_RAW_TRIPS
from tripmesh.schemas import SAVED_MODELS
from tripmesh.sources.tables import get_table_path

STORE_ARGS = "--silver {}/silver --gold {}/gold"


@pytest.fixture
def run(spark, small_data, tmp_path, capsys):
    """Provide a CLI runner that replaces ``{}`` with ``tmp_path``, checks the exit code and returns stdout."""
    (tmp_path / "incoming").mkdir()
    shutil.copyfile(
        get_table_path(small_data, "raw_trips"), tmp_path / "incoming/trips.parquet"
    )
    shutil.copyfile(
        get_table_path(small_data, "silver_trips"), tmp_path / "trips.parquet"
    )

    def run_command(command, status=0):
        assert cli.run([arg.format(tmp_path) for arg in command.split()]) == status
        return capsys.readouterr().out

    return run_command


def test_load_to_dashboard_feed_end_to_end(spark, run, lake, small_data):
    for _ in range(2):
        run("load {}/incoming " + STORE_ARGS)
    run("publish --database from_commands " + STORE_ARGS)
    with connect(small_data) as connection:
        assert_same_result(
            spark.table("from_commands.gold_rides_summary"),
            connection,
            GOLD_FROM_RAW_TRIPS,
        )

    run("repair-month 2024-01 " + STORE_ARGS)
    run("compact --database from_commands " + STORE_ARGS)
    assert collect_tuples(
        build_gold(spark.table("from_commands.silver_rides"))
    ) == collect_tuples(lake.gold.read())
    assert "weighted_avg_fare" in run("export-feed --output {}/feed " + STORE_ARGS)


def test_streaming_from_bronze_matches_gold_rebuild(run, lake):
    assert "loaded" in run(
        "intake {}/incoming --bronze {}/bronze --quarantine {}/quarantine"
    )
    run("watch {}/bronze --checkpoint {}/checkpoint " + STORE_ARGS)
    streamed_rows = collect_tuples(lake.gold.read())
    run("rebuild-gold " + STORE_ARGS)
    assert collect_tuples(lake.gold.read()) == streamed_rows != []


def test_retract_removes_batch_from_silver_and_gold(spark, run, lake):
    run("load {}/incoming --keep-batch --quarantine {}/quarantine " + STORE_ARGS)
    batches = collect_tuples(
        spark.read.parquet(str(lake.silver.path)).select("batch_id").distinct()
    )
    run(f"retract {batches[0][0]} " + STORE_ARGS)
    assert (
        collect_tuples(
            spark.read.parquet(str(lake.silver.path)).select("batch_id").distinct()
        )
        == batches[1:]
    )
    assert collect_tuples(lake.gold.read()) == collect_tuples(
        build_gold(lake.silver.read())
    )


def test_explore_logs_row_counts(run, caplog):
    assert "running_avg_fare" in run(
        "explore {}/incoming --trips {}/wide --hotspots {}/hotspots --fraction 0.5"
    )
    assert "of 2500 raw rows" in caplog.text


def test_train_evaluate_and_predict_end_to_end(spark, run, tmp_path):
    input_args = "fare --input {}/trips.parquet "
    model_args = "--model {}/models/fare/small "
    train_args = (
        "--algorithm rf --rf-trees 2 --rf-max-depth 3 --train-fraction 0.6 --seed 7"
    )
    assert "test_baseline" in run(
        "train " + input_args + "--model-root {}/models --run-id small " + train_args
    )
    run_record_df = read_run_record(spark, tmp_path / "models/fare/small")
    assert collect_tuples(
        run_record_df,
        "hyperparameters.trees",
        "hyperparameters.seed",
        "split.fractions.train",
    ) == [(2, 7, 0.6)]
    assert "mape_percent" in run("evaluate " + input_args + model_args)
    assert "scored_trips" in run(
        "predict " + input_args + model_args + "--output {}/scored --by-month"
    )
    run("predict " + input_args + model_args + "--output {}/scored", status=1)


def test_predict_loads_model_from_registry(spark, run, tmp_path):
    flat_fare_model = {
        "model_path": "flat",
        "target_alias": "fare",
        "intercept": 12.0,
        "coefficients": [0.0] * 17,
    }
    table(spark, SAVED_MODELS, [flat_fare_model]).write.parquet(
        str(tmp_path / "registry")
    )
    run(
        "predict fare --input {}/trips.parquet --model flat --registry {}/registry --output {}/scored"
    )
    assert set(
        collect_tuples(spark.read.parquet(str(tmp_path / "scored")), "prediction")
    ) == {(12.0,)}


def test_failed_command_logs_error_and_exits_with_status_1(run, caplog):
    run("load {}/nowhere " + STORE_ARGS, status=1)
    assert "nowhere" in caplog.text
    with pytest.raises(SystemExit):
        run("load " + STORE_ARGS)
