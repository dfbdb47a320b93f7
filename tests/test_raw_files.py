"""Test ingestion of inconsistent and corrupt raw files. All file corruption here is synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.rows import list_data_files, raw_row, write_raw_file, collect_tuples
from tripmesh.plans.bronze import ingest_to_bronze
from tripmesh.schemas import RAW_TRIPS
from tripmesh.sources.inspection import inspect_files, list_files
from tripmesh.sources.paths import StoragePath
from tripmesh.sources.raw import read_raw


@pytest.fixture
def incoming(tmp_path):
    folder = tmp_path / "in coming"
    folder.mkdir()
    return folder


def corrupt_parquet_page(path, row_group):
    """Corrupt one data page, leaving the footer readable."""
    with path.open("r+b") as file:
        file.seek(
            pq.read_metadata(path).row_group(row_group).column(0).data_page_offset
        )
        file.write(b"\xff" * 16)
    return path


def test_read_raw_resolves_schema_per_file(spark, incoming):
    write_raw_file(incoming / "plain.parquet", raw_row(tip_amt=1.5))
    drifted_row = raw_row(batch_id=2, passenger_count=3.0, fare_amt=7)
    write_raw_file(
        incoming / "b/é [1]+%.parquet",
        {name.upper(): drifted_row[name] for name in reversed(drifted_row)},
    )
    for ignored_path in (
        "_hidden.parquet",
        ".hidden.parquet",
        "upper.PARQUET",
        "half.parquet.tmp",
        "_work/trips.parquet",
    ):
        write_raw_file(incoming / ignored_path, raw_row(batch_id=9))

    raw_df = read_raw(spark, incoming)
    assert raw_df.dtypes == list(RAW_TRIPS.items())
    assert collect_tuples(
        raw_df, "batch_id", "passenger_count", "fare_amt", "tip_amt"
    ) == [(1, 1, 10.0, 1.5), (2, 3, 7.0, None)]


def test_read_raw_accepts_all_null_column_and_rejects_incompatible_type(
    spark, incoming
):
    write_raw_file(incoming / "no-fares.parquet", raw_row(fare_amt=None))
    assert collect_tuples(read_raw(spark, incoming), "batch_id", "fare_amt") == [
        (1, None)
    ]
    write_raw_file(incoming / "lists.parquet", raw_row(fare_amt=[10.0]))
    with pytest.raises(ValueError, match="holds fare_amt as array<double>"):
        read_raw(spark, incoming)


def test_chunked_inspection_covers_every_row_group(spark, incoming):
    write_raw_file(incoming / "sound.parquet", *[raw_row()] * 5, row_group_size=1)
    for row_group in range(5):
        corrupt_parquet_page(
            write_raw_file(
                incoming / f"rotten-{row_group}.parquet",
                *[raw_row()] * 5,
                row_group_size=1,
            ),
            row_group,
        )
    root = StoragePath(spark, incoming)
    for chunk_bytes in (500, 5000):
        files_df = inspect_files(
            list_files(root), root, decode_rows=True, piece_bytes=chunk_bytes
        )
        assert [
            error is None
            for _, error in collect_tuples(files_df, "source_file", "fault")
        ] == [False] * 5 + [True]


def test_read_raw_returns_no_rows_for_empty_folder(spark, incoming):
    assert read_raw(spark, incoming, allow_empty=True).count() == 0


def test_missing_required_columns_error_includes_file_name(spark, incoming):
    write_raw_file(incoming / "good.parquet", raw_row())
    write_raw_file(
        incoming / "narrow.parquet",
        {name: value for name, value in raw_row().items() if "end_" not in name},
    )
    with pytest.raises(
        ValueError, match="narrow.parquet: lacks required columns: end_lat, end_lon"
    ):
        read_raw(spark, incoming)


def test_ingestion_quarantines_corrupt_files_and_loads_valid_files(
    spark, incoming, tmp_path
):
    write_raw_file(
        incoming / "good é+.parquet", raw_row(), raw_row(), raw_row(passenger_count=0)
    )
    write_raw_file(incoming / "no-rows.parquet")
    (incoming / "empty.parquet").touch()
    truncated_file = write_raw_file(incoming / "cut.parquet", raw_row())
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    corrupt_file = corrupt_parquet_page(
        write_raw_file(
            incoming / "rotten.parquet", raw_row(), raw_row(), row_group_size=1
        ),
        row_group=1,
    )
    source_files = list_data_files(incoming)

    report_df = ingest_to_bronze(
        spark, incoming, tmp_path / "bronze", tmp_path / "quarantine"
    )
    assert collect_tuples(report_df, "source_file", "outcome", "rows_loaded") == [
        ("cut.parquet", "quarantined", 0),
        ("empty.parquet", "quarantined", 0),
        ("good é+.parquet", "loaded", 3),
        ("no-rows.parquet", "loaded", 0),
        ("rotten.parquet", "quarantined", 0),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "bronze")), "passenger_count"
    ) == [(0,), (1,), (1,)]
    quarantined = {
        file.name: file.read_bytes()
        for file in (tmp_path / "quarantine/files").rglob("*.parquet")
    }
    assert quarantined == {
        "cut.parquet": truncated_file.read_bytes(),
        "empty.parquet": b"",
        "rotten.parquet": corrupt_file.read_bytes(),
    }
    errors = dict(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "quarantine/faults")),
            "source_file",
            "fault",
        )
    )
    assert errors.keys() == quarantined.keys() and all(errors.values())
    assert list_data_files(incoming) == source_files


def test_incremental_ingestion_loads_only_new_and_redelivered_files(
    spark, incoming, tmp_path
):
    def run_ingestion():
        report_df = ingest_to_bronze(
            spark, incoming, tmp_path / "bronze", tmp_path / "quarantine"
        )
        return collect_tuples(report_df, "source_file", "outcome")

    write_raw_file(incoming / "first.parquet", raw_row())
    (incoming / "second.parquet").write_bytes(b"PAR1")
    assert run_ingestion() == [
        ("first.parquet", "loaded"),
        ("second.parquet", "quarantined"),
    ]
    write_raw_file(incoming / "second.parquet", raw_row(batch_id=2))
    assert run_ingestion() == [("second.parquet", "loaded")]
    assert run_ingestion() == []
    assert collect_tuples(spark.read.parquet(str(tmp_path / "bronze")), "batch_id") == [
        (1,),
        (2,),
    ]


def test_bronze_preserves_extra_columns_and_rejects_lossy_casts(
    spark, incoming, tmp_path
):
    write_raw_file(
        incoming / "wide.parquet",
        raw_row(passenger_count=2.0, **{"Vendor.Name": "é", "stops": [1, 2]}),
    )
    write_raw_file(
        incoming / "halves.parquet",
        raw_row(passenger_count=0.5),
        raw_row(passenger_count=1.9),
    )
    report_df = ingest_to_bronze(
        spark, incoming, tmp_path / "bronze", tmp_path / "quarantine"
    )
    assert (
        "passenger_count that does not fit"
        in dict(collect_tuples(report_df, "source_file", "fault"))["halves.parquet"]
    )
    ((passenger_count, other_columns),) = collect_tuples(
        spark.read.parquet(str(tmp_path / "bronze")), "passenger_count", "other_columns"
    )
    assert (passenger_count, json.loads(other_columns)) == (
        2,
        {"Vendor.Name": "é", "stops": [1, 2]},
    )


def test_ingestion_limits_files_per_commit(spark, incoming, tmp_path):
    for batch_id in range(12):
        write_raw_file(
            incoming / f"{batch_id % 3}/deep/{batch_id}.parquet",
            raw_row(batch_id=batch_id),
        )
    report_df = ingest_to_bronze(
        spark,
        incoming,
        tmp_path / "bronze",
        tmp_path / "quarantine",
        files_per_commit=5,
    )
    assert collect_tuples(report_df, "rows_loaded") == [(1,)] * 12
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "bronze")), "batch_id"
    ) == list(zip(range(12)))
    assert len(list((tmp_path / "bronze/_commits/applied").iterdir())) == 3
