"""The incremental load: raw rows are cleaned into Silver, and their totals are merged into Gold.

A load commits its trips to Silver together with their cell-hour totals and a mark that these are waiting.
Gold is then brought up to date from whatever is waiting, and names the loads it has taken in. So a load
can stop at any point or run twice without losing or doubling a trip, and its cost depends on its own
size and Gold's, never on Silver's. Trips are taken out the same way, with negative totals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.operators.enrichment import repartition_by_day, silver_rows
from tripmesh.operators.gold import (
    diff_totals,
    aggregate_with_value_counts,
    merge_totals_with_counts,
    with_averages,
    with_value_counts,
)
from tripmesh.plans.files import (
    FILES_PER_COMMIT,
    FileBatch,
    Quarantine,
    iter_new_file_batches,
)
from tripmesh.plans.upsert import unseen_trips
from tripmesh.schemas import COUNTED_TOTALS, GOLD, MONTH_COLUMNS, VALUE_COUNTS
from tripmesh.session import run_concurrently
from tripmesh.sources.catalog import TripCatalog
from tripmesh.sources.commits import get_ledger_folder
from tripmesh.sources.parquet import read_back, write_parquet
from tripmesh.sources.paths import Location, StoragePath, generate_unique_name
from tripmesh.sources.raw import require_valid_files
from tripmesh.sources.scratch import materialise
from tripmesh.sources.silver import Month, SilverTable
from tripmesh.sources.snapshots import Snapshot, SnapshotTable
from tripmesh.validation import require_non_blank

# Silver's ledgers: markers for commits pending and already merged into Gold, and the batch ids loaded so far.
_WAITING = "waiting"
_MERGED = "merged"
_BATCHES = "batches"

_log = logging.getLogger(__name__)


class TripLake:
    """Keeps Silver, Gold and an optional catalog in sync."""

    def __init__(
        self,
        spark: SparkSession,
        silver_path: Location,
        gold_path: Location,
        keep_batch: bool = False,
        catalog: TripCatalog | None = None,
    ) -> None:
        require_non_blank(silver_path=silver_path, gold_path=gold_path)
        self.spark = spark
        self.silver = SilverTable(spark, silver_path, keep_batch)
        self.gold = SnapshotTable(spark, gold_path, GOLD)
        self.catalog = catalog

    def load_files(
        self,
        path: Location,
        skip_known_trips: bool = False,
        quarantine: Quarantine | None = None,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> None:
        """Load the raw files at ``path`` that no earlier call or stream has loaded, reading each with its own schema.

        Invalid files go to ``quarantine``. Without one, an invalid file fails its whole commit with an error naming it.
        """
        require_non_blank(path=path)
        decode_rows = quarantine is not None
        for file_batch in iter_new_file_batches(
            self.silver, path, decode_rows, files_per_commit=files_per_commit
        ):
            if quarantine is None:
                require_valid_files(file_batch.faulty().files, file_batch.root)
            else:
                quarantine.set_aside(file_batch)
            self.append_to_silver(
                file_batch.rows(), generate_unique_name(), skip_known_trips, file_batch
            )
        self.merge_into_gold()

    def load(
        self,
        raw: DataFrame,
        load_id: str,
        skip_known_trips: bool = False,
        files: FileBatch | None = None,
        concurrent_jobs: Sequence[Callable[[], object]] = (),
    ) -> None:
        """Load raw rows into Silver and Gold. For an existing ``load_id``, only the remaining steps run."""
        self.append_to_silver(raw, load_id, skip_known_trips, files, concurrent_jobs)
        self.merge_into_gold()

    def append_to_silver(
        self,
        raw: DataFrame,
        load_id: str,
        skip_known_trips: bool = False,
        files: FileBatch | None = None,
        concurrent_jobs: Sequence[Callable[[], object]] = (),
    ) -> None:
        """Append trips to Silver and record their ``files`` (the first phase of a load).

        Duplicate trips are kept unless ``skip_known_trips`` is set. ``concurrent_jobs`` must be idempotent. They run
        while the trips are written, and the load is committed only after all of them succeed.
        """
        if self.silver.has_commit(load_id):
            _log.info("load %s is in Silver already", load_id)
            run_concurrently(self.spark, call, concurrent_jobs)
            return

        def stage_trips(staging: StoragePath) -> None:
            if skip_known_trips:
                with unseen_trips(self.silver, raw) as trips:
                    self._stage(trips, staging, load_id)
            else:
                self._stage(silver_rows(raw), staging, load_id)

        writers = [stage_trips] if files is None else [stage_trips, files.record_in]
        with self._change(load_id) as staging:
            run_concurrently(
                self.spark,
                call,
                [*(partial(writer, staging) for writer in writers), *concurrent_jobs],
            )
        _log.info("load %s is in Silver", load_id)

    def append_new_batches(self, raw: DataFrame, delivered: DataFrame) -> None:
        """Like :meth:`append_to_silver`, but only for ``delivered`` batch ids that no earlier call has loaded."""
        load_id = generate_unique_name()
        new_batches = (
            delivered.select("batch_id")
            .distinct()
            .join(self.loaded_batches(), "batch_id", "left_anti")
        )
        if new_batches.isEmpty():
            _log.info("all delivered batches are in Silver already")
            return
        with self._change(load_id) as staging:
            ledger = get_ledger_folder(staging, _BATCHES)
            write_parquet(new_batches, ledger)
            # Read the ids back from Parquet so Spark has size statistics to decide whether to broadcast them.
            self._stage(
                silver_rows(
                    raw.join(read_back(new_batches, ledger), "batch_id", "left_semi")
                ),
                staging,
                load_id,
            )

    def loaded_batches(self) -> DataFrame:
        """Return the batch ids loaded by :meth:`append_new_batches`, including batches with no clean trips."""
        return self.silver.read_ledger(_BATCHES, {"batch_id": "bigint"})

    def merge_into_gold(self) -> None:
        """Merge the totals of all pending Silver loads into Gold (the second phase of a load)."""
        pending = self._waiting()
        snapshot = self.gold.current()
        if unmerged := sorted(pending - snapshot.loads):
            self._publish(
                self._merged(snapshot, self.silver.read_changes(unmerged)),
                snapshot,
                pending,
            )
            _log.info(
                "Gold version %d takes in %s", snapshot.version + 1, ", ".join(unmerged)
            )
        self._finish(pending)

    def merge_backlog(self, trips: DataFrame) -> DataFrame:
        """Backfill Gold with Silver trips that were not part of any load, and return the new totals with their changes.

        This is not idempotent: unlike a load, a backlog has no id, so every successful call adds it again.
        """
        snapshot = self.gold.current()
        previous_totals = materialise(self.gold.read(snapshot))
        self._publish(
            self._merged(snapshot, aggregate_with_value_counts(trips)),
            snapshot,
            snapshot.loads,
        )
        self.update_catalog()
        return diff_totals(previous_totals, self.gold.read())

    def adopt_totals(self, totals: DataFrame) -> None:
        """Bootstrap Gold from a legacy system's totals."""
        snapshot = self.gold.current()
        if snapshot.path is not None:
            raise FileExistsError(f"{self.gold.path} holds a summary already")
        self._publish(with_value_counts(totals), snapshot)
        self.update_catalog()

    def rebuild_gold(self, trips: DataFrame | None = None) -> None:
        """Recompute Gold from all of Silver, or from a copy of Silver passed as ``trips``."""
        pending = self._waiting()
        snapshot = self.gold.current()
        self._publish(
            aggregate_with_value_counts(self.silver.read() if trips is None else trips),
            snapshot,
            pending,
        )
        self._finish(pending)

    def drop_replayed_rows(self, month: Month) -> None:
        """Deduplicate one month partition by trip id, and subtract the removed duplicates from Gold.

        The difference is merged into Gold as a load with negative totals, so no other month is read.
        """
        if files := self.silver.files(month):
            self._rewrite(
                files,
                repartition_by_day(
                    self.silver.read_files(files).dropDuplicates(["trip_id"])
                ),
            )
        self.merge_into_gold()

    def retract_batches(self, batches: DataFrame) -> None:
        """Delete all trips with the given ``batch_id`` values from Silver and Gold. Silver must keep batch ids.

        Only the affected files are rewritten, one month at a time, and Gold is adjusted by the deleted trips' totals.
        Null, duplicate and unknown ids are ignored, so a retraction is safe to rerun at any point. The batches and
        their files stay marked as loaded, so a later load does not re-ingest them.
        """
        if "batch_id" not in self.silver.schema:
            raise ValueError(
                "batches can only be retracted from a Silver that keeps batch ids"
            )
        retracted_ids = materialise(batches.select("batch_id").dropna().distinct())
        trips_with_file = self.silver.read_months(self.silver.months()).withColumn(
            "file", F.input_file_name()
        )
        file_name = F.url_decode(
            F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
        )
        affected_files = (
            trips_with_file.join(retracted_ids, "batch_id", "semi")
            .groupBy(*MONTH_COLUMNS)
            .agg(F.collect_set(file_name))
        )
        for year, month, file_names in affected_files.collect():
            files = [
                f"{Month(year, month).folder}/{file_name}" for file_name in file_names
            ]
            self._rewrite(
                files,
                self.silver.read_files(files).join(retracted_ids, "batch_id", "anti"),
            )
        self.merge_into_gold()

    def update_catalog(self) -> None:
        """Register new Silver partitions and the current Gold snapshot in the catalog, if one is configured."""
        if self.catalog is not None:
            self.catalog.register_new_months(self.silver)
            self.catalog.publish_gold(self.gold)

    @contextmanager
    def _change(
        self, load_id: str, retire: Collection[str] = ()
    ) -> Iterator[StoragePath]:
        """Open a Silver commit and mark it as pending a merge into Gold."""
        with self.silver.commit(load_id, retire) as staging:
            yield staging
            (get_ledger_folder(staging, _WAITING) / load_id).make_folder()

    def _stage(self, trips: DataFrame, staging: StoragePath, load_id: str) -> None:
        self.silver.stage(trips.select(*self.silver.schema), staging, load_id)

    def _rewrite(self, files: Collection[str], remaining_trips: DataFrame) -> None:
        load_id = generate_unique_name()
        with self._change(load_id, retire=files) as staging:
            self.silver.stage(remaining_trips, staging, load_id, instead_of=files)

    def _merged(self, snapshot: Snapshot, delta_totals: DataFrame) -> DataFrame:
        return merge_totals_with_counts(
            self.gold.read(snapshot, COUNTED_TOTALS), delta_totals
        )

    def _publish(
        self, totals: DataFrame, snapshot: Snapshot, load_ids: Collection[str] = ()
    ) -> None:
        self.gold.publish(with_averages(totals, also=VALUE_COUNTS), snapshot, load_ids)

    def _waiting(self) -> set[str]:
        self.silver.recover()
        return {
            entry.name
            for entry in get_ledger_folder(self.silver.path, _WAITING).entries()
        }

    def _finish(self, load_ids: Collection[str]) -> None:
        pending_folder, merged_folder = (
            get_ledger_folder(self.silver.path, ledger)
            for ledger in (_WAITING, _MERGED)
        )
        for load_id in load_ids:
            (pending_folder / load_id).move_to(merged_folder / load_id)
        self.update_catalog()
