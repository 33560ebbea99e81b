"""Storage for exactly-once ingestion of delivered files."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx, struct, when

from careroster import filesystem
from careroster.operators import deliveries
from careroster.operators.deliveries import FILE_KEY
from careroster.operators.frames import broadcast_if_few_rows
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import Part, StoredTable
from careroster.workspace import cached, checkpoint_frame, run_concurrently

# Small enough that a batch's file metadata can be broadcast to the tasks that read the files.
BATCH_FILES = 200_000
LEDGER_PARTS = 32

_COMPACTED = "folded"


class IntakeStore:
    """One table per file kind, plus a quarantine and a ledger, stored in `<folder>/intake`.

    Each batch is written under a unique ID and committed by a final write to the ledger. Readers
    see only committed batches, so a failure before the commit leaves the files pending and their
    records invisible, regardless of how the next run batches them.

    At `LEDGER_PARTS` parts, the ledger is compacted into the first part of a new generation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, profiles: Sequence[Profile] = PROFILES
    ):
        self.spark = spark
        self.path = f"{folder}/intake"
        self.profiles = profiles

    def ledger(self) -> DataFrame:
        """Return one row per processed file and its `outcome`: `loaded`, `skipped` or `rejected`."""
        return self._ledger().read()

    def records(self, kind: str) -> DataFrame:
        """Return the committed records of the given kind."""
        return self._committed(kind)

    def quarantine(self) -> DataFrame:
        """Return the quarantined files and records with their rejection reasons."""
        return self._committed("quarantine")

    def pending(self, files: DataFrame) -> DataFrame:
        """Return metadata for the files that are not yet in the ledger."""
        return _exclude_processed_files(files, self._finished())

    def load(
        self,
        files: DataFrame,
        name: str = "import",
        *,
        kinds: Sequence[str] = deliveries.FILE_KINDS,
        skip_resends: bool = False,
    ) -> None:
        """Load the pending files, oldest first, parsing each once.

        File selection uses only names and digests, which avoids shuffling file contents.

        Args:
            kinds: The tables to write. `files` must not contain any other kind.
            skip_resends: Whether to skip files whose content duplicates an earlier file.
        """
        processed = self._finished()
        pending = checkpoint_frame(
            deliveries.validate_file_numbers(
                _exclude_processed_files(files, processed), processed
            )
        )
        for batch_filter, count in _iter_batch_filters(pending):
            if count or processed is None:
                batch_files = files.where(batch_filter).drop("fault")
                batch_files = _join_file_metadata(
                    batch_files, pending.where(batch_filter).drop("received_at"), count
                )
                self._store(
                    self._with_outcome(batch_files, count, skip_resends), name, kinds
                )

    def _with_outcome(
        self, files: DataFrame, count: int, skip_resends: bool
    ) -> DataFrame:
        outcome = when(col("status") != "ok", "rejected")
        if skip_resends:
            digests = deliveries.with_digest(files).select(*FILE_KEY, "digest")
            files = _join_file_metadata(
                files, deliveries.mark_resends(digests, self._finished()), count
            )
            outcome = outcome.when(isnotnull("resend_of"), "skipped")
        else:
            files = deliveries.with_digest(files)
        inspected_files = deliveries.inspect_files(files, self.profiles)
        return inspected_files.withColumn("outcome", outcome.otherwise("loaded"))

    def _store(
        self, inspected_files: DataFrame, name: str, kinds: Sequence[str]
    ) -> None:
        batch_id = f"{name}.{uuid.uuid4().hex}"
        lines = deliveries.split_lines(
            inspected_files, col("outcome") == "loaded"
        ).drop("header")
        outputs = {"quarantine": deliveries.get_quarantined_lines(lines)}
        for kind in kinds:
            columns = deliveries.table_columns(kind, self.profiles)
            outputs[kind] = deliveries.good_records(lines, kind, columns)

        def write_output(table_name: str) -> None:
            table = StoredTable(self.spark, f"{self.path}/{table_name}")
            table.write_part(
                outputs[table_name], Part(0, batch_id, f"{table.path}/batch={batch_id}")
            )

        with cached(lines):
            run_concurrently(self.spark, write_output, outputs)
            receipts = deliveries.build_receipts(
                lines, "received_at", "digest", "outcome"
            )
            self._ledger_with_room().write(
                receipts.withColumn("batch", lit(batch_id)), batch_id
            )

    def _ledger(self) -> StoredTable:
        """Return the latest ledger generation with a committed part, defaulting to the first."""
        generation_paths = filesystem.glob(self.spark, f"{self.path}/ledger/*")
        newest_first = (
            StoredTable(self.spark, path) for path in reversed(generation_paths[1:])
        )
        return next(
            (table for table in newest_first if table.parts()), self._generation(1)
        )

    def _ledger_with_room(self) -> StoredTable:
        current_ledger = self._ledger()
        if len(current_ledger.parts()) < LEDGER_PARTS:
            return current_ledger
        next_ledger = self._generation(int(current_ledger.path.rsplit("/", 1)[1]) + 1)
        next_ledger.write(current_ledger.read(), _COMPACTED)
        return next_ledger

    def _generation(self, number: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/ledger/{number:06d}")

    def _finished(self) -> DataFrame | None:
        ledger = self._ledger()
        return ledger.read(parts) if (parts := ledger.parts()) else None

    def _committed(self, name: str) -> DataFrame:
        batch_ids = self._finished_batches()
        rows = self.spark.read.parquet(f"{self.path}/{name}")
        return rows.where(col("batch").isin(batch_ids)).drop("batch")

    def _finished_batches(self) -> list[str]:
        """Return committed batch IDs from ledger part labels, reading only compacted parts."""
        ledger = self._ledger()
        parts = ledger.parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        batch_ids = [part.label for part in parts if part.label != _COMPACTED]
        if compacted_parts := [part for part in parts if part.label == _COMPACTED]:
            compacted_batches = ledger.read(compacted_parts).select("batch").distinct()
            batch_ids += [batch_id for (batch_id,) in compacted_batches.collect()]
        return batch_ids


def _file() -> Column:
    """Return the file key as a struct, so joins on it are null-safe for missing file IDs."""
    return struct(*FILE_KEY).alias("_file")


def _exclude_processed_files(
    files: DataFrame, processed: DataFrame | None
) -> DataFrame:
    entries = files.select(_file(), *FILE_KEY, "received_at").dropDuplicates(["_file"])
    if processed is not None:
        entries = entries.join(processed.select(_file()), "_file", "left_anti")
    return entries.drop("_file")


def _iter_batch_filters(pending: DataFrame) -> Iterator[tuple[Column, int]]:
    """Yield a file ID range predicate and a file count for each batch, in ascending ID order.

    Predicate pushdown lets the scan skip files loaded by earlier runs.
    """
    file_id = col("file_id")
    remaining_count, min_id, max_id = pending.agg(
        F.count("*"), F.min(file_id), F.max(file_id)
    ).first()
    num_batches = math.ceil(remaining_count / BATCH_FILES)
    remaining_filter = file_id >= lit(min_id)
    if num_batches > 1:
        quantiles = [index / num_batches for index in range(1, num_batches)]
        (bounds,) = pending.agg(
            percentile_approx(file_id, quantiles, 100 * num_batches)
        ).first()
        for bound in bounds or ():
            batch_filter = remaining_filter & (file_id <= bound)
            remaining_filter = file_id > bound
            count = pending.where(batch_filter).count()
            remaining_count -= count
            yield batch_filter, count
    yield (
        remaining_filter & (file_id <= lit(max_id))
    ) | file_id.isNull(), remaining_count


def _join_file_metadata(files: DataFrame, metadata: DataFrame, count: int) -> DataFrame:
    """Inner join files to their metadata, broadcasting it if its row `count` is small enough."""
    metadata = metadata.select(
        _file(), *(name for name in metadata.columns if name not in FILE_KEY)
    )
    joined = files.withColumn("_file", _file()).join(
        broadcast_if_few_rows(metadata, count), "_file"
    )
    return joined.drop("_file")
