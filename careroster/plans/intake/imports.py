"""Validate and load delivered CSV files, quarantining invalid files and records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

from careroster.operators import deliveries
from careroster.operators.frames import union_all
from careroster.operators.ordering import number_rows
from careroster.plans.intake.store import IntakeStore
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables
from careroster.workspace import cached, resolve_output_folder


def validate_deliveries(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Report each file's validation status and the earlier file it duplicates, if any."""
    files = deliveries.with_digest(open_tables(spark, source)["csv_files"])
    receipts = deliveries.build_receipts(
        deliveries.split_valid_files(files, profiles), "digest"
    )
    is_ok = col("status") == "ok"
    counts = {name: when(is_ok, col(name)) for name in ("good_records", "bad_records")}
    return deliveries.mark_resends(receipts.withColumns(counts)).drop(
        "digest", "file_name"
    )


def import_roster_files(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Load the roster files in a folder into one table, preserving values as raw strings.

    A file's header must exactly match its facility's. `load_position` numbers each facility's
    records in delivery order. Each run writes a new version of `<output>/imported_rosters`.
    """
    folder = f"{resolve_output_folder(spark, 'import_roster_files', output_dir)}/imported_rosters"
    files = open_tables(spark, source)["csv_files"].where(col("kind") == "roster")
    columns = deliveries.table_columns("roster", profiles)
    with cached(deliveries.split_valid_files(files, profiles)) as lines:
        StoredTable(spark, f"{folder}/quarantine").write(
            deliveries.get_quarantined_lines(lines), "import"
        )
        records = deliveries.good_records(lines, "roster", columns)
        numbered_records = with_load_position(records).select(
            *deliveries.RECORD_KEY, "load_position", *columns
        )
        return StoredTable(spark, f"{folder}/roster").write(numbered_records, "import")


def with_load_position(records: DataFrame) -> DataFrame:
    """Add a one-based `load_position` per facility, ordered by file ID and record number."""
    # The sort key also increases within a file, so a large file is split across several blocks.
    sort_key = col("file_id") + col("record_no") / (col("record_no") + 100_000)
    order_by = ["_place", "file_id", "record_no"]
    numbered_records = number_rows(
        records.withColumn("_place", sort_key), ["facility"], order_by, "load_position"
    )
    return numbered_records.drop("_place")


def import_lookup_files(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load the diagnosis and exclusion files in a folder into their tables and return the union.

    Resent files are not deduplicated. Reruns append only new files to `<output>/imported_lookups`.
    """
    kinds = ("diagnoses", "exclusions")
    folder = resolve_output_folder(spark, "import_lookup_files", output_dir)
    store = IntakeStore(spark, f"{folder}/imported_lookups")
    files = open_tables(spark, source)["csv_files"].where(col("kind").isin(*kinds))
    store.load(files, kinds=kinds)
    records = union_all(
        store.records(kind).withColumn("kind", lit(kind)) for kind in kinds
    )
    return records.select(*deliveries.RECORD_KEY, "kind", "mrn", "code")


def resume_file_import(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
    sittings: int = 2,
) -> DataFrame:
    """Import every delivery exactly once and return the ledger with stored record counts.

    The import is split into `sittings` runs. Each commits a fraction of the files, and the next
    resumes from the ledger alone, as it would after a crash. Resent files are skipped.
    """
    folder = resolve_output_folder(spark, "resume_file_import", output_dir)
    for remaining_runs in range(sittings, 0, -1):
        store = IntakeStore(spark, folder, profiles)
        import_oldest_files(
            open_tables(spark, source)["csv_files"], store, share=1 / remaining_runs
        )
    return reconcile_ledger(IntakeStore(spark, folder, profiles))


def import_oldest_files(
    files: DataFrame, store: IntakeStore, share: float = 1.0
) -> None:
    """Load roughly the fraction `share` of pending files, oldest first; the rest stay pending."""
    if share < 1:
        (cutoff_id,) = (
            store.pending(files).agg(percentile_approx("file_id", share)).first()
        )
        files = files.where(col("file_id") <= lit(cutoff_id))
    store.load(files, skip_resends=True)


def reconcile_ledger(store: IntakeStore) -> DataFrame:
    """Return each ledger entry with the number of records actually stored for its file."""
    stored_file_ids = union_all(
        store.records(kind).select("file_id") for kind in deliveries.FILE_KINDS
    )
    ledger_with_counts = store.ledger().join(
        stored_file_ids.groupBy("file_id").count(), "file_id", "left"
    )
    record_count = when(col("status") != "repeated_number", col("count"))
    stored_records = coalesce(record_count, lit(0)).alias("stored_records")
    return ledger_with_counts.select(
        "file_id", "facility", "kind", "outcome", stored_records
    )
