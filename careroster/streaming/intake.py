"""Streaming ingestion of delivered files."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from careroster.plans.intake.store import IntakeStore
from careroster.profiles import PROFILES, Profile
from careroster.sources.deliveries import DELIVERIES_TABLE
from careroster.sources.tables import InputFolder, Source
from careroster.streaming.runner import StreamOptions, open_streams, run_stream
from careroster.workspace import resolve_output_folder


def stream_file_intake(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load each arriving file into its table or the quarantine, and return daily intake counts.

    The streaming source skips empty files in a watched folder, so they are ingested from a
    directory listing once a minute while the stream runs, and again when it ends.
    """
    folder = f"{resolve_output_folder(spark, 'streams', output_dir)}/file_intake"
    store = IntakeStore(spark, folder, profiles)
    streams = open_streams(spark, source, pace)
    write_lock = threading.Lock()

    def load_batch(files: DataFrame, label: str) -> None:
        with write_lock:
            store.load(files, label)

    def load_empty_files() -> None:
        if isinstance(streams, InputFolder) and streams.has_loose_files():
            load_batch(
                InputFolder(spark, streams.path)[DELIVERIES_TABLE].where(
                    col("length") == 0
                ),
                "empty",
            )

    run_stream(
        streams[DELIVERIES_TABLE],
        folder,
        load_batch,
        pace,
        now_and_then=load_empty_files,
    )
    return summarize_daily_intake(store.ledger())


def summarize_daily_intake(ledger: DataFrame) -> DataFrame:
    """Count files and records per facility, kind and day."""
    return ledger.groupBy(
        "facility", "kind", to_date("received_at").alias("received_on")
    ).agg(
        count("*").alias("files"),
        count_if(col("outcome") == "rejected").alias("rejected_files"),
        F.sum("good_records").alias("good_records"),
        F.sum("bad_records").alias("bad_records"),
    )
