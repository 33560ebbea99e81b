"""Streaming jobs over diagnosis entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    struct,
    to_date,
    unix_date,
    when,
)

from careroster.functions.codes import code_count, split_codes
from careroster.functions.dates import hours_between
from careroster.functions.logic import any_of, is_true
from careroster.layouts import PATIENT
from careroster.operators.frames import union_all
from careroster.operators.programs import (
    PROGRAMS,
    match_codes,
    filter_listed_codes,
    with_qualifying_programs,
)
from careroster.sources.storage import KeyedTable
from careroster.sources.tables import (
    Source,
    get_ccm_codes,
    load_code_lists_with_rules,
    filter_valid_mrns,
    open_tables,
    patient_codes,
)
from careroster.streaming.runner import (
    StreamOptions,
    upsert_stream,
    open_streams,
    partition_for_state,
    run_stream,
)
from careroster.workspace import resolve_output_folder


def stream_program_qualification(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each qualified patient's programs and device as diagnoses arrive."""
    folder = (
        f"{resolve_output_folder(spark, 'streams', output_dir)}/program_qualification"
    )
    code_lists = load_code_lists_with_rules(open_tables(spark, source))
    matches = match_codes(
        patient_codes(open_streams(spark, source, pace)), code_lists, PATIENT
    )
    qualified = with_qualifying_programs(
        matches.where(any_of(program.is_met() for program in PROGRAMS))
    ).select(
        *PATIENT,
        *(code_count(program.codes).alias(program.count) for program in PROGRAMS),
        *(program.label for program in PROGRAMS),
        "rule.rpm_device",
    )
    return upsert_stream(qualified, folder, PATIENT, pace)


def stream_diagnosis_volume(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    late_after_hours: int = 168,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count rows, distinct entries, duplicates and late entries per facility and charting day.

    Deduplication state tracks which entries have arrived, and which have arrived on time. Only the
    first occurrence of each adds to a day's entry counts, so an on-time row that follows a late
    duplicate reclassifies the entry as on time. Each row is shuffled once, then exploded into its
    markers in the task that holds the entry's state. Each batch upserts only the days it changed.
    """
    folder = (
        f"{resolve_output_folder(spark, 'streams', output_dir)}/daily_diagnosis_volume"
    )
    diagnoses = open_streams(spark, source, pace)["patient_diagnoses"].dropna(
        subset="noted_at"
    )
    is_late = hours_between("noted_at", "loaded_at") > late_after_hours
    entry_keys = [*PATIENT, "code", "noted_at"]
    arrivals = partition_for_state(
        diagnoses.select(*entry_keys, is_late.alias("late")), entry_keys, folder
    )
    marker_types = when(col("late"), lit(["at_all"])).otherwise(
        lit(["at_all", "in_time"])
    )
    markers = arrivals.select(*entry_keys, explode(marker_types).alias("seen"))
    events = union_all(
        [markers.dropDuplicates(), diagnoses.select("facility", "noted_at")]
    )

    row_count = count_if(isnull("seen"))
    entry_count = count_if(col("seen") == "at_all")
    daily_counts = events.groupBy(
        "facility", to_date("noted_at").alias("noted_on")
    ).agg(
        row_count.alias("row_count"),
        entry_count.alias("entries"),
        (row_count - entry_count).alias("repeats"),
        (entry_count - count_if(col("seen") == "in_time")).alias("late_entries"),
    )
    return upsert_stream(
        daily_counts, folder, ["facility", "noted_on"], pace, partitioned=True
    )


def stream_care_episodes(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    gap_days: int = 30,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each patient's chronic diagnoses into episodes separated by inactivity gaps.

    The stream aggregates rows into tumbling periods of `gap_days`: a period is too short to
    contain a gap that ends an episode, and a late row updates only its own period. Each batch then
    recomputes episodes only for patients whose summaries changed, so a late row may merge two
    episodes.
    """
    folder = f"{resolve_output_folder(spark, 'streams', output_dir)}/care_episodes"
    diagnoses = open_streams(spark, source, pace)["patient_diagnoses"].dropna(
        subset="noted_at"
    )
    # Exploding yields one row per chronic code. Multi-code cells are therefore aggregated
    # separately, so the source row count can be derived from the exploded row count.
    codes = filter_valid_mrns(diagnoses).select(
        *PATIENT,
        "noted_at",
        col("noted_at").alias("last_noted_at"),
        floor(unix_date(to_date("noted_at")) / gap_days).alias("period"),
        when(col("code").contains(","), col("code")).alias("cell"),
        explode(array_distinct(split_codes("code"))).alias("code"),
    )
    codes_per_row = when(isnull("cell"), 1).otherwise(size(collect_set("code")))
    keys = [*PATIENT, "period", "cell"]
    chronic = filter_listed_codes(codes, get_ccm_codes(open_tables(spark, source)))
    summaries = _summarize_diagnoses(
        chronic, keys, (count("*") / codes_per_row).cast("bigint")
    )
    period_table = KeyedTable(spark, f"{folder}/periods", keys)
    patient_table = KeyedTable(spark, f"{folder}/table", PATIENT)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        changed_keys = period_table.upsert(batch, label).select(*PATIENT)
        episodes_df = episodes(
            period_table.read().join(changed_keys, PATIENT, "left_semi"), gap_days
        )
        episode_list = collect_list(struct(*episodes_df.drop(*PATIENT).columns)).alias(
            "episodes"
        )
        patient_table.upsert(episodes_df.groupBy(*PATIENT).agg(episode_list), label)

    run_stream(summaries, folder, upsert_batch, pace)
    return patient_table.read().select(*PATIENT, inline("episodes"))


def episodes(summaries: DataFrame, gap_days: int) -> DataFrame:
    """Merge period summaries into episodes. Windows run over one row per patient and period."""
    codes = summaries.select("*", posexplode("codes").alias("place", "code"))
    periods = _summarize_diagnoses(
        codes, [*PATIENT, "period"], F.sum(when(col("place") == 0, col("rows")))
    )

    window = Window.partitionBy(*PATIENT).orderBy("period")
    sessionized = (
        periods.withColumn("previous", lag("last_noted_at").over(window))
        .withColumn(
            "breaks", is_true(hours_between("previous", "noted_at") > 24 * gap_days)
        )
        .withColumn("episode", count_if("breaks").over(window))
    )
    return (
        sessionized.groupBy(*PATIENT, "episode")
        .agg(
            to_date(F.min("noted_at")).alias("started_on"),
            to_date(F.max("last_noted_at")).alias("ended_on"),
            F.sum("rows").alias("row_count"),
            code_count(array_distinct(flatten(collect_list("codes")))).alias(
                "ccm_count"
            ),
        )
        .drop("episode")
    )


def _summarize_diagnoses(
    codes: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    return codes.groupBy(*keys).agg(
        F.min("noted_at").alias("noted_at"),
        F.max("last_noted_at").alias("last_noted_at"),
        collect_set("code").alias("codes"),
        row_count.alias("rows"),
    )
