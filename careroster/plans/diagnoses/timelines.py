"""Program qualification over time, based on diagnosis dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    get,
    isnull,
    lead,
    least,
    lit,
    sort_array,
    stack,
    struct,
    to_date,
    when,
)

from careroster.functions.dates import strict_date
from careroster.functions.logic import any_of
from careroster.layouts import PATIENT
from careroster.operators.frames import union_all
from careroster.operators.programs import (
    PROGRAMS,
    Program,
    explode_programs,
    filter_program_codes,
)
from careroster.operators.skew import enrich_by_key
from careroster.profiles import PROFILES, Profile, filter_profiles_by_columns
from careroster.sources.tables import (
    Source,
    code_lists,
    open_tables,
    patient_codes,
    patient_rows,
)


def first_qualification_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the date and code with which each patient first qualified for each program.

    `qualified_on` is based on when codes were charted, `known_on` on when they were loaded.
    """
    tables = open_tables(spark, source)
    dated_codes = filter_program_codes(
        patient_codes(tables).dropna(subset="noted_at"), code_lists(tables)
    )
    first_occurrences = dated_codes.groupBy(
        *PATIENT, "code", *(program.marker for program in PROGRAMS)
    ).agg(F.min("noted_at").alias("noted_at"), F.min("loaded_at").alias("loaded_at"))

    def get_qualifying_event(program: Program, time_column: str) -> Column:
        event = when(
            col(program.marker), struct(col(time_column).alias("time"), "code")
        )
        return get(sort_array(collect_list(event)), program.codes_needed - 1)

    qualifications = explode_programs(
        lambda program: {
            "deciding_code": get_qualifying_event(program, "noted_at")["code"],
            "qualified_on": to_date(get_qualifying_event(program, "noted_at")["time"]),
            "known_on": to_date(get_qualifying_event(program, "loaded_at")["time"]),
        }
    )
    return (
        first_occurrences.groupBy(*PATIENT)
        .agg(qualifications)
        .dropna(subset="deciding_code")
    )


def qualification_at_visit(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    lookback_days: int = 180,
) -> DataFrame:
    """Flag each appointment where the codes charted in its lookback window qualify for a program."""
    tables = open_tables(spark, source)
    roster_df = patient_rows(
        tables, filter_profiles_by_columns(profiles, "appointment_date")
    )
    visit_date = strict_date("appointment_date").alias("visit_date")
    visits = roster_df.select("facility", "row_id", "mrn", visit_date).dropna(
        subset="visit_date"
    )

    dated_codes = filter_program_codes(
        patient_codes(tables).dropna(subset="noted_at"), code_lists(tables)
    )
    counts = count_recent_codes(visits, dated_codes, lookback_days)
    visits_with_counts = enrich_by_key(
        visits, [*PATIENT, "visit_date"], ["row_id"], lookups=[counts]
    )
    program_checks = (
        col(program.count) >= program.codes_needed for program in PROGRAMS
    )
    return visits_with_counts.withColumn("qualified", any_of(program_checks))


def count_recent_codes(
    visits: DataFrame, dated_codes: DataFrame, lookback_days: int
) -> DataFrame:
    """Count each program's distinct codes in the lookback window, per patient and `visit_date`.

    Avoids joining visits to diagnoses. A code emits +1 on the day it is charted and -1 when it
    expires or is charted again, and a running sum per patient gives the count. The input is
    deduplicated to one row per patient, listed code and day, regardless of diagnosis volume.
    """
    markers = [program.marker for program in PROGRAMS]
    code_events = dated_codes.select(
        *PATIENT, to_date("noted_at").alias("day"), "code", *markers
    )
    visit_events = visits.select(*PATIENT, col("visit_date").alias("day"))
    events = union_all([code_events, visit_events]).distinct().repartition(*PATIENT)

    next_charted_day = lead("day").over(
        Window.partitionBy(*PATIENT, "code").orderBy("day")
    )
    intervals = events.withColumn(
        "until", least(date_add("day", lookback_days), next_charted_day)
    )
    deltas = stack(lit(2), "day", lit(1), "until", lit(-1)).alias("visit_date", "step")

    running_window = Window.partitionBy(*PATIENT).orderBy("visit_date")
    counts = {
        program.count: F.sum(when(col(program.marker), col("step")).otherwise(0)).over(
            running_window
        )
        for program in PROGRAMS
    }
    running_counts = intervals.select("*", deltas).withColumns(counts)
    is_visit = isnull("code") & (col("step") == 1)
    return running_counts.where(is_visit).select(*PATIENT, "visit_date", *counts)
