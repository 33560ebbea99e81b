"""Impact analysis for changes to a program's code list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from careroster.functions.codes import code_count
from careroster.layouts import PATIENT
from careroster.operators.frames import broadcast_if_few_rows, union_all
from careroster.operators.programs import CCM, RPM, match_codes, explode_programs
from careroster.sources.tables import Source, code_lists, open_tables, patient_codes
from careroster.workspace import checkpoint_frame


def code_list_impact(spark: SparkSession, source: Source) -> DataFrame:
    """For each listed code, count patients who have it, qualify, and would not qualify without it."""
    tables = open_tables(spark, source)
    lists = code_lists(tables)
    program_codes = explode_programs(
        lambda program: {
            "codes": col(program.codes),
            "to_spare": code_count(program.codes) - program.codes_needed,
        }
    )
    matches = match_codes(patient_codes(tables), lists, PATIENT).select(
        "facility", program_codes
    )
    counts = (
        matches.withColumn("code", explode("codes"))
        .groupBy("facility", "program", "code")
        .agg(
            count("*").alias("patients"),
            count_if(col("to_spare") >= 0).alias("qualified"),
            count_if(col("to_spare") == 0).alias("would_lose"),
        )
    )

    facilities = tables["patient_diagnoses"].select("facility").distinct()
    facility_names = facilities.agg(collect_list("facility")).scalar()
    ccm = lists.ccm.withColumn("names", facility_names).select(
        explode("names").alias("facility"), "code"
    )
    rpm = lists.rpm.where(array_contains(facility_names, col("facility")))
    listed_codes = union_all(
        code_list.withColumn("program", lit(program.name))
        for program, code_list in ((CCM, ccm), (RPM, rpm))
    )
    return listed_codes.join(counts, ["facility", "program", "code"], "left").fillna(0)


def grow_rpm_list(
    spark: SparkSession, source: Source, *, max_codes: int = 10
) -> DataFrame:
    """Iteratively suggest the chronic codes that would add the most patients to an RPM list.

    Runs the greedy maximum coverage algorithm for all facilities at once. Patients with identical
    chronic codes are pre-aggregated, so each iteration scans only the distinct combinations.
    """
    tables = open_tables(spark, source)
    matches = match_codes(patient_codes(tables), code_lists(tables), PATIENT)
    uncovered_codes = when(~RPM.is_met(), col(CCM.codes)).alias("codes")
    groups = checkpoint_frame(matches.groupBy("facility", uncovered_codes).count())

    baseline = groups.where(isnull("codes")).select(
        "facility", col("count").alias("at_start")
    )
    cumulative_gain = F.sum("gained").over(
        Window.partitionBy("facility").orderBy("pick")
    )
    selected = (
        greedy_set_cover(groups, max_codes).join(baseline, "facility", "left").fillna(0)
    )
    return selected.withColumn("covered", col("at_start") + cumulative_gain).drop(
        "at_start"
    )


def greedy_set_cover(groups: DataFrame, max_codes: int) -> DataFrame:
    """Greedily select up to `max_codes` codes per facility that each cover additional patients.

    `groups` holds patient counts by facility and `codes`.
    """
    selected = checkpoint_frame(_select_top_codes(groups, 1))
    max_rows = selected.count() * max_codes
    is_covered = (col("facility") == col("taken_at")) & array_contains(
        "codes", col("taken")
    )
    for iteration in range(2, max_codes + 1):
        selected_codes = selected.select(
            col("facility").alias("taken_at"), col("code").alias("taken")
        )
        uncovered = groups.join(
            broadcast_if_few_rows(selected_codes, max_rows), is_covered, "left_anti"
        )
        selected = selected.union(
            checkpoint_frame(_select_top_codes(uncovered, iteration))
        )
    return selected


def _select_top_codes(groups: DataFrame, iteration: int) -> DataFrame:
    """Return each facility's code with the most patients, breaking ties by the lowest code."""
    gains = (
        groups.select("facility", "count", explode("codes").alias("code"))
        .groupBy("facility", "code")
        .agg(F.sum("count").alias("gained"))
    )
    best = F.min(struct(-col("gained"), "code", "gained")).alias("best")
    return (
        gains.groupBy("facility")
        .agg(best)
        .select("facility", lit(iteration).alias("pick"), "best.code", "best.gained")
    )
