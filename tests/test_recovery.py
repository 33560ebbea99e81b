"""Interrupted, restarted and repeated jobs produce the same result as a single run."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from careroster import Gate, MissingInputError, RunSettings
from careroster.catalog import jobs
from careroster.plans.intake import imports, merges
from careroster.plans.intake.store import IntakeStore
from careroster.plans.screening.enrollments import upsert_enrollments
from careroster.plans.screening.publish import EnrollmentTable, screen_all_facilities
from careroster.profiles import NAMED_SITE, PAYER_ONLY, PROFILES
from careroster.sources.storage import KeyedTable
from careroster.sources.tables import InputFolder
from tests.support import (
    add_rows,
    assert_matches_sql,
    to_multiset,
    write_delivery,
    make_export_row,
    list_committed_parts,
    stopped_at,
    write_tables,
)


def test_publishing_resumes_from_unfinished_facility(spark, awkward_dir, tmp_path):
    def run(**options):
        return screen_all_facilities(
            spark, awkward_dir, output_dir=str(tmp_path), **options
        )

    with stopped_at("/named_site/"):
        run()
    published = {
        row.facility for row in EnrollmentTable(spark, str(tmp_path)).read().collect()
    }
    assert published == {profile.name for profile in PROFILES} - {"named_site"}

    for _ in range(2):
        assert_matches_sql(run(), "screen_all_facilities", awkward_dir)
        assert len(list_committed_parts(tmp_path)) == len(PROFILES)

    updated_df = run(profiles=[PAYER_ONLY], settings=RunSettings(date(2024, 2, 29)))
    assert set(updated_df.select("facility", "enrollment_date").collect()) == {
        (profile.name, "2024-02-29" if profile == PAYER_ONLY else "2024-01-31")
        for profile in PROFILES
    }
    reject_all_profile = replace(PAYER_ONLY, site=Gate("mrn", one_of=("nobody",)))
    republished_df = run(
        profiles=[reject_all_profile],
        settings=RunSettings(date(2024, 2, 29)),
        republish=True,
    )
    assert to_multiset(republished_df) == to_multiset(
        updated_df.where("facility <> 'payer_only'")
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_publishing_deduplicates_against_rejected_rows_and_keeps_full_code_lists(
    spark, tmp_path, request, hot_keys
):
    if hot_keys:
        request.getfixturevalue("salted")
    # The patients and their codes are synthetic test data.
    visits = [
        ("away", "Annex"),
        ("away", None),
        ("busy", None),
        ("busy", "Annex"),
        ("calm", None),
    ]
    visits += [(None, None), (" ", None), ("uncoded", None)]
    extra_codes = [f"Z{number}" for number in range(10, 40)]
    diagnoses = [
        ("busy", code) for code in [*extra_codes, "I10", "I10, E11.9", None, ","] * 2
    ]
    diagnoses += [
        (mrn, "I10") for mrn in ("away", "calm", "calm", None, " ", "unknown")
    ]
    base_row = {"facility": NAMED_SITE.name}
    input_dir = write_tables(
        tmp_path,
        roster_named_site=[
            make_export_row(
                NAMED_SITE, row_id, mrn=mrn, city="Ely", appointment_facility_name=site
            )
            for row_id, (mrn, site) in enumerate(visits)
        ],
        patient_diagnoses=[
            base_row | {"mrn": mrn, "code": code} for mrn, code in diagnoses
        ],
        ccm_codes=[{"diagnoses": "I10"}, {"diagnoses": "Z10"}],
        rpm_codes=[base_row | {"diagnoses": "I10"}],
    )
    published_df = screen_all_facilities(spark, input_dir, profiles=[NAMED_SITE])
    actual_df = published_df.select(
        "mrn", "city", "combined_diagnoses", "ccm_qualified"
    )
    assert sorted(actual_df.collect()) == [
        ("busy", "Ely", ", ".join(["E11.9", "I10", *extra_codes]), "CCM"),
        ("calm", "Ely", "I10", None),
    ]
    assert_matches_sql(published_df, "screen_all_facilities", input_dir)


def test_publishing_writes_nothing_if_any_facility_input_is_missing(
    spark, awkward_dir, tmp_path
):
    profiles = [PAYER_ONLY, replace(PAYER_ONLY, name="new_clinic")]
    with pytest.raises(MissingInputError, match="roster_new_clinic"):
        screen_all_facilities(
            spark, awkward_dir, output_dir=str(tmp_path), profiles=profiles
        )
    assert list(tmp_path.iterdir()) == []


def test_monthly_upserts_are_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    def run(**options):
        return upsert_enrollments(
            spark, awkward_dir, output_dir=str(tmp_path), **options
        )

    assert {
        row.enrollment_date for row in run(through=date(2023, 1, 15)).collect()
    } == {date(2023, 1, 31)}
    with stopped_at("2023-07-01"):
        run()
    assert_matches_sql(run(), "upsert_enrollments", awkward_dir)
    committed_parts = list_committed_parts(tmp_path)
    assert_matches_sql(run(), "upsert_enrollments", awkward_dir)
    assert list_committed_parts(tmp_path) == committed_parts


def test_upsert_rejects_out_of_order_month(spark, awkward_dir, tmp_path):
    tables = dict(InputFolder(spark, awkward_dir))
    december_tables = {
        "roster_payer_only": tables["roster_payer_only"].where("month(loaded_at) = 12")
    }
    upsert_enrollments(spark, tables | december_tables, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="2023-01-01 comes after"):
        upsert_enrollments(spark, tables, output_dir=str(tmp_path))


def test_upsert_reprocesses_latest_month_and_rejects_changes_to_older_months(
    spark, tmp_path
):
    def append_roster_row(row_id, month, day, mrn):
        loaded_at = datetime(2023, month, day)
        row = make_export_row(
            PAYER_ONLY, row_id, loaded_at, mrn=mrn, secondary_insurance="A"
        )
        add_rows(input_dir, "roster_payer_only", [row])

    def run():
        enrollments_df = upsert_enrollments(
            spark, input_dir, output_dir=str(tmp_path / "output")
        )
        return {
            row.mrn: (row.enrollment_date.month, row.updates)
            for row in enrollments_df.collect()
        }

    input_dir = write_tables(tmp_path / "input")
    append_roster_row(1, 2, 1, "known")
    append_roster_row(2, 3, 2, "known")
    append_roster_row(3, 3, 2, "excluded later")
    assert run() == {"known": (2, 1), "excluded later": (3, 0)}

    append_roster_row(4, 3, 20, "late")
    exclusion = dict(
        facility="payer_only", mrn="excluded later", loaded_at=datetime(2023, 3, 21)
    )
    add_rows(input_dir, "exclusions", [exclusion])
    assert run() == {"known": (2, 1), "late": (3, 0)}

    append_roster_row(5, 2, 27, "too late")
    with pytest.raises(ValueError, match="change to the export of 2023-02-01"):
        run()


@pytest.mark.parametrize("unfinished", ["/ledger/", "/diagnoses/"])
def test_interrupted_import_resumes_without_duplicates(
    spark, awkward_dir, tmp_path, unfinished
):
    files_df = InputFolder(spark, awkward_dir)["csv_files"]
    store = IntakeStore(spark, str(tmp_path))
    imports.import_oldest_files(files_df, store, share=0.2)
    with stopped_at(unfinished):
        imports.import_oldest_files(files_df, store, share=0.6)
    assert 0 < store.ledger().count() < 40

    def resume():
        ledger_df = imports.resume_file_import(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
        assert_matches_sql(ledger_df, "resume_file_import", awkward_dir)
        return list_committed_parts(tmp_path)

    assert resume() == resume()


def test_later_duplicate_file_is_skipped_regardless_of_file_id(spark, tmp_path):
    store = IntakeStore(spark, str(tmp_path / "output"))
    for file_id in (7, 3):
        write_delivery(tmp_path, "payer_only", "exclusions", file_id, b"MRN\n1")
        imports.import_oldest_files(InputFolder(spark, tmp_path)["csv_files"], store)
    outcomes_df = store.ledger().select("file_id", "outcome")
    assert dict(outcomes_df.collect()) == {7: "loaded", 3: "skipped"}


@pytest.mark.parametrize(
    "name", ["rejection_reasons", "ingest_order", "comorbidity_pairs"]
)
def test_results_are_correct_after_losing_all_shuffle_output(
    spark, awkward_dir, salted, name
):
    result_df = jobs()[name](spark, awkward_dir)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, name, awkward_dir)


def test_roster_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        merges.merge_delivered_rosters(spark, awkward_dir, output_dir=str(tmp_path))
        for _ in range(2)
    )
    assert to_multiset(second_df.drop("action")) == to_multiset(first_df.drop("action"))
    assert Counter(row.action for row in second_df.collect()).keys() == {
        "kept",
        "unchanged",
    }


def test_diagnosis_merge_is_idempotent(spark, awkward_dir, tmp_path):
    code_lists = KeyedTable(spark, f"{tmp_path}/code_lists", ["facility", "mrn"])
    assert (
        merges.merge_delivered_diagnoses(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).count()
        > 0
    )
    merged_rows = to_multiset(code_lists.read())
    assert (
        merges.merge_delivered_diagnoses(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).count()
        == 0
    )
    assert to_multiset(code_lists.read()) == merged_rows
