"""Test enrollment changes since a cutoff against the diff of two full SQL screening runs."""

from datetime import datetime

from careroster.plans.screening.rescreen import enrollment_delta
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, fetch_view_rows, write_tables

CUTOFF = datetime(2023, 3, 2)
NO_PLAN = (None, None, None)


def get_care_plans(folder):
    return {
        (row["facility"], row["mrn"]): tuple(
            row[column] for column in ("ccm_qualified", "rpm_qualified", "rpm_device")
        )
        for row in fetch_view_rows(folder, "screen_all_facilities")
    }


def test_delta_matches_diff_of_full_screening_runs(spark, awkward_dir, tmp_path):
    pre_cutoff_tables = {
        table: [row for row in rows if row.get("loaded_at", datetime.min) < CUTOFF]
        for table, rows in generate_edge_case_tables().items()
    }
    before = get_care_plans(write_tables(tmp_path, **pre_cutoff_tables))
    after = get_care_plans(awkward_dir)
    patients_by_action = {
        "enroll": after.keys() - before.keys(),
        "withdraw": before.keys() - after.keys(),
        "change": {
            patient
            for patient in before.keys() & after.keys()
            if before[patient] != after[patient]
        },
    }
    expected = [
        (*patient, action, *before.get(patient, NO_PLAN), *after.get(patient, NO_PLAN))
        for action in patients_by_action
        for patient in patients_by_action[action]
    ]
    assert all(patients_by_action.values())
    assert to_multiset(
        enrollment_delta(spark, awkward_dir, cutoff=CUTOFF.date())
    ) == to_multiset(expected)
