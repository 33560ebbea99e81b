"""Verify that the physical plans scale to large inputs."""

import re

import pytest

from careroster.catalog import jobs
from tests.support import (
    find_plan_nodes,
    get_physical_plan,
    recorded_plans,
    session_settings,
)

JOBS = jobs()


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast disabled."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


def test_diagnoses_scan_pushes_down_facility_filter_and_prunes_columns(plan):
    (scan,) = find_plan_nodes(plan("eligible_roster"), "Scan", "patient_diagnoses")
    assert "EqualTo(facility,office_visit)" in scan
    assert "ReadSchema: struct<mrn:string,facility:string,code:string>" in scan


@pytest.mark.parametrize("hot_keys", [False, True])
@pytest.mark.parametrize("name", ["eligible_roster", "flagged_roster"])
def test_screening_shuffles_roster_once(plan, request, name, hot_keys):
    if hot_keys:
        request.getfixturevalue("salted")
    (shuffle,) = find_plan_nodes(plan(name), "Exchange", "first_name")
    assert ("_salt" in shuffle) == hot_keys


def test_rejection_report_scans_large_tables_once_and_prunes_contact_columns(plan):
    plan_text = plan("rejection_reasons")
    assert len(find_plan_nodes(plan_text, "Scan", "patient_diagnoses")) == 1
    assert len(find_plan_nodes(plan_text, "Scan", "/roster_")) == 5
    assert "phone" not in plan_text


def test_publishing_all_facilities_scans_diagnoses_once(spark, plan):
    with recorded_plans(spark) as plans:
        plan("screen_all_facilities")
    assert (
        sum(len(find_plan_nodes(text, "Scan", "patient_diagnoses")) for text in plans)
        == 1
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_publishing_shuffles_diagnoses_once_and_nulls_rejected_row_details_before_shuffle(
    spark, plan, request, hot_keys
):
    if hot_keys:
        request.getfixturevalue("salted")
    with recorded_plans(spark) as plans:
        plan("screen_all_facilities")
    (diagnoses_plan,) = (
        text for text in plans if find_plan_nodes(text, "Scan", "patient_diagnoses")
    )
    assert (
        sum(
            "mrn#" in shuffle
            for shuffle in find_plan_nodes(diagnoses_plan, "Exchange", "code#")
        )
        == 1
    )

    roster_shuffles = [
        (text, shuffle)
        for text in plans
        for shuffle in find_plan_nodes(text, "Exchange", "phone#")
    ]
    assert len(roster_shuffles) == 5
    for text, shuffle in roster_shuffles:
        assert re.search(
            r"THEN null ELSE \S+ END AS home_phone#", text.partition(shuffle)[0]
        )


def test_length_audit_sums_lengths_without_collecting_lists(plan):
    assert "collect_" not in plan("length_audit")


def test_only_code_lists_are_broadcast(plan):
    assert find_plan_nodes(plan("eligible_roster"), "BroadcastExchange", "code#")
    assert find_plan_nodes(plan("eligible_roster"), "BroadcastExchange", "mrn#") == []


def test_worklist_applies_window_group_limit_before_shuffle(plan):
    assert find_plan_nodes(plan("outreach_worklist"), "WindowGroupLimit", "Partial")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("split_names_and_addresses", 0),
        ("conform_file_headers", 0),
        ("unpivot_wide_codes", 0),
        ("insurance_history", 1),
        ("orphan_records", 1),
        ("best_patient_record", 1),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(find_plan_nodes(plan(name), "Exchange")) == shuffles
