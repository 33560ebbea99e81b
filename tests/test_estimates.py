"""Test that sketch estimates match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from careroster.plans.estimates import sketches
from careroster.profiles import NAMED_SITE, PAYER_ONLY
from tests.support import add_rows, query_duckdb, fetch_view_rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_code_prevalence(spark, folder):
    patients_by_code = defaultdict(list)
    for row in fetch_view_rows(folder, "patient_codes"):
        for facility in (row["facility"], "all"):
            patients_by_code[facility, row["code"][:3]].append(
                (row["facility"], row["mrn"])
            )

    estimates = sketches.approx_code_prevalence(spark, folder).collect()
    assert {row[:2]: row.mentions for row in estimates} == {
        key: len(rows) for key, rows in patients_by_code.items()
    }
    for row in estimates:
        assert row.patients == pytest.approx(
            len(set(patients_by_code[row[:2]])), rel=0.05, abs=2
        )


def test_load_delays(spark, folder):
    delays = defaultdict(list)
    diagnoses = query_duckdb(
        folder, "SELECT facility, noted_at, loaded_at FROM patient_diagnoses"
    )
    for facility, noted_at, loaded_at in diagnoses.filter(
        "noted_at IS NOT NULL"
    ).fetchall():
        delays[facility, noted_at.date().replace(day=1)].append(
            (loaded_at - noted_at).total_seconds() / 3600
        )

    estimates = sketches.approx_load_delays(spark, folder).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        key: len(rows) for key, rows in delays.items()
    }
    for row in estimates:
        sorted_delays = sorted(delays[row[:2]])
        for column, quantile in sketches.DELAY_QUANTILES.items():
            low, high = (
                sorted_delays[
                    math.ceil((quantile + rank_error) * len(sorted_delays)) - 1
                ]
                for rank_error in (-0.005, 0.005)
            )
            assert low <= row[column] <= high


def assert_catch_all_accounts(spark, folder):
    exact_counts = Counter(
        query_duckdb(folder, "SELECT facility, mrn FROM patient_diagnoses").fetchall()
    )
    totals = Counter(facility for facility, _ in exact_counts.elements())
    estimates = sketches.approx_catch_all_accounts(spark, folder).collect()

    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count > 0.002 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}
    for facility, mrn, estimate, total in estimates:
        assert mrn is not None and total == totals[facility]
        assert exact_counts[facility, mrn] >= 0.001 * total
        assert abs(estimate - exact_counts[facility, mrn]) <= 0.001 * total


def test_catch_all_accounts(spark, folder):
    assert_catch_all_accounts(spark, folder)


def test_catch_all_accounts_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    folder = write_tables(tmp_path)
    for part in range(6):
        mrns = [f"{part}-{n}" for n in range(40_000)] + [None] * 900
        mrns += [f"heavy{n}" for n in range(20) for _ in range(10 * n)]
        add_rows(
            folder,
            "patient_diagnoses",
            ({"facility": "a", "mrn": mrn} for mrn in sorted(mrns, key=hash)),
        )
    add_rows(folder, "patient_diagnoses", [{"facility": "only_nulls"}])
    assert_catch_all_accounts(spark, folder)


def test_low_share_threshold_increases_sketch_size_or_raises(spark):
    diagnoses_df = spark.range(240_000).selectExpr(
        "'a' AS facility", "string(id % 12000) AS mrn"
    )
    tables = {"patient_diagnoses": diagnoses_df}
    assert (
        sketches.approx_catch_all_accounts(spark, tables, share=0.00005).count()
        == 12_000
    )
    with pytest.raises(ValueError, match="share must be"):
        sketches.approx_catch_all_accounts(spark, tables, share=0.000001)


def test_facility_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_roster(profile, start, stop):
        column_exprs = (
            "'Ann' AS first_name",
            "string(id) AS last_name",
            "'1950-01-01' AS birth_date",
        )
        return {
            profile.roster_table: spark.range(start, stop).selectExpr(*column_exprs)
        }

    tables = make_roster(NAMED_SITE, 0, 900_000) | make_roster(
        PAYER_ONLY, 600_000, 1_400_000
    )
    (row,) = sketches.approx_facility_overlap(
        spark, tables, profiles=[NAMED_SITE, PAYER_ONLY]
    ).collect()
    assert row[2:] == pytest.approx((900_000, 800_000, 300_000), rel=0.02)
    assert row.persons_a != 900_000


def test_facility_overlap(spark, folder):
    persons = defaultdict(set)
    for row in fetch_view_rows(folder, "rosters"):
        person_key = tuple(
            (row[column] or "").strip(" ").lower()
            for column in ("first_name", "last_name", "birth_date")
        )
        if all(person_key):
            persons[row["facility"]].add(person_key)

    estimates = sorted(sketches.approx_facility_overlap(spark, folder).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(persons), 2))
    for row in estimates:
        a = persons[row.facility_a]
        b = persons[row.facility_b]
        assert (row.persons_a, row.persons_b) == pytest.approx(
            (len(a), len(b)), rel=0.03, abs=2
        )
        assert row.shared == pytest.approx(len(a & b), abs=max(2, 0.01 * len(a | b)))
