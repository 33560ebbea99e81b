from pyspark.sql.functions import col

from careroster.operators import frames
from careroster.operators.codes import normalize_codes, explode_codes
from careroster.operators.flags import fails, flag_where
from careroster.operators.schema import (
    WORK_COLUMNS,
    add_work_columns,
    audit_lengths,
    conform_headers,
)
from careroster.operators.updates import (
    apply_value_mapping,
    update_from_lookup,
    update_where,
)
from careroster.profiles import OFFICE_VISIT, Gate
from careroster.sources.tables import InputFolder
from tests.support import to_multiset


def test_conform_headers_is_exact_collision_safe_and_idempotent(spark):
    headers = [
        "Patient Acct No",
        "mrn",
        "patient city",
        "Patient State",
        "Financial Class",
        "Notes",
    ]
    conformed = conform_headers(
        spark.createDataFrame([headers], headers), OFFICE_VISIT.renames
    )
    assert conformed.columns == [
        "Patient Acct No",
        "mrn",
        "patient city",
        "state",
        "financial_class",
        "Notes",
    ]
    assert conform_headers(conformed, OFFICE_VISIT.renames).columns == conformed.columns


def test_add_work_columns_is_idempotent_and_preserves_values(spark):
    roster = spark.createDataFrame(
        [(True, "x")], "delete boolean, provider_full_name string"
    )
    result = add_work_columns(add_work_columns(roster))
    assert result.columns == list(WORK_COLUMNS)
    assert result.collect() == [(True, "x", *[None] * 11)]


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = spark.createDataFrame(
        [(1, 2, True), (1, 2, False), (1, 2, None)], "a int, b int, swap boolean"
    )
    swapped = update_where(df, {"a": col("b"), "b": col("a")}, col("swap"))
    assert swapped.collect() == [(2, 1, True), (1, 2, False), (1, 2, None)]


def test_unmapped_values_leave_target_unchanged(spark):
    df = spark.createDataFrame(
        [("a", "old"), ("A", "old"), (None, "old")], "source string, target string"
    )
    assert [
        row.target
        for row in apply_value_mapping(df, "source", "target", {"a": "new"}).collect()
    ] == ["new", "old", "old"]


def test_update_from_lookup_applies_matched_nulls_and_preserves_unmatched_rows(spark):
    roster = spark.createDataFrame(
        [(1, "a", "old"), (2, "b", "old"), (3, "c", "old"), (4, None, "old")],
        "row_id int, name string, email string",
    )
    lookup = spark.createDataFrame(
        [("a", "new"), ("b", None), (None, "new")], "name string, email string"
    )
    assert to_multiset(update_from_lookup(roster, lookup, ["name"])) == to_multiset(
        [(1, "a", "new"), (2, "b", None), (3, "c", "old"), (4, None, "old")]
    )


def test_flags_are_cumulative_and_never_null(spark):
    df = spark.createDataFrame(
        [(True, False), (False, None), (False, True)], "delete boolean, bad boolean"
    )
    assert [row.delete for row in flag_where(df, col("bad")).collect()] == [
        True,
        False,
        True,
    ]


def test_null_fails_only_rules_that_require_a_value(spark):
    rules = [
        Gate("plan", like=("A%", "B")),
        Gate("plan", one_of=("A%", "B")),
        Gate("plan", not_like=("%1",)),
        Gate("plan", not_like=("%1",), required=True),
    ]
    df = spark.createDataFrame([(None,), ("",), ("A1",), ("B",)], "plan string")
    assert df.select(*map(fails, rules)).collect() == [
        (False, False, False, True),
        (True, True, False, True),
        (False, True, True, True),
        (False, False, False, False),
    ]


def test_empty_codes_are_dropped_unless_keep_empty_is_set(spark):
    df = spark.createDataFrame([(",I10,,E11.9, I10",), ("",), (None,)], "code string")
    assert normalize_codes(df, "code").first().code == ["E11.9", "I10"]
    assert normalize_codes(df, "code", keep_empty=True).first().code == [
        "",
        "E11.9",
        "I10",
    ]
    assert [row.code for row in explode_codes(df).collect()] == ["I10", "E11.9", "I10"]
    assert explode_codes(df, keep_empty=True).count() == 5


def test_audit_lengths_counts_code_points_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [(1, "😀😀"), (2, "abc"), (3, None)], "row_id int, note string"
    )
    assert audit_lengths(df, ["row_id"], {"note": 2}).collect() == [(2, "note", 3, 2)]


def test_is_broadcastable_requires_known_size_within_threshold(
    spark, sample_dir, monkeypatch
):
    codes = InputFolder(spark, sample_dir)["ccm_codes"]
    assert frames.is_broadcastable(codes)
    assert not frames.is_broadcastable(spark.range(10))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    assert not frames.is_broadcastable(codes)
