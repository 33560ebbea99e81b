"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careroster.llm.pii import find_spans, mask_personal_data, with_personal_data
from careroster.llm.queries import personal_data_report
from tests.llm.corpus import documents, run_sql, with_clashing_columns
from tests.support import to_multiset, get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"aZ@@..+- ()_%019é٣İ\n", "256", "1.2.3", "b.org"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555", "0100"]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_actual_spans(text):
    return find_spans(text.encode().lower().decode())


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_anchor_expansion_matches_full_regex_scan(text):
    assert [
        span for span in find_actual_spans(text) if span[0] in PATTERNS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, found",
    [
        ("a@b.org@c.org x@y", [("email", "a@b.org")]),
        ("999.1.2.3.4 and 1.2.3.004", [("ip", "1.2.3.004")]),
        ("7 4111 1111 1111 1111", []),
        ("to josé@exämple.org.", [("unusual_email", "josé@exämple.org")]),
        (
            "ann [at] example [dot] org",
            [("unusual_email", "ann [at] example [dot] org")],
        ),
        (
            "Phone: (202) 555-0100, hotel 2025550100",
            [("local_phone", "(202) 555-0100")],
        ),
        (
            "at 12 Old Mill Road, not on the road or 3 streets on",
            [("address", "12 Old Mill Road")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is it",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("SSN 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        ("MRN: A0012345, account no. 77, accounting 123456", [("account", "A0012345")]),
        ("ftp://ann:hunter2@host/ https://host:80/x", [("login", "ann:hunter2")]),
        (
            'DB_PASSWORD="not-a-real-one" a secret garden',
            [("password", "not-a-real-one")],
        ),
        ("AKIA" + "X" * 16 + " Slovakia", [("access_key", "AKIA" + "X" * 16)]),
    ],
)
def test_parsers_find_span_boundaries_and_validate_matches(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end in find_actual_spans(text)
    ] == found


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "@a-", "+1 ", "a", "://a:", "token:", " road"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    assert find_actual_spans(unit * 50_000 + "\nann@example.org")[0][0] == "email"


def test_span_offsets_use_code_points_for_edge_case_rows(spark):
    long_text = "😀" * 300_000 + " 10.0.0.1"
    rows = [(1, None), (2, ""), (None, "é a@b.c"), (3, long_text), (3, long_text)]
    result_df = with_personal_data(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(result_df.select("doc_id", "spans.start", "key")) == to_multiset(
        (doc_id, starts, "mine")
        for doc_id, starts in [
            (1, []),
            (2, []),
            (None, [2]),
            (3, [300_001]),
            (3, [300_001]),
        ]
    )
    assert with_personal_data(documents(spark, [])).collect() == []


def test_masking_merges_overlapping_spans(spark):
    rows = [(1, "Mail Ann@10.0.0.1 or call +1 202 555 0100."), (2, None)]
    masked_df = mask_personal_data(documents(spark, rows))
    assert dict(masked_df.collect()) == {1: "Mail [EMAIL] or call [PHONE].", 2: ""}


def test_sample_corpus_report_matches_reference_without_shuffle(spark, sample_dir):
    report_df = personal_data_report(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count(") ArrowEvalPython") == 1
    )
    actual = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert actual[doc_id][1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
