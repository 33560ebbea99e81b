"""Tests that evaluate the models on held-out data."""

import random
from collections import ChainMap, Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from careroster.layouts import STANDARD_COLUMNS
from careroster.plans.learning import chart_matching
from careroster.plans.learning.header_map import learn_header_map
from careroster.plans.learning.payer_class import learn_payer_class
from careroster.plans.learning.rpm_candidates import learn_rpm_candidates
from careroster.plans.learning.segments import learn_patient_segments
from careroster.profiles import OFFICE_VISIT, PROFILES
from careroster.sources.storage import StoredTable
from careroster.sources.tables import InputFolder
from tests.brute_force import edit_distance
from tests.support import (
    add_rows,
    to_csv_text,
    make_export_row,
    fetch_view_rows,
    write_tables,
)


def read_latest_evaluation(spark, output_dir, model):
    return StoredTable(spark, f"{output_dir}/evaluations/{model}").latest().first()


def test_payer_classifier_matches_or_beats_lookup_baseline(spark, sample_dir, tmp_path):
    rows = [
        row
        for row in fetch_view_rows(sample_dir, "rosters")
        if row["primary_insurance"]
    ]
    result = learn_payer_class(spark, sample_dir, output_dir=str(tmp_path)).collect()
    predicted = {row.primary_insurance: row.predicted_class for row in result}
    assert {row.primary_insurance: row.row_count for row in result} == Counter(
        r["primary_insurance"] for r in rows
    )
    assert all(0 <= row.confidence <= 1 for row in result)
    normalized_predictions = {
        (text.strip(" ").encode().lower(), label) for text, label in predicted.items()
    }
    assert len(normalized_predictions) == len(dict(normalized_predictions))

    labeled = [
        (r["row_id"] % 5 == 0, r["primary_insurance"], r["financial_class"])
        for r in rows
        if r["financial_class"]
    ]
    label_counts = defaultdict(Counter)
    for _, text, label in (example for example in labeled if not example[0]):
        label_counts[text][label] += 1
    total_counts = sum(label_counts.values(), Counter())
    held_out = [(text, label) for is_held_out, text, label in labeled if is_held_out]
    baseline_accuracy = np.mean(
        [
            label_counts.get(text, total_counts).most_common(1)[0][0] == label
            for text, label in held_out
        ]
    )
    accuracy = np.mean([predicted[text] == label for text, label in held_out])
    assert accuracy >= baseline_accuracy
    assert read_latest_evaluation(spark, tmp_path, "payer_class") == pytest.approx(
        (len(held_out), accuracy)
    )


def test_payer_classifier_handles_single_class(spark, tmp_path):
    rows = [
        make_export_row(
            OFFICE_VISIT, 1, primary_insurance=" ", financial_class="medicare"
        )
    ]
    rows.append(make_export_row(OFFICE_VISIT, 2, primary_insurance="Other Plan"))
    result = learn_payer_class(
        spark, write_tables(tmp_path, roster_office_visit=rows)
    ).collect()
    assert [(row.predicted_class, row.confidence) for row in result] == [
        ("medicare", 1.0)
    ] * 2


def test_payer_classifier_handles_high_cardinality_labels(spark, tmp_path):
    label_by_plan = {
        f"plan {a * 3} {b * 4}": f"{a}{b}" for a in "abcdef" for b in "mnopqrstuv"
    }
    rows = [
        make_export_row(
            OFFICE_VISIT, 5 * n + 1, primary_insurance=plan, financial_class=label
        )
        for n, (plan, label) in enumerate(label_by_plan.items())
    ]
    result = learn_payer_class(spark, write_tables(tmp_path, roster_office_visit=rows))
    assert (
        dict(result.select("primary_insurance", "predicted_class").collect())
        == label_by_plan
    )


def test_patients_with_rpm_code_score_higher(spark, sample_dir, tmp_path):
    scored = learn_rpm_candidates(spark, sample_dir, output_dir=str(tmp_path)).collect()
    programs = fetch_view_rows(sample_dir, "qualify_programs")
    assert {row[:2]: row.has_rpm_code for row in scored} == {
        (row["facility"], row["mrn"]): row["rpm_qualified"] is not None
        for row in programs
    }
    assert all(
        row.held_out == row.mrn.endswith(("0", "5")) and 0 <= row.score <= 1
        for row in scored
    )

    positives, negatives = (
        np.array(
            [row.score for row in scored if row.held_out and row.has_rpm_code == label]
        )
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert read_latest_evaluation(
        spark, tmp_path, "rpm_candidates"
    ).area_under_roc == pytest.approx(auc, abs=0.002)

    rpm_codes = {
        (row["facility"], row["code"])
        for row in fetch_view_rows(sample_dir, "program_lists")
        if row["program"] == "RPM"
    }
    non_rpm_codes = defaultdict(set)
    for row in fetch_view_rows(sample_dir, "patient_codes"):
        if (row["facility"], row["code"]) not in rpm_codes:
            non_rpm_codes[row["facility"], row["mrn"]].add(row["code"])
    code_set_scores = {(frozenset(non_rpm_codes[row[:2]]), row.score) for row in scored}
    assert len(code_set_scores) == len(dict(code_set_scores))


def test_patient_segments_reduce_within_cluster_variance(spark, sample_dir):
    expected = defaultdict(set)
    for row in fetch_view_rows(sample_dir, "listed_codes"):
        if row["program"] == "CCM":
            expected[row["facility"], row["mrn"]].add(row["code"][:3])
    rows = learn_patient_segments(spark, sample_dir).collect()
    assert {row[:2]: row.categories for row in rows} == {
        key: ", ".join(sorted(v)) for key, v in expected.items()
    }
    assert len({row[2:] for row in rows}) == len({row.categories for row in rows})

    categories = sorted(set().union(*expected.values()))
    features = np.array(
        [[category in expected[row[:2]] for category in categories] for row in rows],
        dtype=float,
    )
    segments = np.array([row.segment for row in rows])

    def compute_sse(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) <= set(range(8))
    assert sum(
        compute_sse(features[segments == segment]) for segment in set(segments)
    ) <= 0.7 * compute_sse(features)


def test_agreement_patterns_are_counted_over_all_pairs(spark):
    rng = random.Random(3)
    charts = [
        (
            "a",
            str(n),
            [rng.choice([None, "x", "y", "z"]) for _ in chart_matching.FIELDS],
        )
        for n in range(120)
    ]
    expected = np.zeros(chart_matching.PATTERNS)
    for (_, _, a), (_, _, b) in combinations(charts, 2):
        expected[
            sum(
                1 << index
                for index, value in enumerate(a)
                if value and value == b[index]
            )
        ] += 1

    charts_df = spark.createDataFrame(
        charts, "facility string, mrn string, values array<string>"
    )
    assert (
        chart_matching.count_agreement_patterns(
            chart_matching.shared_groups(charts_df)
        ).tolist()
        == expected.tolist()
    )


def test_all_likely_pairs_are_scored_with_partial_agreement_for_typos(spark):
    rng = random.Random(4)
    names = [None, "marianne", "mariane", "maryanna", "ann", "anne", "bo", "jo"]
    values = [
        [*rng.choices(names, k=2), *rng.choices([None, "x", "y"], k=4)]
        for _ in range(70)
    ]
    values += [["marianne", "lee", *"xxxx"]] * 5 + [["mariane", "lee", *"xxxx"]] * 2
    charts = [("a", f"{n:02d}", chart_values) for n, chart_values in enumerate(values)]
    weights = np.array([4, 3, 5, 1, 2, 1])

    def compute_probability(agreements):
        return 1 / (1 + np.exp(8.1 - np.dot(agreements, weights)))

    def compute_agreements(a, b):
        agreements = [float(x is not None and x == y) for x, y in zip(a, b)]
        typos = {}
        for index, (x, y) in enumerate(zip(a[:2], b[:2])):
            if x and y and edit_distance(x, y) <= min(2, max(len(x), len(y)) / 3):
                typos[index] = edit_distance(x, y), max(len(x), len(y))
        if sum(edits for edits, _ in typos.values()) <= 2:
            for index, (edits, max_length) in typos.items():
                agreements[index] = 1 - edits / max_length
        return agreements

    expected = {
        (a[1], b[1]): compute_probability(compute_agreements(a[2], b[2]))
        for a, b in combinations(charts, 2)
    }
    charts_df = spark.createDataFrame(
        charts, "facility string, mrn string, values array<string>"
    )
    pattern_probabilities = compute_probability(
        (np.arange(64)[:, None] >> np.arange(6)) & 1
    )
    matches = chart_matching.likely_matches(charts_df, pattern_probabilities, 0.3)
    pairs = chart_matching.expand_chart_pairs(matches).collect()
    actual = {(row.mrn_a, row.mrn_b): row.match_probability for row in pairs}
    assert len(actual) == len(pairs) and set(
        combinations(map(str, range(70, 77)), 2)
    ) <= set(actual)
    assert {
        pair: score for pair, score in actual.items() if score >= 0.3
    } == pytest.approx(
        {pair: score for pair, score in expected.items() if score >= 0.3}
    )
    duplicate_matches = matches.where("mrn_a >= '70'").select(
        "relation", "first_name_agreement"
    )
    assert Counter(duplicate_matches.collect()) == {("copy", 1): 5, ("match", 7 / 8): 1}


def test_chart_matching_precision_and_recall_against_held_out_emails(spark, sample_dir):
    records = fetch_view_rows(sample_dir, "best_patient_record")
    emails = {
        (row["facility"], row["mrn"]): (row["email"] or "").strip().lower()
        for row in records
    }
    emails = {
        chart: email
        for chart, email in emails.items()
        if "@" in email and not email.startswith("none@")
    }
    pairs = chart_matching.learn_chart_matching(spark, sample_dir).collect()
    assert all(row[0:2] < row[2:4] and 0 <= row.match_probability <= 1 for row in pairs)

    matches = [(row[0:2], row[2:4]) for row in pairs if row.match_probability >= 0.5]
    email_counts = Counter(emails.values())
    duplicates = {chart for chart, email in emails.items() if email_counts[email] > 1}
    confirmed = [
        emails[a] == emails[b] for a, b in matches if a in emails and b in emails
    ]
    assert np.mean(confirmed) >= 0.9
    assert len(duplicates & {chart for pair in matches for chart in pair}) >= 0.9 * len(
        duplicates
    )


def test_header_map_is_accurate_and_names_are_unique_per_file(
    spark, sample_dir, tmp_path
):
    result = learn_header_map(spark, sample_dir, output_dir=str(tmp_path)).collect()
    headers = fetch_view_rows(sample_dir, "conform_file_headers")
    assert sorted(row[:4] for row in result) == sorted(
        (row["file_id"], row["position"], row["facility"], row["header"])
        for row in headers
    )
    mapped = [row for row in result if row.suggested_name or row.confidence is not None]
    assert len({(row.file_id, row.suggested_name) for row in mapped}) == len(mapped)
    assert all(
        row.suggested_name in STANDARD_COLUMNS and 0 <= row.confidence <= 1
        for row in mapped
    )

    files = fetch_view_rows(sample_dir, "validate_deliveries")
    eval_file_ids = {
        file["file_id"] for file in files if (file["good_records"] or 0) >= 5
    }
    ground_truth = {
        (p.name, header): name
        for p in PROFILES
        for header, name in p.standard_names.items()
    }
    is_correct = [
        str(row.suggested_name).replace("cell", "home") == name.replace("cell", "home")
        for row in result
        if row.file_id in eval_file_ids
        and (name := ground_truth.get(row[2:4]))
        not in (None, "patient_name", "full_address")
    ]
    assert np.mean(is_correct) >= 0.85
    assert read_latest_evaluation(spark, tmp_path, "header_map") == pytest.approx(
        (len(is_correct), np.mean(is_correct))
    )


def test_header_map_is_inferred_from_column_values_only(
    spark, sample_dir, tmp_path, empty_dir
):
    records = [
        [f"19{n}-01-02", f"p{n}@example.com", "SC", "§§§"] for n in range(40, 46)
    ]
    contents = [
        to_csv_text([["email", "state", None, "mrn"], *records, ["uneven"]]),
        to_csv_text([list("abcd"), *(record[::-1] for record in records)]),
        "only,header",
    ]
    files = [
        {"file_id": n, "facility": "new", "kind": "roster", "content": content}
        for n, content in enumerate(contents)
    ]
    add_rows(tmp_path, "csv_files", files)
    tables = ChainMap(InputFolder(spark, tmp_path), InputFolder(spark, sample_dir))
    names = ["birth_date", "email", "state", None]
    actual = [
        row.suggested_name for row in sorted(learn_header_map(spark, tables).collect())
    ]
    assert actual == [*names, *names[::-1], None, None]
    assert learn_header_map(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        learn_payer_class,
        learn_rpm_candidates,
        learn_patient_segments,
        chart_matching.learn_chart_matching,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward_dir, empty_dir, job):
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert empty_df.collect() == []
    assert {row[-1] is None for row in edge_case_df.collect()} == {False}
