"""Test fuzzy matching and clustering against brute-force results. The names are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from careroster.layouts import WALK_IN_MRN
from careroster.operators.components import connected_components
from careroster.operators.similarity import MAX_LENGTH_FOR_DELETIONS, similar_texts
from careroster.plans.patients import identity
from careroster.plans.patients.identity import (
    double_enrollments,
    likely_duplicate_charts,
    patient_identity_clusters,
)
from careroster.plans.quality.lookups import unmatched_providers
from careroster.profiles import PAYER_ONLY, SINGLE_PROVIDER
from tests.brute_force import edit_distance, find_component_roots
from tests.support import (
    to_multiset,
    query_duckdb,
    make_export_row,
    find_plan_nodes,
    get_physical_plan,
    fetch_view_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("salted")
    return request.getfixturevalue(request.param)


def normalize_text(text):
    return (text or "").strip(" ").lower()


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("crowd", [0, 3, 1000], ids=["deletions", "both", "segments"])
@pytest.mark.parametrize("limit", [1, 2, 3])
def test_similar_texts_matches_brute_force(spark, limit, crowd):
    rng = random.Random(limit)
    lengths = (
        (5, 8, 13, 21) if limit == 3 else (5, 8, 13, 21, MAX_LENGTH_FOR_DELETIONS, 90)
    )
    base_texts = ["".join(rng.choices("abc", k=length)) for length in lengths]
    short_texts = [
        "".join(letters) for size in range(4) for letters in product("ab", repeat=size)
    ]
    left, right = (
        {
            (rng.randrange(2), text)
            for text in [
                *short_texts,
                *(add_typos(rng, base) for base in base_texts * 12),
            ]
        }
        for _ in range(2)
    )
    distances = [
        (key, a, b, edit_distance(a, b))
        for key, a in left
        for right_key, b in right
        if key == right_key
    ]

    dfs = (
        spark.createDataFrame(sorted(side), "key int, text string")
        for side in (left, right)
    )
    assert to_multiset(similar_texts(*dfs, ["key"], limit, crowd)) == to_multiset(
        row for row in distances if row[3] <= limit
    )


def test_self_matches_skip_semi_join_and_exclude_nulls(spark):
    rows = [(1, "ann"), (1, "anne"), (1, ""), (1, None), (None, "ann"), (None, "anne")]
    texts = spark.createDataFrame(rows, "key int, text string")
    matches = similar_texts(texts, texts, ["key"], 2, store=lambda name, df: df)
    assert "LeftSemi" not in get_physical_plan(matches)
    assert to_multiset(matches) == to_multiset(
        similar_texts(texts, texts.select("*"), ["key"], 2)
    )
    assert sorted(row.text for row in matches.where("distance = 0").collect()) == [
        "",
        "ann",
        "anne",
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, salted):
    rng = random.Random(2)
    edges = [
        *pairwise(range(70)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((500, leaf) for leaf in range(300, 400)),
        *((node, node + 1) for node in range(1000, 6000, 2)),
        *((rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)),
        (900, 900),
    ]
    expected = {
        node: root for node, root in find_component_roots(edges).items() if node != root
    }
    assert to_multiset(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    ) == to_multiset(expected.items())


def test_likely_duplicate_charts(spark, folder):
    charts_by_dob = defaultdict(list)
    for row in fetch_view_rows(folder, "first_rows"):
        first, last, dob = (
            normalize_text(row["first_name"]),
            normalize_text(row["last_name"]),
            row["birth_date"],
        )
        if (
            first
            and last
            and normalize_text(dob)
            and dob not in ("1900-01-01", "UNKNOWN")
        ):
            charts_by_dob[dob].append(
                ((row["facility"], row["mrn"]), f"{first} {last}")
            )
    pairs = [
        (*a, *b, dob, edit_distance(name_a, name_b))
        for dob, charts in charts_by_dob.items()
        for (a, name_a), (b, name_b) in combinations(sorted(charts), 2)
    ]
    expected = to_multiset(pair for pair in pairs if pair[-1] <= 2)
    assert expected and to_multiset(likely_duplicate_charts(spark, folder)) == expected


@pytest.fixture
def odd_charts(tmp_path):
    """Write three charts for one patient, plus unmatched, duplicate-MRN and incomplete charts."""
    dob = "1950-02-03"
    charts = [
        ("1", "Ann", dob),
        ("2", " ANN", dob),
        ("3", "Anne", dob),
        ("1", "Ann", dob),
    ]
    charts += [("4", "Roberta", dob), ("4", "Ann", dob), ("5", "Ann", "1961-04-05")]
    charts += [
        (None, "Ann", dob),
        (" ", "Ann", dob),
        ("6", None, dob),
        ("7", None, dob),
    ]
    charts += [("8", "Ann", None), ("9", "Ann", None)]
    rows = [
        make_export_row(
            PAYER_ONLY,
            row_id,
            mrn=mrn,
            first_name=name,
            last_name="Lee",
            birth_date=birth_date,
        )
        for row_id, (mrn, name, birth_date) in enumerate(charts)
    ]
    return write_tables(tmp_path, roster_payer_only=rows)


def test_duplicate_mrns_and_incomplete_charts_add_no_pairs(
    spark, odd_charts, empty_dir
):
    pairs = likely_duplicate_charts(spark, odd_charts).select(
        "mrn_a", "mrn_b", "distance"
    )
    assert sorted(pairs.collect()) == [("1", "2", 0), ("1", "3", 1), ("2", "3", 1)]
    assert likely_duplicate_charts(spark, empty_dir).isEmpty()


def test_names_are_grouped_once_and_only_matched_charts_are_paired(spark, odd_charts):
    with patch.object(
        identity, "similar_texts", wraps=identity.similar_texts
    ) as matching_spy:
        with patch.object(
            identity, "pair_members", wraps=identity.pair_members
        ) as pairing_spy:
            likely_duplicate_charts(spark, odd_charts)
    links, members = pairing_spy.call_args.args
    assert links.count() == 2
    assert sorted(row.member.mrn for row in members.collect()) == ["1", "2", "3"]
    assert (
        find_plan_nodes(get_physical_plan(matching_spy.call_args.args[0]), "Exchange")
        == []
    )


def brute_force_identity_clusters(input_dir, split_names=False):
    patients_by_key = defaultdict(list)
    for row in fetch_view_rows(input_dir, "patient_rows"):
        patient = (row["facility"], row["mrn"])
        if row["facility"] == "single_provider":
            if not split_names:
                continue
            last, comma, first = (row["patient_name"] or "").rpartition(",")
            row |= {"first_name": comma and first, "last_name": last}
        patients_by_key[patient] += [patient, patient]
        if row["mrn"] == WALK_IN_MRN:
            continue
        first, last, dob, email = (
            normalize_text(row[name])
            for name in ("first_name", "last_name", "birth_date", "email")
        )
        cell_phone = "".join(filter("0123456789".__contains__, row["cell_phone"] or ""))
        if first and last and dob not in ("", "1900-01-01", "unknown"):
            patients_by_key["name", first, last, dob].append(patient)
        if first and len(cell_phone) >= 10:
            patients_by_key["cell", first, cell_phone].append(patient)
        if "@" in email and email != "none@example.com":
            patients_by_key["email", email].append(patient)

    return find_component_roots(
        edge for patients in patients_by_key.values() for edge in pairwise(patients)
    )


def test_patient_identity_clusters(spark, folder):
    cluster_roots = brute_force_identity_clusters(folder)
    cluster_sizes = Counter(cluster_roots.values())
    expected = [
        (*patient, *root, cluster_sizes[root])
        for patient, root in cluster_roots.items()
    ]
    assert max(cluster_sizes.values()) > 2
    assert to_multiset(patient_identity_clusters(spark, folder)) == to_multiset(
        expected
    )


def test_double_enrollments(spark, folder):
    cluster_roots = brute_force_identity_clusters(folder, split_names=True)
    enrolled = [
        (
            *patient,
            row["row_id"],
            row["ccm_qualified"],
            row["rpm_qualified"],
            *cluster_roots[patient],
        )
        for row in fetch_view_rows(folder, "screen_all_facilities")
        if (patient := (row["facility"], row["mrn"])) in cluster_roots
    ]
    counts = Counter(row[-2:] for row in enrolled)
    expected = to_multiset(
        (*row, counts[row[-2:]]) for row in enrolled if counts[row[-2:]] > 1
    )
    assert expected and to_multiset(double_enrollments(spark, folder)) == expected


def test_full_name_column_is_matched_across_facilities(spark, tmp_path):
    shared_fields = {"birth_date": "1950-02-03", "secondary_insurance": "A"}
    facility_fields = {"facility": "single_provider"}
    input_dir = write_tables(
        tmp_path,
        roster_payer_only=[
            make_export_row(
                PAYER_ONLY,
                1,
                mrn="P",
                first_name="Ann",
                last_name="Lee",
                **shared_fields,
            )
        ],
        roster_single_provider=[
            make_export_row(
                SINGLE_PROVIDER, 1, mrn="S", patient_name="Lee, Ann", **shared_fields
            ),
            make_export_row(
                SINGLE_PROVIDER, 2, mrn="T", patient_name="Lee, Bob", **shared_fields
            ),
        ],
        patient_diagnoses=[
            facility_fields | {"mrn": mrn, "code": "I10"} for mrn in "ST"
        ],
        rpm_codes=[facility_fields | {"diagnoses": "I10"}],
    )
    result = double_enrollments(spark, input_dir).select(
        "mrn", "person_mrn", "enrollments"
    )
    assert sorted(result.collect()) == [("P", "P", 2), ("S", "P", 2)]


def test_pairs_for_skewed_name_are_balanced_across_partitions(spark, tmp_path):
    shared_fields = {"last_name": "Lee", "birth_date": "1950-02-03"}
    charts = [
        make_export_row(
            PAYER_ONLY,
            n,
            mrn=str(n),
            first_name="Ann" if n % 6 else "Anne",
            **shared_fields,
        )
        for n in range(2400)
    ]
    pairs = likely_duplicate_charts(
        spark, write_tables(tmp_path, roster_payer_only=charts)
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == pairs.where("mrn_a < mrn_b").distinct().count()
        == 2400 * 2399 / 2
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_unmatched_providers(spark, folder):
    providers = query_duckdb(
        folder, "SELECT facility, row_id, provider_name FROM providers"
    ).fetchall()
    name_counts = Counter(
        (row["facility"], f"{row['provider_first_name']} {row['provider_last_name']}")
        for row in fetch_view_rows(folder, "rosters")
        if None not in (row["provider_first_name"], row["provider_last_name"])
    )
    expected = []
    for (facility, name), row_count in name_counts.items():
        entries = [
            (row_id, entry)
            for provider_facility, row_id, entry in providers
            if provider_facility == facility and entry is not None
        ]
        if all(entry != name for _, entry in entries):
            candidates = [
                (
                    edit_distance(normalize_text(name), normalize_text(entry)),
                    row_id,
                    entry,
                )
                for row_id, entry in entries
                if abs(len(normalize_text(name)) - len(normalize_text(entry))) <= 3
            ]
            distance, _, entry = min(
                (candidate for candidate in candidates if candidate[0] <= 3),
                default=(None, None, None),
            )
            expected.append((facility, name, row_count, entry, distance))
    assert to_multiset(unmatched_providers(spark, folder)) == to_multiset(expected)
