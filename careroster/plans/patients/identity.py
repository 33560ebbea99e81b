"""Link MRNs that belong to the same person, to detect duplicate charts and enrollments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    length,
    lit,
    struct,
    when,
)

from careroster.functions.contacts import (
    PLACEHOLDER_BIRTH_DATES,
    PLACEHOLDER_EMAIL,
    parse_name,
)
from careroster.functions.text import digits, folded, is_not_blank
from careroster.layouts import NAME_AND_BIRTH, PATIENT, WALK_IN_MRN
from careroster.operators.components import connected_components
from careroster.operators.frames import union_all
from careroster.operators.pairs import pair_members
from careroster.operators.programs import CCM, RPM
from careroster.operators.similarity import similar_texts
from careroster.operators.skew import enrich_by_key, repartition_matching_rows
from careroster.plans.screening.verdicts import get_enrolled_patients
from careroster.profiles import PROFILES, Profile, filter_profiles_by_columns
from careroster.sources.tables import Source, first_rows, open_tables, patient_rows
from careroster.workspace import checkpoint_frame


def likely_duplicate_charts(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    max_distance: int = 2,
) -> DataFrame:
    """Find all patient pairs with the same birth date and names within `max_distance` edits.

    Each distinct name is matched once, using signature-based blocking. Name matches are then
    expanded into unique patient pairs, with a common name's pairs spread across all tasks to
    avoid skew. Most patients have no match and are filtered out before pairing.
    """
    patients = first_rows(
        open_tables(spark, source),
        filter_profiles_by_columns(profiles, *NAME_AND_BIRTH),
        NAME_AND_BIRTH,
    )
    full_name = concat(folded("first_name"), lit(" "), folded("last_name"))
    charts = checkpoint_frame(
        patients.where(
            is_not_blank("birth_date")
            & ~col("birth_date").isin(*PLACEHOLDER_BIRTH_DATES)
        )
        .select(struct(*PATIENT).alias("member"), "birth_date", full_name.alias("text"))
        .dropna(subset="text")
    )

    def build_group_key(name_column: str) -> Column:
        return struct("birth_date", col(name_column).alias("text"))

    name_counts = checkpoint_frame(charts.groupBy("birth_date", "text").count())
    names = name_counts.drop("count")
    similar_names = similar_texts(names, names, ["birth_date"], max_distance)
    fuzzy_matches = similar_names.where(col("text") < col("other_text"))
    exact_matches = name_counts.where(col("count") > 1).withColumns(
        {"other_text": col("text"), "distance": lit(0)}
    )
    matches = union_all([fuzzy_matches, exact_matches])

    matched_names = matches.select(
        "birth_date", explode(array("text", "other_text")).alias("text")
    )
    matched_charts = repartition_matching_rows(
        charts, matched_names, ["birth_date", "text"]
    )
    group_key = build_group_key("text").alias("group")
    other_key = build_group_key("other_text").alias("other")
    members = checkpoint_frame(matched_charts.select(group_key, "member"))
    pairs = pair_members(matches.select(group_key, other_key, "distance"), members)
    pair_columns = (
        col(side)[key].alias(f"{key}_{side}") for side in "ab" for key in PATIENT
    )
    return pairs.select(*pair_columns, "group.birth_date", "distance")


def patient_identity_clusters(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Resolve patients into persons using connected components, so matches are transitive.

    Two patients match if any of their rows share a full name and birth date, a first name and cell
    phone, or an email address. Each person is identified by their minimum patient key.
    """
    profiles = filter_profiles_by_columns(profiles, *NAME_AND_BIRTH)
    return group_into_persons(patient_rows(open_tables(spark, source), profiles))


def group_into_persons(rows: DataFrame) -> DataFrame:
    """Return each patient in `rows` with their person key and that person's number of `charts`."""
    rows = rows.withColumn("node", struct(*PATIENT))
    components = connected_components(
        _build_identity_edges(rows.where(col("mrn") != WALK_IN_MRN))
    )

    members = components.union(
        components.select(col("root").alias("node"), "root").distinct()
    )
    persons = enrich_by_key(
        members, ["root"], ["node"], aggregates={"charts": count("*")}
    )
    person_key = coalesce("root", "node")
    return (
        rows.select("node")
        .distinct()
        .join(persons, "node", "left")
        .select(
            "node.*",
            *(person_key[key].alias(f"person_{key}") for key in PATIENT),
            coalesce("charts", lit(1)).alias("charts"),
        )
    )


def double_enrollments(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """List the enrollments of persons who are enrolled under more than one patient key.

    Screening evaluates each facility and MRN independently, so it cannot detect these duplicates.
    Each would cause an extra outreach call and device for the same person. Matching follows
    `patient_identity_clusters`, but covers every facility by parsing single-field names first.
    """
    tables = open_tables(spark, source)
    name_columns = {
        part: coalesce(part, parsed)
        for part, parsed in parse_name("patient_name").items()
    }
    rows = patient_rows(tables, profiles).withColumns(name_columns)
    persons = group_into_persons(rows).where(col("charts") > 1)
    patients = get_enrolled_patients(tables, profiles).select(
        *PATIENT, "row_id", CCM.label, RPM.label
    )
    enrollments = checkpoint_frame(patients.join(persons.drop("charts"), PATIENT))

    person_keys = [f"person_{key}" for key in PATIENT]
    with_counts = enrich_by_key(
        enrollments, person_keys, PATIENT, aggregates={"enrollments": count("*")}
    )
    return with_counts.where(col("enrollments") > 1)


def _build_identity_edges(rows: DataFrame) -> DataFrame:
    """Link each patient to the minimum node per match key, using a star graph to avoid all pairs."""
    first_name, last_name, birth_date, email = map(folded, (*NAME_AND_BIRTH, "email"))
    cell_phone = digits("cell_phone")
    has_birth_date = ~birth_date.isin(
        [placeholder.lower() for placeholder in PLACEHOLDER_BIRTH_DATES]
    )
    match_keys = array(
        _match_key("name", first_name, last_name, when(has_birth_date, birth_date)),
        _match_key("cell", first_name, when(length(cell_phone) >= 10, cell_phone)),
        _match_key(
            "email", when(email.contains("@") & (email != PLACEHOLDER_EMAIL), email)
        ),
    )
    node_keys = rows.select("node", explode(match_keys).alias("detail"))
    node_keys = checkpoint_frame(
        node_keys.where(forall("detail", lambda part: part.isNotNull())).distinct()
    )
    edges = enrich_by_key(
        node_keys, ["detail"], ["node"], aggregates={"lowest": F.min("node")}
    )
    return edges.select("node", "lowest")


def _match_key(kind: str, *parts: Column) -> Column:
    return array(lit(kind), *parts)
