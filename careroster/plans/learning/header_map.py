"""Schema matching: infer standard names for a new export's columns from their values.

A value's features are its shapes and word tokens. Training on the loaded rosters gives the ratio of
each feature's frequency in a standard column to its mean across columns. A file's column is scored
by the mean log ratio over its values. A facility's own roster is held out when scoring its files.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from careroster.functions.logic import any_of, is_true
from careroster.functions.text import or_empty
from careroster.layouts import STANDARD_COLUMNS
from careroster.operators import deliveries
from careroster.operators.frames import broadcast_if_few_rows, inline_table, union_all
from careroster.plans.learning.evaluation import report_evaluation
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, Tables, open_tables, roster
from careroster.workspace import checkpoint_frame

# Number of feature hashing buckets, which bounds the model size as the rosters grow.
NUM_FEATURES = 2**14
# Expected fraction of a column's values that resemble those of any other column.
SMOOTHING = 0.2
RECORDS_TO_SCORE = 5

# Weights are fixed-point integers with this scale, so their sums do not depend on row order.
_WEIGHT_SCALE = 1000
_NUM_SHAPES = 3
_FILE_COLUMNS = [*deliveries.FILE_KEY, "status"]


def learn_header_map(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Suggest a standard name for each column of each readable roster file, from its values alone.

    Names are unique within a file; a column matching no unassigned name gets null. The accuracy
    on files with a known header is logged and stored in `<output>/evaluations/header_map`.
    """
    tables = open_tables(spark, source)
    model = broadcast_if_few_rows(
        checkpoint_frame(train(tables, profiles)), NUM_FEATURES * (len(profiles) + 1)
    )
    files = deliveries.inspect_files(
        tables["csv_files"].where(col("kind") == "roster"), profiles
    )
    predictions = checkpoint_frame(
        _assign_names(_score_columns(files, model, profiles))
    )
    report_evaluation(spark, "header_map", accuracy(predictions, profiles), output_dir)
    return predictions.select(
        "file_id", "position", "facility", "header", "suggested_name", "confidence"
    )


def train(tables: Tables, profiles: Sequence[Profile]) -> DataFrame:
    """Compute each feature's `weights` per standard column, with each facility `left_out` in turn."""
    features = union_all(
        roster(tables, profile)
        .unpivot([], list(profile.standard_names.values()), "name", "value")
        .select(lit(profile.name).alias("facility"), "name", _extract_features())
        for profile in profiles
    )
    left_out = explode(lit(["", *(profile.name for profile in profiles)])).alias(
        "left_out"
    )
    column_window = Window.partitionBy("left_out", "name")
    frequencies = [
        F.sum(when(col("name") == name, col("share"))) for name in STANDARD_COLUMNS
    ]

    def compute_weight(frequency: Column) -> Column:
        ratio = coalesce(frequency, lit(0.0)) / col("mean_share")
        return F.round(_WEIGHT_SCALE * log(SMOOTHING + (1 - SMOOTHING) * ratio)).cast(
            "int"
        )

    return (
        features.groupBy("facility", "name", "feature")
        .count()
        .select("*", left_out)
        .where(col("facility") != col("left_out"))
        .groupBy("left_out", "name", "feature")
        .agg(F.sum("count").alias("count"))
        .withColumn("share", col("count") / F.sum("count").over(column_window))
        .groupBy("left_out", "feature")
        .agg(
            array(*frequencies).alias("shares"),
            (F.sum("share") / len(frequencies)).alias("mean_share"),
        )
        .select(
            "left_out", "feature", transform("shares", compute_weight).alias("weights")
        )
    )


def accuracy(
    predictions: DataFrame, profiles: Sequence[Profile]
) -> dict[str, float | None]:
    """Return the count and accuracy of columns whose true label also occurs at another facility.

    Home and cell phones are indistinguishable by value, so they count as one label.
    """
    label_counts = Counter(
        name for profile in profiles for name in profile.standard_names.values()
    )
    ground_truth = [
        {"facility": profile.name, "header": header, "name": name}
        for profile in profiles
        for header, name in profile.standard_names.items()
        if label_counts[name] > 1
    ]
    ground_truth = inline_table(
        predictions.sparkSession,
        ground_truth,
        "facility string, header string, name string",
    )
    actual, predicted = (
        regexp_replace(column, "^cell_", "home_")
        for column in ("name", "suggested_name")
    )
    metrics = (
        predictions.where(
            (col("status") == "ok") & (col("records") >= RECORDS_TO_SCORE)
        )
        .join(ground_truth, ["facility", "header"])
        .agg(
            count("*").alias("scored_fields"),
            avg(is_true(actual == predicted).cast("int")).alias("accuracy"),
        )
    )
    return metrics.first().asDict()


def _extract_features() -> Column:
    """Explode `value` into hashed features: three increasingly coarse shapes and its word tokens."""
    masked = regexp_replace(lower(trim(or_empty("value"))), "[0-9]", "9")
    shape = regexp_replace(masked, r"[\p{L}\p{M}]+", "A")
    coarse_shape = regexp_replace(shape, "9+", "0")
    digit_count = length(masked) - length(replace(masked, lit("9")))
    length_signature = concat_ws(
        "#", least(digit_count, lit(12)), floor(log2(length(masked) + 1))
    )
    words = regexp_extract_all(masked, lit(r"[\p{L}\p{M}]{2,}"), 0)

    def hash_feature(text: Column, index: Column) -> Column:
        """Hash shapes to even buckets and the far more numerous words to odd, so they never collide."""
        return 2 * pmod(xxhash64(text), lit(NUM_FEATURES // 2)) + (
            index >= _NUM_SHAPES
        ).cast("int")

    features = transform(
        concat(array(shape, coarse_shape, length_signature), words), hash_feature
    )
    return posexplode(features).alias("nth", "feature")


def _score_columns(
    files: DataFrame, model: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Score each file's columns against the standard names; scores are null if it has no records."""
    is_record = col("record_no") > 0
    facility = col("facility")
    lines = deliveries.split_lines(files.where(isnotnull("header")), lit(True))
    values = when(is_record, col("fields")).otherwise(col("header"))
    held_out_facility = when(
        facility.isin([profile.name for profile in profiles]), facility
    )
    record_count = count_if(is_record & (col("nth") == 0))
    # Unseen words are ignored, but an unseen shape penalizes every candidate name.
    unseen_weight = when(
        col("nth") < _NUM_SHAPES, round(_WEIGHT_SCALE * math.log(SMOOTHING))
    )
    weights = (
        coalesce(col("weights")[index], unseen_weight)
        for index in range(len(STANDARD_COLUMNS))
    )
    weight_sums = (F.sum(when(is_record, weight)) for weight in weights)
    return (
        lines.where(isnull("reason"))
        .select(*_FILE_COLUMNS, "record_no", posexplode(values).alias("place", "value"))
        .select(
            "*", held_out_facility.otherwise("").alias("left_out"), _extract_features()
        )
        .join(model, ["left_out", "feature"], "left")
        .groupBy(*_FILE_COLUMNS, (col("place") + 1).alias("position"))
        .agg(
            or_empty(F.max(when(~is_record, col("value")))).alias("header"),
            record_count.alias("records"),
            F.sum(when(is_record, F.hash("value"))).alias("content"),
            array(
                *(total / (record_count * _WEIGHT_SCALE) for total in weight_sums)
            ).alias("scores"),
        )
    )


def _assign_names(scored_columns: DataFrame) -> DataFrame:
    """Greedily match each file's columns to names one-to-one, by descending positive score."""

    def build_candidate(score: Column, name: Column) -> Column:
        softmax_denominator = aggregate(
            "scores", lit(0.0), lambda acc, other: acc + exp(other - score)
        )
        prediction = [
            name.alias("suggested_name"),
            (1 / softmax_denominator).alias("confidence"),
        ]
        return struct(score.alias("score"), "content", "position", *prediction)

    def assign_if_available(assignments: Column, candidate: Column) -> Column:
        keys = ("position", "suggested_name")
        has_conflict = any_of(
            array_contains(assignments[key], candidate[key]) for key in keys
        )
        return when(has_conflict, assignments).otherwise(
            concat(assignments, array(candidate))
        )

    candidates = zip_with("scores", lit(list(STANDARD_COLUMNS)), build_candidate)
    candidates = F.filter(candidates, lambda candidate: candidate["score"] > 0)
    assignment = get(
        F.filter("taken", lambda candidate: candidate["position"] == col("position")), 0
    )
    return (
        scored_columns.withColumn("offers", candidates)
        .groupBy(*_FILE_COLUMNS)
        .agg(
            collect_list(struct("position", "header", "records")).alias("columns"),
            sort_array(flatten(collect_list("offers")), asc=False).alias("offers"),
        )
        .withColumn(
            "taken", aggregate("offers", F.slice("offers", 1, 0), assign_if_available)
        )
        .select(*_FILE_COLUMNS, "taken", inline("columns"))
        .withColumn("own", assignment)
        .select(
            *_FILE_COLUMNS,
            "position",
            "header",
            "records",
            "own.suggested_name",
            "own.confidence",
        )
    )
