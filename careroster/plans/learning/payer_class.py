"""Classify free-text insurance names into payer classes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    get,
    lit,
    regexp_extract_all,
    trim,
)

from careroster.functions.text import ascii_lower
from careroster.plans.learning.evaluation import report_evaluation
from careroster.profiles import OFFICE_VISIT, PROFILES, Profile
from careroster.sources.tables import Source, open_tables, roster, rosters
from careroster.workspace import checkpoint_frame

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
NUM_FEATURES = 2**13


def learn_payer_class(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    labeled_by: Profile = OFFICE_VISIT,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Train on one facility's billing labels and classify all primary insurance spellings.

    Labeled rows whose `row_id` is divisible by five form the holdout set. Holdout accuracy is
    logged and written to `<output>/evaluations/payer_class`.
    """
    tables = open_tables(spark, source)
    labeled = checkpoint_frame(count_labeled_spellings(roster(tables, labeled_by)))
    spellings = (
        rosters(tables, profiles)
        .where(col("primary_insurance") != "")
        .groupBy("primary_insurance")
        .agg(count("*").alias("row_count"))
    )
    training = labeled.where(~col("held_out"))
    if training.isEmpty():
        logger.warning("No labeled rows to learn payer classes from")
        defaults = {"predicted_class": lit(None).cast("string"), "confidence": lit(0.0)}
        return spellings.withColumns(defaults)

    model = train(training)
    report_evaluation(
        spark, "payer_class", accuracy(model, labeled.where("held_out")), output_dir
    )
    return classify(model, spellings.withColumn("text", _normalized_payer_text())).drop(
        "text"
    )


def count_labeled_spellings(rows: DataFrame) -> DataFrame:
    """Count the labeled rows by `text`, `financial_class` and `held_out`.

    The counts serve as sample weights, so training iterates over spellings instead of roster rows.
    """
    labeled = rows.where(
        (col("primary_insurance") != "") & (col("financial_class") != "")
    )
    is_holdout = (col("row_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    return labeled.groupBy(
        _normalized_payer_text().alias("text"), "financial_class", is_holdout
    ).count()


def train(labeled: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on full-text, word and character trigram features."""
    classes = sorted(
        label for (label,) in labeled.select("financial_class").distinct().collect()
    )
    stages = [
        StringIndexerModel.from_labels(
            classes, inputCol="financial_class", outputCol="label"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_terms(labeled))


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `predicted_class` of each `text`, and its probability as `confidence`."""
    classes = lit(model.stages[0].labels)
    scored = PipelineModel(model.stages[1:]).transform(_with_terms(df))
    return scored.select(
        *df.columns,
        get(classes, col("prediction").cast("int")).alias("predicted_class"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def accuracy(model: PipelineModel, labeled: DataFrame) -> dict[str, float | None]:
    """Return the number of labeled rows and the model's accuracy, weighted by row count."""
    is_correct = (col("predicted_class") == col("financial_class")).cast("int")
    metrics = classify(model, labeled).agg(
        F.sum("count").alias("held_out_rows"),
        (F.sum(is_correct * col("count")) / F.sum("count")).alias("accuracy"),
    )
    return metrics.first().asDict()


def _normalized_payer_text() -> Column:
    return ascii_lower(trim("primary_insurance"))


def _with_terms(df: DataFrame) -> DataFrame:
    padded = concat(lit(" "), "text", lit(" "))
    words = regexp_extract_all("text", lit(r"\p{L}+"), 0)
    trigrams = regexp_extract_all(padded, lit(r"(?s)(?=(...))"), 1)
    return df.withColumn("terms", concat(array(padded), words, trigrams))
