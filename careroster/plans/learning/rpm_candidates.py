"""Predict remote patient monitoring (RPM) candidates from their non-RPM diagnoses."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, explode_outer, lit, right, when

from careroster.functions.codes import category, collect_sorted_set, split_codes
from careroster.layouts import PATIENT
from careroster.operators.programs import RPM, mark_listed
from careroster.plans.learning.evaluation import report_evaluation
from careroster.sources.tables import (
    Source,
    Tables,
    filter_valid_mrns,
    open_tables,
    get_rpm_codes,
)
from careroster.workspace import checkpoint_frame

HOLDOUT_SUFFIXES = ("0", "5")
NUM_FEATURES = 2**16


def learn_rpm_candidates(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Score each patient's likelihood of having an RPM code, based on their non-RPM codes.

    A high score without an RPM code suggests the code is missing from the chart. Patients whose
    MRN ends in 0 or 5 form the holdout set. Holdout ranking metrics are logged and written to
    `<output>/evaluations/rpm_candidates`.
    """
    scored = score_patients(
        checkpoint_frame(build_patient_terms(open_tables(spark, source)))
    )
    metrics = compute_ranking_metrics(scored.where("held_out"))
    report_evaluation(spark, "rpm_candidates", metrics, output_dir)
    return scored


def build_patient_terms(tables: Tables) -> DataFrame:
    """Build each patient's label, holdout flag and `terms` (non-RPM codes and their categories)."""
    diagnoses = filter_valid_mrns(tables["patient_diagnoses"])
    codes = diagnoses.select(
        *PATIENT, explode_outer(split_codes("code")).alias("code")
    ).distinct()
    non_rpm_code = when(~col(RPM.marker), col("code"))
    non_rpm_category = concat(lit("category "), category(non_rpm_code))
    return (
        mark_listed(codes, get_rpm_codes(tables), RPM.marker)
        .groupBy(*PATIENT)
        .agg(
            bool_or(RPM.marker).alias("has_rpm_code"),
            right("mrn", lit(1)).isin(*HOLDOUT_SUFFIXES).alias("held_out"),
            concat(
                collect_sorted_set(non_rpm_code), collect_sorted_set(non_rpm_category)
            ).alias("terms"),
        )
    )


def score_patients(patients: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and return a `score` for every patient."""
    output_columns = [*PATIENT, "has_rpm_code", "held_out"]
    training = _with_label(patients.where(~col("held_out")))
    label_counts = _count_labels(training)
    if len(label_counts) < 2:
        return patients.select(
            *output_columns, lit(float(True in label_counts)).alias("score")
        )

    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=1e-3, standardization=False, maxIter=30),
    ]
    scored = Pipeline(stages=stages).fit(training).transform(patients)
    return scored.select(
        *output_columns, vector_to_array(col("probability"))[1].alias("score")
    )


def compute_ranking_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Return the patient count and ROC AUC. The AUC is None unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    label_counts = _count_labels(scored)
    auc = evaluator.evaluate(_with_label(scored)) if len(label_counts) == 2 else None
    return {"held_out_patients": sum(label_counts.values()), "area_under_roc": auc}


def _count_labels(patients: DataFrame) -> dict[bool, int]:
    return dict(patients.groupBy("has_rpm_code").count().collect())


def _with_label(patients: DataFrame) -> DataFrame:
    return patients.withColumn("label", col("has_rpm_code").cast("double"))
