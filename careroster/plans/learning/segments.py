"""Cluster patients with chronic conditions by diagnosis category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careroster.functions.codes import category, format_codes, collect_sorted_set
from careroster.layouts import PATIENT
from careroster.operators.programs import filter_listed_codes
from careroster.sources.tables import Source, get_ccm_codes, open_tables, patient_codes
from careroster.workspace import checkpoint_frame, run_concurrently


def learn_patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 8, starts: int = 4
) -> DataFrame:
    """Assign each patient with a CCM code to a segment using k-means on their code categories.

    Patients with identical categories form one weighted training point. `starts` sets the number
    of random initializations, and the model with the lowest training cost is selected.
    """
    tables = open_tables(spark, source)
    chronic_codes = filter_listed_codes(patient_codes(tables), get_ccm_codes(tables))
    patients = checkpoint_frame(
        chronic_codes.groupBy(*PATIENT).agg(
            collect_sorted_set(category("code")).alias("held")
        )
    )
    category_sets = checkpoint_frame(patients.groupBy("held").count())
    output_columns = [*PATIENT, format_codes("held").alias("categories")]
    if category_sets.isEmpty():
        return patients.select(*output_columns, lit(0).alias("segment"))

    vectorizer = CountVectorizer(inputCol="held", outputCol="features").fit(
        category_sets
    )
    training = vectorizer.transform(category_sets)

    def fit_kmeans(seed: int):
        return KMeans(
            k=segments, seed=seed, weightCol="count", predictionCol="segment"
        ).fit(training)

    best_model = min(
        run_concurrently(spark, fit_kmeans, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectorizer.transform(patients)).select(
        *output_columns, "segment"
    )
