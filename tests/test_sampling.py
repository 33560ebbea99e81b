import math
from collections import Counter

from pyspark.sql.functions import col, desc, when

from careroster.operators.sampling import stratified_sample
from careroster.plans.reports.rejections import audit_sample
from tests.support import to_multiset, fetch_view_rows


def test_audit_sample_draws_proportionally_from_each_stratum(spark, sample_dir):
    population = {
        (row["facility"], row["row_id"]): row
        for row in fetch_view_rows(sample_dir, "rejection_reasons")
    }
    stratum_sizes = Counter(
        (row["facility"], row["delete"]) for row in population.values()
    )
    sample = audit_sample(spark, sample_dir).collect()

    assert Counter((row.facility, row.delete) for row in sample) == {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample)
    for row in sample:
        source_row = population[row.facility, row.row_id]
        assert (row.mrn, row.delete) == (source_row["mrn"], source_row["delete"])
        assert row.stratum_rows == stratum_sizes[row.facility, row.delete]


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    stratum = (
        when(col("id") < 50_000, "large")
        .when(col("id") < 50_051, "small")
        .otherwise("single")
    )
    population_df = spark.range(50_052).withColumn("stratum", stratum)

    def draw_sample(df, seed):
        return to_multiset(stratified_sample(df, ["stratum"], ["id"], 2, seed))

    sample = draw_sample(population_df, 1)
    assert Counter(stratum for _, stratum, _ in sample) == {
        "large": 1000,
        "small": 2,
        "single": 1,
    }
    assert 440 < sum(row_id < 25_000 for row_id, _, _ in sample) < 560
    assert draw_sample(population_df.orderBy(desc("id")).repartition(3), 1) == sample
    assert len(draw_sample(population_df, 2) & sample) < 60
