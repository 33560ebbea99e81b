from pyspark.sql.functions import col, when, xxhash64

from careroster import filesystem
from careroster.llm.documents import find_duplicate_keys
from careroster.llm.staging import Scratch
from careroster.workspace import get_shared_folder
from tests.support import session_settings


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        path = scratch.write("numbers", spark.range(3))
        assert filesystem.is_inside(spark, path, get_shared_folder(spark))
        assert spark.read.parquet(path).count() == 3
    assert not filesystem.exists(spark, path)
    assert filesystem.exists(spark, get_shared_folder(spark))


def test_join_with_materialized_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    join_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 40_000, numPartitions=8).select(
        xxhash64("id"), join_key.alias("key")
    )
    with session_settings(spark, skew_join_conf), Scratch(spark, "test") as scratch:
        joined_df = df.join(scratch.table("repeated", find_duplicate_keys(df)), "key")
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
