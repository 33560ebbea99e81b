"""Generate member pairs for linked groups, keeping tasks balanced when group sizes are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from careroster.operators.skew import enrich_by_key
from careroster.workspace import checkpoint_frame

CHUNK_MEMBERS = 200


def pair_members(links: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each link into one row per member pair `a` < `b` across its `group` and `other`.

    Groups are split into chunks, and each pair of chunks is processed by one task. Reversed pairs
    and self-pairs are never generated.

    Args:
        links: One row per pair of groups. A group may be linked to itself.
        members: Each `member` with its `group`, as a scan or checkpoint.
    """
    size_agg = {"_size": count("*")}
    chunk_id = pmod(xxhash64("member"), ceil(col("_size") / CHUNK_MEMBERS)).alias(
        "_chunk"
    )
    with_size = enrich_by_key(members, ["group"], ["member"], aggregates=size_agg)
    chunks = checkpoint_frame(
        with_size.groupBy("group", chunk_id).agg(collect_list("member").alias("_own"))
    )

    # Repartition explicitly, since AQE cannot anticipate the fan-out from the explodes below.
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same_group = col("group") == col("other")
    same_chunk = same_group & (col("_chunk") == col("_their_chunk"))
    chunk_pairs = (
        checkpoint_frame(links)
        .join(chunks, "group")
        .join(chunks.toDF("other", "_their_chunk", "_theirs"), "other")
        .where(~same_group | (col("_chunk") <= col("_their_chunk")))
        .where(~same_chunk | (size("_own") > 1))
        .repartition(num_partitions, "group", "other", "_chunk", "_their_chunk")
    )
    later_members = F.slice("_theirs", col("_place") + 2, size("_theirs"))
    right_member = explode(
        when(same_chunk, later_members).otherwise(col("_theirs"))
    ).alias("_two")
    pair_cols = least("_one", "_two").alias("a"), greatest("_one", "_two").alias("b")
    return (
        chunk_pairs.select("*", posexplode("_own").alias("_place", "_one"))
        .select("*", right_member)
        .select(*links.columns, *pair_cols)
    )
