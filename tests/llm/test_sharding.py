import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from careroster.llm.queries import document_shards
from careroster.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import documents, run_sql, with_clashing_columns
from tests.support import to_multiset, get_physical_plan, session_settings


def shard_bytes(rows, num_shards):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots, sizes = defaultdict(list), [0] * num_shards
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed corpus in which a third of the rows have the same text."""
    return documents(
        spark, [(n, f"é{n}" * (n % 7) if n % 3 else "copy" * 5) for n in range(9000)]
    )


def test_shard_sizes_are_within_tolerance_despite_duplicates(crowded):
    sizes = shard_bytes(shard_by_bytes(crowded, 7, tolerance=0.002).collect(), 7)
    assert all(size == pytest.approx(sum(sizes) / 7, rel=0.002) for size in sizes)


def test_shard_sort_is_parallel_and_deterministic(spark, crowded, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        sharded_df = shard_by_bytes(crowded, 3)
        partition_totals = (
            sharded_df.groupBy(spark_partition_id()).sum("size").collect()
        )
        write_shards(sharded_df, str(tmp_path / "shards"))
    sizes = [size for _, size in partition_totals]
    assert len(sizes) == 12 and max(sizes) <= 1.5 * sum(sizes) / 12
    assert to_multiset(sharded_df) == to_multiset(
        shard_by_bytes(crowded.repartition(5), 3)
    )

    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 4 and slots == list(range(len(slots)))


def test_assigns_slots_to_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "x" * 1_000_000),
    ]
    actual = shard_by_bytes(with_clashing_columns(documents(spark, rows)), 40).collect()
    shard_bytes(actual, 40)
    assert Counter(row.size - 16 for row in actual) == {0: 2, 2: 1, 4: 2, 1_000_000: 1}
    assert {(row.key, row.run, row["a.b"]) for row in actual} == {("mine",) * 3}
    assert len({row.shard for row in actual if row.doc_id == 3}) == 1


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(documents(spark, []), 1).collect() == []


def test_shards_sample_corpus_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    assert get_physical_plan(sharded_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    actual = sharded_df.collect()
    texts = dict(run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    sizes = shard_bytes(actual, 40)
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in actual
    )
