import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careroster.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from careroster.llm.queries import exact_duplicates
from careroster.llm.statements import EXACT_DUPLICATES_SQL
from careroster.sources.storage import StoredTable
from tests.llm.corpus import documents, recorded_steps, run_sql, with_clashing_columns
from tests.support import to_multiset, find_plan_nodes, recorded_plans

LONG_TEXT = "long " * 200_000
FIRST_BATCH = [
    (5, "a b"),
    (6, "a \t\r\n b"),
    (7, " a b"),
    (8, "A b"),
    (9, None),
    (10, LONG_TEXT + "1"),
]
SECOND_BATCH = [
    *[
        (1, "a\x0b\x0cb"),
        (11, ""),
        (12, " "),
        (13, "a b"),
        (14, LONG_TEXT + "2"),
        (15, LONG_TEXT + " 1"),
    ],
    *[(16, "twice"), (16, "twice"), (None, "a b"), (None, "no id"), (5, "same id")],
    *((n, f"text {n % 25}") for n in range(100, 160)),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return to_multiset(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def write_batch(input_dir, file_name, rows):
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "locator": ids}), input_dir / file_name
    )


@pytest.mark.parametrize("key_digits", [32, 1], ids=["distinct keys", "colliding keys"])
def test_incremental_dedup_recovers_from_crash(
    spark, tmp_path, monkeypatch, key_digits
):
    input_dir = tmp_path / "new [docs]"
    input_dir.mkdir()

    def process_new_files():
        index = DuplicateIndex(
            spark, str(input_dir), str(tmp_path / "index"), key_digits
        )
        return to_multiset(index.catch_up().verdicts().drop("row"))

    def failing_write(*_):
        raise OSError("stopped between the state and the ledger")

    assert not process_new_files()
    write_batch(input_dir, "1.parquet", FIRST_BATCH)
    assert process_new_files() == expected(FIRST_BATCH)

    write_batch(input_dir, "0.parquet", SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "write", failing_write)
        process_new_files()
    assert process_new_files() == expected(FIRST_BATCH + SECOND_BATCH)
    assert "RocksDB" in (tmp_path / "index/checkpoint/offsets/0").read_text()


def test_uses_sort_merge_join_above_broadcast_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("careroster.llm.exact_dedup.BROADCAST_ROWS", 0)
    write_batch(tmp_path, "all.parquet", FIRST_BATCH + SECOND_BATCH)
    index = DuplicateIndex(
        spark, f"{tmp_path}/all.parquet", f"{tmp_path}/index", key_digits=1
    )
    with recorded_plans(spark) as plans:
        index.catch_up()
    assert to_multiset(index.verdicts().drop("row")) == expected(
        FIRST_BATCH + SECOND_BATCH
    )
    assert any(find_plan_nodes(plan, "SortMergeJoin", "witness") for plan in plans)
    assert not any(
        find_plan_nodes(plan, "BroadcastExchange", "witness") for plan in plans
    )


def test_compares_duplicates_map_side(spark, tmp_path):
    write_batch(
        tmp_path,
        "all.parquet",
        [(n, "hot" if n % 3 else f"text {n}") for n in range(300)],
    )
    index = DuplicateIndex(spark, f"{tmp_path}/all.parquet", f"{tmp_path}/index")
    with recorded_steps() as plans:
        index.catch_up()
    assert to_multiset(index.verdicts().where("kept").select("group_size")) == {
        (1,): 100,
        (200,): 1,
    }
    assert find_plan_nodes(plans["collided"], "SortAggregate", "partial_min(variant")
    assert not any(
        find_plan_nodes(plan, "Exchange", "variant#") for plan in plans.values()
    )


def test_removes_duplicates_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, FIRST_BATCH + SECOND_BATCH))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected(FIRST_BATCH + SECOND_BATCH) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = exact_duplicates(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    )
