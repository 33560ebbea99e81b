import pytest
from pyspark.sql.functions import create_map, lit

from careroster.llm.documents import row_key, select_rows_by_key
from careroster.llm.staging import stored
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import to_multiset, find_plan_nodes, get_physical_plan

ROWS = [
    *[(None, "hot")] * 100,
    (1, "once"),
    (2, None),
    (2, "same id"),
    (3, "never"),
    (4, "other"),
]
REQUESTED_ROWS = [
    (None, "hot", "2"),
    (1, "once", "1"),
    (2, None, "3"),
    (3, "never", "0"),
]


@pytest.fixture(scope="module")
def docs(spark):
    df = with_clashing_columns(documents(spark, ROWS))
    return stored("test", df.withColumn("tags", create_map(lit("text"), "text")))


@pytest.fixture(scope="module")
def taken(spark, docs):
    keys_df = documents(spark, REQUESTED_ROWS, "copies").select(
        row_key().alias("row"), "copies"
    )
    return select_rows_by_key(docs, stored("test", keys_df), row_key())


def test_returns_requested_copies_regardless_of_input_duplicates(docs, taken):
    assert taken.columns == docs.columns
    actual = to_multiset(row[:2] for row in taken.collect())
    assert actual == {(None, "hot"): 2, (1, "once"): 1, (2, None): 3}


def test_deduplicates_before_single_text_shuffle(taken):
    plan = get_physical_plan(taken.select("*"))
    assert find_plan_nodes(plan, "WindowGroupLimit", "Partial")
    assert len(find_plan_nodes(plan, "Exchange", "text#")) == 1
    assert not find_plan_nodes(plan, "BroadcastExchange")
