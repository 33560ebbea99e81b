import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    """Use fewer shuffle partitions to cut task overhead, as the operators run many small stages."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
