from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from careroster import workspace
from careroster.sources.storage import KeyedTable, StoredTable
from tests.support import to_multiset, session_settings


def test_failed_write_is_invisible_to_readers_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a folder"))
    table.write(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(3).withColumn("id", raise_error("stopped").cast("bigint")),
            "second",
        )
    assert table.labels() == ["first"]
    assert table.latest().count() == 3

    table.write(spark.range(5), "second")
    assert (table.latest().count(), table.read().count()) == (5, 8)


def test_empty_table_and_invalid_label_raise_errors(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.latest()
    with pytest.raises(ValueError, match="label"):
        table.write(spark.range(1), "../elsewhere")


def test_upserts_insert_update_and_delete_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    batches = [
        [("a", 1, False), ("b", 1, False), ("never", 0, True)],
        [("a", None, False), ("c", 2, False)],
        [("b", 3, True), ("c", 3, True)],
        [("b", 4, False)],
        [("b", 4, False)],
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        table.upsert(
            spark.createDataFrame(batch, "key string, value int, gone boolean"),
            str(batch_id),
            "gone",
        )
        expected |= {key: value for key, value, _ in batch}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, value, True) not in batch
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert table.labels() == ["0", "1", "2", "3", "4"]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_output_folders_are_unique_and_under_configured_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            first_dir, second_dir = (
                workspace.resolve_output_folder(spark, "job") for _ in range(2)
            )
    assert first_dir != second_dir and first_dir.startswith(str(tmp_path))


def test_cluster_does_not_fall_back_to_local_folder():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
