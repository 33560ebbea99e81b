"""Test that workers list and read raw files with bounded memory. File contents are synthetic."""

import tracemalloc
from functools import wraps

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from careroster.sources.deliveries import make_file_lister, make_file_reader
from careroster.sources.tables import InputFolder
from tests.support import write_delivery, find_plan_nodes, get_physical_plan


def measure_batches(batches, metric_fn):
    """Return the sum of `metric_fn` over all batches and the peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return sum(map(metric_fn, batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_lists_large_folder_with_bounded_memory(tmp_path):
    (tmp_path / "roster" / "subfolder").mkdir(parents=True)
    (tmp_path / "roster" / "_arriving").touch()
    for file_id in range(8_000):
        (tmp_path / "roster" / f"{file_id}_export.csv").hardlink_to(
            tmp_path / "roster/_arriving"
        )
    folders = [pa.RecordBatch.from_pylist([{"folder": "roster"}])]
    file_count, peak_bytes = measure_batches(
        make_file_lister(tmp_path.as_uri())(iter(folders)), len
    )
    assert file_count == 8_000 and peak_bytes < 1_200_000


def test_reads_complete_files_in_order_with_bounded_memory(tmp_path):
    contents = [b"", b"x" * 400_000, *(bytes([n]) * 50_000 for n in range(100)), b"end"]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content)
    paths = [pa.array(map(str, range(len(contents))), pa.string())]
    reader = make_file_reader(tmp_path.as_uri())
    assert [
        content for batch in reader(iter(paths)) for content in batch.to_pylist()
    ] == contents
    file_count, peak_bytes = measure_batches(reader(iter(paths)), len)
    assert file_count == len(contents) and peak_bytes < 1_200_000


def test_large_file_is_read_in_chunks_and_reassembled(spark, tmp_path, monkeypatch):
    arrow_udf = F.arrow_udf

    def make_size_limited_udf(reader, return_type):
        @wraps(reader)
        def read_with_size_limit(batches):
            for batch in reader(batches):
                if batch.nbytes > 1_200_000:
                    raise MemoryError(f"{batch.nbytes} bytes at once")
                yield batch

        return arrow_udf(read_with_size_limit, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_limited_udf)
    numbered_lines = "".join(f"{n}\n" for n in range(900_000)).encode()
    multibyte_utf8 = ("\N{EURO SIGN}" * 700_000).encode()
    invalid_utf8 = b"\xe9" * 2**21
    contents = dict(
        enumerate([b"", b"MRN\n1", numbered_lines, multibyte_utf8, invalid_utf8])
    )
    for file_id, content in contents.items():
        write_delivery(tmp_path, "payer_only", "exclusions", file_id, content)
    files_df = InputFolder(spark, tmp_path)["csv_files"]
    assert dict(files_df.selectExpr("file_id", "binary(content)").collect()) == contents
    (shuffle,) = find_plan_nodes(get_physical_plan(files_df), "Exchange")
    assert "piece#" in shuffle and "content#" not in shuffle


def test_large_file_is_opened_lazily_and_read_to_current_eof(spark, tmp_path):
    for file_id in (1, 2):
        write_delivery(tmp_path, "payer_only", "exclusions", file_id, b"x" * 1_500_000)
    files_df = InputFolder(spark, tmp_path)["csv_files"]
    (tmp_path / "csv_files/payer_only/exclusions/1_export.csv").unlink()
    write_delivery(tmp_path, "payer_only", "exclusions", 2, b"x" * 2_500_000)
    assert files_df.where("file_id = 2").select(length("content")).collect() == [
        (2_500_000,)
    ]
