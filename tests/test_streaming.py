"""Streaming jobs produce the same final result regardless of arrival order or restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.streaming import StreamingQuery

from careroster.catalog import jobs
from careroster.operators.deliveries import FILE_KINDS
from careroster.plans.intake.store import IntakeStore
from careroster.profiles import PAYER_ONLY
from careroster.sources.storage import KeyedTable
from careroster.sources.tables import InputFolder
from careroster.streaming.diagnoses import stream_care_episodes, stream_diagnosis_volume
from careroster.streaming.intake import stream_file_intake
from careroster.streaming.rosters import stream_payer_screening
from careroster.streaming.runner import InputStreams, StreamOptions
from tests.support import (
    add_rows,
    assert_matches_sql,
    write_delivery,
    make_export_row,
    session_settings,
    stopped_at,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}
STATIC_TABLES = {"ccm_codes", "rpm_codes", "device_rules", "providers"}
STRICT_DISTRIBUTION_SETTING = (
    "spark.sql.streaming.statefulOperator.useStrictDistribution"
)


def test_late_row_with_lower_row_id_updates_screening_result(spark, tmp_path):
    def make_row(row_id, mrn, secondary_insurance):
        return make_export_row(
            PAYER_ONLY, row_id, mrn=mrn, secondary_insurance=secondary_insurance
        )

    def run_screening():
        result_df = stream_payer_screening(
            spark, input_dir, output_dir=str(tmp_path / "output")
        )
        return dict(result_df.select("mrn", "row_id").collect())

    initial_rows = [
        make_row(10, "replaced", "A"),
        make_row(11, "removed", "A"),
        make_row(12, "added", None),
        make_row(13, "kept", "A"),
    ]
    input_dir = write_tables(tmp_path / "input", roster_payer_only=initial_rows)
    assert run_screening() == {"replaced": 10, "removed": 11, "kept": 13}

    late_rows = [
        make_row(1, "replaced", "B"),
        make_row(2, "removed", "MEDICAID"),
        make_row(3, "added", "A"),
        make_row(20, "kept", None),
    ]
    add_rows(input_dir, "roster_payer_only", late_rows)
    assert run_screening() == {"replaced": 1, "added": 3, "kept": 13}


def test_file_stream_ingests_each_csv_exactly_once(spark, tmp_path):
    def ingest_and_get_totals():
        daily_df = stream_file_intake(
            spark, str(tmp_path), output_dir=str(tmp_path / "output")
        )
        return (
            daily_df.groupBy()
            .sum("files", "rejected_files", "good_records", "bad_records")
            .first()
        )

    write_delivery(tmp_path, "payer_only", "exclusions", 1, b"MRN\n001\n002,x\n")
    assert ingest_and_get_totals() == (1, 0, 1, 1)
    write_delivery(
        tmp_path, "named_site", "diagnoses", 2, b"MRN,Code\n001,I10\n001,I10\n"
    )
    write_delivery(tmp_path, "named_site", "roster", 3, b"MRN\n001\n")
    assert ingest_and_get_totals() == (3, 1, 3, 1)

    store = IntakeStore(spark, f"{tmp_path}/output/file_intake")
    assert {kind: store.records(kind).count() for kind in FILE_KINDS} == {
        "roster": 0,
        "diagnoses": 2,
        "exclusions": 1,
    }


def test_file_stream_handles_empty_folder_and_quarantines_empty_files(spark, tmp_path):
    def ingest_and_get_daily_counts():
        daily_df = stream_file_intake(
            spark, str(tmp_path), output_dir=str(tmp_path / "output")
        )
        return daily_df.select("files", "rejected_files", "good_records").collect()

    (tmp_path / "csv_files").mkdir()
    assert ingest_and_get_daily_counts() == []
    write_delivery(tmp_path, "payer_only", "exclusions", 1, b"MRN\n001\n")
    write_delivery(tmp_path, "payer_only", "exclusions", 2, b"")
    assert ingest_and_get_daily_counts() == ingest_and_get_daily_counts() == [(2, 1, 1)]
    quarantine_df = IntakeStore(spark, f"{tmp_path}/output/file_intake").quarantine()
    assert quarantine_df.select("file_id", "reason").collect() == [(2, "empty")]


def entry(noted_at, hours_to_load=1, mrn="1", code="I10"):
    loaded_at = noted_at + timedelta(hours=hours_to_load)
    return dict(
        facility="a", mrn=mrn, code=code, noted_at=noted_at, loaded_at=loaded_at
    )


def test_stored_daily_counts_are_updated_after_each_micro_batch(spark, tmp_path):
    def run():
        stream_diagnosis_volume(
            spark, str(tmp_path), output_dir=str(tmp_path / "output")
        )

    def read_daily_counts():
        path = f"{tmp_path}/output/daily_diagnosis_volume/table"
        daily_rows = KeyedTable(spark, path, ["facility", "noted_on"]).read().collect()
        return {row.noted_on.day: row[2:] for row in daily_rows}

    first_day = datetime(2023, 5, 1, 23)
    second_day = datetime(2023, 5, 2)
    initial_rows = [
        entry(first_day, 168),
        entry(first_day, 168.001, mrn=None),
        entry(second_day, 200),
    ]
    add_rows(tmp_path, "patient_diagnoses", initial_rows)
    with stopped_at("batch-0", after_write=True):
        run()
    assert read_daily_counts() == {1: (2, 2, 0, 1), 2: (1, 1, 0, 1)}

    add_rows(
        tmp_path,
        "patient_diagnoses",
        [entry(first_day, 2, mrn=None), entry(first_day, 500)],
    )
    run()
    assert read_daily_counts() == {1: (4, 2, 2, 0), 2: (1, 1, 0, 1)}


def test_diagnosis_rows_are_shuffled_once_before_explode(
    spark, tmp_path, monkeypatch, capsys
):
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery, "stop", lambda query: (query.explain(), original_stop(query))
    )
    add_rows(tmp_path, "patient_diagnoses", [entry(datetime(2023, 5, 1))])
    stream_diagnosis_volume(spark, str(tmp_path))

    plan_nodes = re.findall(
        "Exchange|Generate|StreamingDeduplicate", capsys.readouterr().out
    )
    assert plan_nodes[::-1] == [
        "Exchange",
        "Generate",
        "StreamingDeduplicate",
        "Exchange",
    ]
    assert spark.conf.get(STRICT_DISTRIBUTION_SETTING, None) is None


@pytest.mark.parametrize(
    "first_run",
    [{"spark.sql.shuffle.partitions": "3"}, {STRICT_DISTRIBUTION_SETTING: "true"}],
    ids=["other_partitions", "laid_out_by_spark"],
)
def test_edge_case_rows_are_deduplicated_after_restart_with_different_settings(
    spark, tmp_path, first_run
):
    def ingest_and_verify(hours_to_load):
        rows = [
            entry(datetime(2023, 5, day), hours_to_load[day % 2], mrn, code)
            for day in range(1, 5)
            for mrn in (None, "", " ", "1", "1")
            for code in (None, "", "I10", "I10,E11.9")
        ]
        add_rows(input_dir, "patient_diagnoses", [*rows, rows[0] | {"noted_at": None}])
        daily_df = stream_diagnosis_volume(
            spark, input_dir, output_dir=str(tmp_path / "output")
        )
        assert_matches_sql(daily_df, "stream_diagnosis_volume", input_dir)

    input_dir = write_tables(tmp_path / "input")
    with session_settings(spark, first_run):
        ingest_and_verify((1, 200))
    ingest_and_verify((200, 1))


def test_episode_ends_only_when_inactivity_gap_exceeds_720_hours(spark, tmp_path):
    event_times = [
        datetime(2023, 1, 1, 8),
        datetime(2023, 1, 31, 8),
        datetime(2023, 3, 2, 8, 0, 1),
    ]
    input_dir = write_tables(
        tmp_path,
        patient_diagnoses=[
            *map(entry, event_times),
            entry(event_times[0], code="I10, E11.9,Z00"),
        ],
        ccm_codes=[{"diagnoses": "I10"}, {"diagnoses": "E11.9"}],
    )
    assert sorted(
        row[2:] for row in stream_care_episodes(spark, input_dir).collect()
    ) == [
        (date(2023, 1, 1), date(2023, 1, 31), 3, 2),
        (date(2023, 3, 2), date(2023, 3, 2), 1, 1),
    ]


def test_polling_stream_runs_until_stopped(spark, tmp_path):
    def append_roster_row(row_id):
        row = make_export_row(
            PAYER_ONLY, row_id, mrn=str(row_id), secondary_insurance="A"
        )
        add_rows(input_dir, "roster_payer_only", [row])

    input_dir = write_tables(tmp_path)
    stream_options = StreamOptions(poll_every="200 milliseconds")
    tables = {
        "roster_payer_only": InputStreams(spark, input_dir, stream_options)[
            "roster_payer_only"
        ],
        "exclusions": InputFolder(spark, input_dir)["exclusions"],
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_payer_screening, spark, tables, pace=stream_options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for row_id in (1, 2):
                    append_roster_row(row_id)
                    query.processAllAvailable()
            finally:
                query.stop()
    assert sorted(row.row_id for row in future.result().collect()) == [1, 2]


def test_state_store_settings_do_not_leak_into_session(spark, empty_dir):
    stream_payer_screening(spark, empty_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
