"""Check that streaming output is independent of batch boundaries, batch order and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from hubtally.definitions import load_sql_definition
from hubtally.sources.schemas import get_schema_ddl
from hubtally.sources.warehouse import read_table
from hubtally.streaming.alerts import DriverIdAlerts, stream_driver_id_alerts
from hubtally.streaming.counts import (
    DailyBuyersSellers,
    DriverDayCounts,
    StationHourlyThroughput,
)
from hubtally.streaming.job import REPLAY_BATCHES
from hubtally.streaming.parcels import (
    AssignmentMatch,
    FirstFeeding,
    LatestStatus,
    ScanIngest,
)
from tests.support import (
    MIDNIGHT_EPOCH,
    assert_matches_sql,
    day,
    make_df,
    order,
    collect_sorted_rows,
    make_scan,
    run_concurrently,
)

STREAM_JOBS = {
    "stream_scan_dedup_ingest": ScanIngest,
    "stream_driver_day_counts": DriverDayCounts,
    "stream_first_feeding": FirstFeeding,
    "stream_parcel_latest_status": LatestStatus,
    "stream_station_hourly_throughput": StationHourlyThroughput,
    "stream_assignment_delivery_match": AssignmentMatch,
    "stream_driver_id_alerts": DriverIdAlerts,
    "stream_daily_buyers_sellers": DailyBuyersSellers,
}


@pytest.fixture
def land(spark, tmp_path):
    def append_rows(feed, *rows):
        make_df(spark, get_schema_ddl(feed), rows).write.mode("append").parquet(
            f"{tmp_path}/in/{feed}"
        )
        return f"{tmp_path}/in"

    return append_rows


def run_with_interruption(job_cls, spark, tables, base_dir):
    """Run two overlapping, out-of-order batches, failing after the first is processed but before it is checkpointed."""

    class FailBeforeCheckpointJob(job_cls):
        def absorb(self, batch_df):
            super().absorb(batch_df)
            raise RuntimeError("stopped")

    def write_batch(hash_buckets):
        for feed in job_cls.feeds:
            df = read_table(spark, tables, feed)
            batch_df = df.filter(
                f"pmod(hash({', '.join(df.columns)}), 3) IN {hash_buckets}"
            )
            batch_df.write.mode("append").parquet(f"{base_dir}/in/{feed}")

    write_batch((0, 1))
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailBeforeCheckpointJob(spark, tables, f"{base_dir}/out").run(f"{base_dir}/in")
    write_batch((1, 2))
    return job_cls(spark, tables, f"{base_dir}/out").run(f"{base_dir}/in")


@pytest.fixture(scope="module")
def interrupted_results(request, spark, small_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        return run_with_interruption(
            STREAM_JOBS[name], spark, small_tables, root / name
        )

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_output_is_unaffected_by_batch_order_overlap_and_restart(
    interrupted_results, small_tables, name
):
    assert_matches_sql(
        interrupted_results[name].result(), load_sql_definition(name), small_tables
    )


def replay_with_interruption(job_cls, spark, tables, target):
    """Fail a replay on its last batch, then rerun it twice. Return the result and the batch sizes of each run."""
    batch_sizes_by_run = []

    class FailOnceJob(job_cls):
        def absorb(self, batch_df):
            batch_sizes_by_run[-1].append(batch_df.count())
            if (
                len(batch_sizes_by_run) == 1
                and len(batch_sizes_by_run[0]) == REPLAY_BATCHES
            ):
                raise RuntimeError("stopped")
            super().absorb(batch_df)

    def run_replay():
        batch_sizes_by_run.append([])
        return FailOnceJob(spark, tables, target).run()

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_replay()
    run_replay()
    return run_replay(), batch_sizes_by_run


@pytest.fixture(scope="module")
def resumed_replays(request, spark, small_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("replays")
    yield from run_concurrently(
        request,
        lambda name: replay_with_interruption(
            STREAM_JOBS[name], spark, small_tables, root / name
        ),
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_resumed_replay_processes_only_uncommitted_batch(
    resumed_replays, small_tables, name
):
    result_df, (interrupted_sizes, resumed_sizes, rerun_sizes) = resumed_replays[
        name
    ].result()
    assert (resumed_sizes, rerun_sizes) == (interrupted_sizes[-1:], [])
    assert_matches_sql(result_df, load_sql_definition(name), small_tables)


def test_replay_resumes_with_partitioned_source(spark, small_tables, tmp_path):
    scans_df = read_table(spark, small_tables, "tracking_log")
    scans_df.write.partitionBy("grass_date").parquet(f"{tmp_path}/tracking_log.parquet")
    result_df, (interrupted_sizes, resumed_sizes, rerun_sizes) = (
        replay_with_interruption(ScanIngest, spark, str(tmp_path), f"{tmp_path}/out")
    )
    assert (sum(interrupted_sizes), resumed_sizes, rerun_sizes) == (
        scans_df.count(),
        interrupted_sizes[-1:],
        [],
    )
    assert_matches_sql(
        result_df, load_sql_definition("stream_scan_dedup_ingest"), small_tables
    )


def test_replay_orders_by_ingest_time_and_picks_up_new_rows(spark, tmp_path):
    def append_scans(*hours):
        for hour in hours:
            df = make_df(
                spark,
                get_schema_ddl("tracking_log"),
                [make_scan(str(hour), 8, ingest_time=datetime(2024, 10, 1, hour))],
            )
            df.write.mode("append").parquet(f"{tmp_path}/tracking_log.parquet")

    processed_batches = []

    class BatchRecordingJob(StationHourlyThroughput):
        def absorb(self, batch_df):
            processed_batches.append(collect_sorted_rows(batch_df, "shipment_id"))
            super().absorb(batch_df)

    append_scans(3, 1, 2)
    job = BatchRecordingJob(spark, str(tmp_path), f"{tmp_path}/out")
    job.run()
    assert processed_batches == [[("1",)], [("2",)], [("3",)]]
    append_scans(4)
    assert collect_sorted_rows(job.run(), "scans") == [(4,)]


def test_running_query_updates_output_table(spark, land, tmp_path):
    job = LatestStatus(spark, {}, f"{tmp_path}/out")
    query = job.start(
        land(
            "tracking_log",
            make_scan("a", 4, ctime=MIDNIGHT_EPOCH + 9, content_station_id=None),
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [("a", 4, MIDNIGHT_EPOCH + 9, None)]
        land("tracking_log", make_scan("a", 2, content_station_id=5))
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [("a", 4, MIDNIGHT_EPOCH + 9, 5)]
    finally:
        query.stop()


def test_restart_from_checkpoint_skips_processed_files(spark, land, tmp_path):
    landing_dir = land("tracking_log", make_scan("a", 4))
    ScanIngest(spark, {}, f"{tmp_path}/out").run(landing_dir)
    restarted_job = ScanIngest(spark, {}, f"{tmp_path}/out")
    processed_batches = []
    restarted_job.absorb = processed_batches.append
    assert restarted_job.run(landing_dir).count() == 1
    assert processed_batches == []


def test_parcel_sizes_are_cached_until_order_files_change(spark, tmp_path):
    def append_order(shipment_id):
        orders_df = make_df(
            spark, get_schema_ddl("delivery_orders"), [order(shipment_id)]
        )
        orders_df.write.mode("append").parquet(f"{tmp_path}/delivery_orders.parquet")

    append_order("a")
    job = DriverDayCounts(spark, str(tmp_path), f"{tmp_path}/out")
    assert job.parcel_sizes() is job.parcel_sizes()
    append_order("b")
    assert collect_sorted_rows(job.parcel_sizes()) == [
        ("a", "non_bulky"),
        ("b", "non_bulky"),
    ]


def test_failure_between_ledger_and_counts_writes_loses_no_data(
    spark, land, tmp_path, monkeypatch
):
    at_cutoff = datetime(2024, 10, 2)
    after_cutoff = datetime(2024, 10, 2, microsecond=1)
    scans = [
        make_scan("a", 8, ingest_time=at_cutoff),
        make_scan("b", 8, ingest_time=after_cutoff),
        make_scan(None, 8),
    ]
    landing_dir = land("tracking_log", *scans)
    job = StationHourlyThroughput(spark, {}, f"{tmp_path}/out")
    with monkeypatch.context() as patch:
        patch.setattr(job, "measures", list)
        with pytest.raises(StreamingQueryException):
            job.run(landing_dir)
    assert job.ledger.exists and not job.counts.exists
    assert collect_sorted_rows(job.run(landing_dir)) == [
        (1, datetime(2024, 10, 1), 2, 1)
    ]
    assert collect_sorted_rows(job.late_scans.read(), "shipment_id") == [("b",)]


def test_assignments_match_deliveries_across_midnight_in_any_arrival_order(
    spark, land, tmp_path
):
    job = AssignmentMatch(spark, {}, f"{tmp_path}/out")
    assigned_time = MIDNIGHT_EPOCH - 1
    deadline = assigned_time + 43_200
    first_batch = [
        make_scan("a", 2, ctime=assigned_time),
        make_scan("b", 4, ctime=deadline),
        make_scan("c", 2, ctime=assigned_time),
    ]
    assert collect_sorted_rows(
        job.run(land("tracking_log", *first_batch)), "shipment_id", "is_missed"
    ) == [("a", 1), ("c", 1)]
    job.run(
        land(
            "tracking_log",
            make_scan("a", 4, ctime=deadline),
            make_scan("c", 4, ctime=deadline + 1),
        )
    )
    result_df = job.run(land("tracking_log", make_scan("b", 2, ctime=assigned_time)))
    assert collect_sorted_rows(result_df, "shipment_id", "delivered_time") == [
        ("a", deadline),
        ("b", deadline),
        ("c", None),
    ]


def test_late_roster_row_retracts_alert(spark, land, tmp_path):
    def run_alerts(*driver_days):
        rows = [
            {"driver_name": "Ana", "driver_id": driver_id, "status_date": day(n)}
            for driver_id, n in driver_days
        ]
        return collect_sorted_rows(
            stream_driver_id_alerts(
                spark, {}, landing=land("driver_days", *rows), target=f"{tmp_path}/out"
            )
        )

    assert run_alerts((1, 2), (2, 3), (1, 4)) == [("Ana", 2, day(3), 1)]
    assert run_alerts((2, -5)) == [("Ana", 1, day(2), 2)]
