"""Check that physical plans scale to large inputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, spark_partition_id

from hubtally.operators import merges, sequences
from hubtally.operators.joins import lookup
from hubtally.operators.merges import insert_new
from hubtally.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_CONF,
    join_distinct,
    salted_lookup,
)
from hubtally.periods import AS_OF, FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.detail import (
    SCAN_GRAIN,
    find_skewed_parcels,
    lastmile_scan_detail,
    aggregate_orders_by_parcel,
)
from hubtally.plans.lastmile.feeding import fed_counts_by_driver_day
from hubtally.plans.lastmile.report import productivity
from hubtally.plans.lastmile.scans import get_driver_scans
from hubtally.plans.lastmile.upkeep import lastmile_half_month_backfill
from hubtally.plans.marketplace.dashboard import dashboard
from hubtally.plans.parcels.journeys import delivery_attempts, parcel_milestones
from hubtally.plans.roster.changes import change_tags
from hubtally.sources.files import Folder
from hubtally.sources.scratch import materialise, write_partitioned
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Warehouse, read_table
from hubtally.streaming.job import REPLAY_BATCHES
from hubtally.streaming.parcels import ScanIngest
from tests.support import day, get_physical_plan, collect_sorted_rows, make_scan, source

# Spark settings that make small tables get the same plans as large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_lookup_uses_skew_join_against_own_aggregate(spark, settings):
    settings(LARGE_INPUT_SETTINGS)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    assert joined_df.toArrow().num_rows == 40_001
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_lookup_distributes_duplicate_rows_without_aqe(spark, settings):
    settings({**LARGE_INPUT_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(48_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_lookup(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy("task").agg(count("count"))
            )
        )
        < 16_000 / 4
    )


def test_salted_lookup_distributes_hot_key_from_single_partition(spark, settings):
    settings({**LARGE_INPUT_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    struct_expr = "named_struct('odd.name', id, 'tags', map('a', id)) AS `the.rest`"
    df = materialise(
        spark.range(48_000, numPartitions=1).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", struct_expr
        )
    )
    joined_df = salted_lookup(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy("task").agg(count("count"))
        )
    ]
    assert sum(partition_sizes) == 48_000 and max(partition_sizes) < 16_000 / 4


@pytest.mark.parametrize("time", ["id", "0"], ids=["distinct rows", "copies"])
def test_hot_key_ranges_are_bounded_by_input_partition_size(spark, monkeypatch, time):
    materialised_dfs = []
    monkeypatch.setattr(
        sequences,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    df = materialise(
        spark.range(16_000, numPartitions=16).selectExpr("1 AS key", f"{time} AS time")
    )
    rows_per_partition = 16_000 / df.rdd.getNumPartitions()
    assert (
        sequences.SequenceWindow(["key"], ["time"], previous=["time"])
        .over(df)
        .filter("prev_time IS NULL")
        .count()
        == 1
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                materialised_dfs[0].groupBy("_range").count()
            )
        )
        <= 1.5 * rows_per_partition
    )


def test_non_skewed_keys_are_shuffled_once(spark, medium_tables):
    tags_df = change_tags(read_table(spark, medium_tables, "driver_days"))
    for result_df in (
        tags_df,
        delivery_attempts(spark, medium_tables),
        parcel_milestones(spark, medium_tables),
    ):
        assert get_physical_plan(result_df).count("Exchange") == 1


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def make_skewed_wide_df(spark, num_rows, key_expr):
    payload_exprs = [f"md5(string(key)) AS {name}" for name in "abc"]
    keys_df = spark.range(num_rows, numPartitions=4).selectExpr(f"{key_expr} AS key")
    return keys_df.selectExpr(
        "key", "date_add(DATE'2024-10-01', IF(key < 0, 1, 0)) AS day", *payload_exprs
    )


def test_insert_new_shuffles_wide_rows_once_and_splits_large_partition(
    spark, settings, written_plans, tmp_path
):
    # AQE's default 1 MB minimum partition size would coalesce all the test data into one partition.
    settings(
        {
            **LARGE_INPUT_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    table = OutputTable(spark, str(tmp_path), slice_by="day")
    for num_rows in (8_000, 16_000, 16_000):
        batch_df = make_skewed_wide_df(spark, num_rows, f"id % {num_rows // 2}")
        insert_new(table, batch_df, ["key"])
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            batch_df.distinct()
        )
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1, 1]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                table.read().groupBy(input_file_name()).count()
            )
        )
        < 8_000 / 10
    )


def test_insert_new_scales_task_count_with_batch_size(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(merges, "_ROWS_PER_RANGE", 500, raising=False)
    table = OutputTable(spark, str(tmp_path), slice_by="day")
    for num_rows in (0, 4_000, 12_000):
        batch_df = make_skewed_wide_df(spark, num_rows, "id DIV 2")
        insert_new(table, batch_df, ["key"])
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            batch_df.distinct()
        )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                table.read().groupBy(input_file_name()).count()
            )
        )
        < 500
    )


def test_replay_stages_batches_without_sorting(spark, monkeypatch, tmp_path):
    scans = [
        make_scan(shipment_id, None, grass_date=day(day_number))
        for day_number in range(1, 7)
        for shipment_id in ("a", "", None)
    ]
    tables = source(
        spark, tracking_log=[*scans, *scans, make_scan("b", 4, ingest_time=None)]
    )
    spark.sql(
        "CREATE TABLE parts (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def write_plan_has_sort():
        return (
            "Sort"
            in spark.sql(
                "EXPLAIN INSERT INTO parts SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )

    def partition_by_spy(writer, column):
        sort_flags.append(write_plan_has_sort())
        assert (
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            > REPLAY_BATCHES
        )
        return original_partition_by(writer, column)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    ScanIngest(spark, tables)._lay_out(Folder(spark, str(tmp_path)), REPLAY_BATCHES)
    assert sort_flags == [False] and write_plan_has_sort()
    spark.sql("DROP TABLE parts")

    batches_df = spark.read.parquet(f"{tmp_path}/batches/waiting/tracking_log")
    assert collect_sorted_rows(batches_df.drop("delivery")) == collect_sorted_rows(
        tables["tracking_log"]
    )
    assert batches_df.select("delivery").distinct().count() == REPLAY_BATCHES


def test_concurrent_partitioned_writes_restore_session_config(spark, tmp_path):
    df = spark.range(30).selectExpr("id", "id % 3 AS part")
    paths = [f"{tmp_path}/{n}" for n in range(8)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda path: write_partitioned(df, "part", path), paths))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert all(
        collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)
        for path in paths
    )


def test_insert_new_deduplicates_hot_key_before_shuffle(spark, written_plans, tmp_path):
    table = OutputTable(spark, str(tmp_path), slice_by="day")
    batch_df = make_skewed_wide_df(spark, 600, "IF(id < 400, 0, id)")
    insert_new(table, batch_df, ["key"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(batch_df.distinct())
    assert "partial_first" in written_plans[0].rpartition("Exchange")[2]


def test_productivity_prunes_partitions_and_columns(
    spark, settings, small_tables, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    tables = dict(Warehouse(spark, small_tables))
    tables["tracking_log"].write.partitionBy("grass_date").parquet(
        f"{tmp_path}/tracking_log.parquet"
    )
    tables["tracking_log"] = read_table(spark, str(tmp_path), "tracking_log")
    plan = get_physical_plan(productivity(tables, Period(FIRST_DAY, LAST_DAY)))
    file_scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "tracking_log" in line
    ]
    assert len(file_scans) == 2
    assert all(
        re.search(r"PartitionFilters: \[[^]]*>= 2024-10-01[^]]*<= 2024-10-15", line)
        for line in file_scans
    )
    assert all("In(status" in line and "order_path" not in line for line in file_scans)
    assert not any(
        node in plan
        for node in ("Expand", "NestedLoopJoin", "CartesianProduct", "Python")
    )


def count_parcel_shuffles(plan):
    return len(
        re.findall(
            r"Exchange hashpartitioning\((coalesce\()?(_other_)?shipment_id", plan
        )
    )


@pytest.mark.parametrize(
    "job",
    [lastmile_scan_detail, fed_counts_by_driver_day, None],
    ids=["detail", "fed", "report"],
)
def test_orders_are_read_once_and_each_join_side_is_shuffled_once(
    spark, settings, small_tables, job
):
    settings(
        {
            **LARGE_INPUT_SETTINGS,
            HOT_KEY_ROWS_CONF: "5000",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    result_df = (
        job(spark, small_tables)
        if job
        else productivity(Warehouse(spark, small_tables), Period(FIRST_DAY, LAST_DAY))
    )
    plan = get_physical_plan(result_df)
    assert plan.count("delivery_orders.parquet") == 1
    assert count_parcel_shuffles(plan) == 2
    assert not re.search(r"Exchange hashpartitioning\(.*delivered_", plan)


def test_backfill_reads_orders_once(spark, small_tables, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tables = dict(Warehouse(spark, small_tables))
    orders_df = tables["delivery_orders"]
    tables["delivery_orders"] = orders_df.mapInArrow(count_rows, orders_df.schema)
    lastmile_half_month_backfill(spark, tables, target=tmp_path)
    assert len(OutputTable(spark, tmp_path).notes["finished"]) >= 3
    assert rows_read.value == orders_df.count()


def test_join_distinct_balances_output_when_both_sides_are_skewed(
    spark, settings, large_tables
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            HOT_KEY_ROWS_CONF: str(DEFAULT_HOT_KEY_ROWS),
        }
    )
    tables = dict(Warehouse(spark, large_tables))
    period = Period(FIRST_DAY, LAST_DAY)
    for name in ("tracking_log", "delivery_orders"):
        tables[name] = tables[name].withColumn(
            "shipment_id", expr("IF(pmod(hash(*), 3) = 0, 'hot', shipment_id)")
        )
    scans_df = get_driver_scans(tables, period).select(*SCAN_GRAIN)
    orders_df = aggregate_orders_by_parcel(tables["delivery_orders"])
    pairs_df = join_distinct(
        scans_df,
        orders_df,
        "shipment_id",
        find_skewed_parcels(tables["tracking_log"], period),
    )
    pairs_per_partition = [
        n
        for _, n in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).agg(F.sum(F.size("weighed")))
        )
    ]
    assert sum(pairs_per_partition) > 1_000_000
    assert max(pairs_per_partition) < sum(pairs_per_partition) / 10


def test_reports_do_not_force_broadcast_joins(spark, settings, small_tables):
    settings(LARGE_INPUT_SETTINGS)
    tables = Warehouse(spark, small_tables)
    for result_df in (
        dashboard(tables, AS_OF),
        productivity(tables, Period(FIRST_DAY, LAST_DAY)),
    ):
        assert "Broadcast" not in get_physical_plan(result_df)
