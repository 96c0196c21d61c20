"""Tests that streaming tables match their batch results regardless of batching, interruptions and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from comptoir import Shop
from comptoir.plans import streams
from comptoir.session import scratch_folder, spooled
from comptoir.streaming.checks import stream_checks
from comptoir.streaming.runner import StaticLookupTable, MicroBatch
from tests.comparing import assert_matches_sql_spec, assert_same_rows
from tests.sessions import ONLY_MEASURED_BROADCASTS, returning_bytes, settings
from tests.shops import WORKED_EXAMPLE, write_shop

# Maps each job to its streaming source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_mart_general": (["raw_orders"], "live_mart_general"),
    "stream_delivery_mart": (["raw_order_updates"], "live_mart_delivery_delay_changes"),
    "stream_daily_revenue": (["raw_payments"], "live_daily_revenue"),
    "stream_hourly_orders": (["raw_orders"], "live_hourly_orders"),
    "stream_customer_metrics": (
        ["raw_orders", "raw_payments"],
        "live_customer_metrics_changes",
    ),
    "stream_payment_checks": (["raw_payments"], "live_stg_payments_report"),
}


def test_every_payment_is_either_clean_or_quarantined(spark, untidy, warehouse):
    streams.stream_payment_checks(spark, untidy, warehouse.database, files_per_batch=2)
    clean_df, quarantined_df = (
        spark.table(warehouse.full_name(f"live_stg_payments_{suffix}"))
        for suffix in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")).drop("batch"),
        Shop(spark, untidy).payments,
    )
    assert clean_df.dropna().filter("payment >= 0").count() == clean_df.count()
    assert {"expression:payment", "not_null:order_id"} <= {
        row.reasons for row in quarantined_df.collect()
    }


def test_stream_checks_reject_uniqueness_checks(spark, example, warehouse):
    with pytest.raises(ValueError, match="unique:order_id"):
        stream_checks(
            "stg_orders", Shop(spark, example).source.stream("raw_orders"), warehouse
        )


def test_running_stream_makes_new_payments_visible_to_readers(
    spark, warehouse, tmp_path
):
    folder = write_shop(tmp_path, WORKED_EXAMPLE)
    table = warehouse.full_name("live_daily_revenue")

    def wait_for_revenue(expected):
        deadline = time.monotonic() + 120
        while (
            not spark.catalog.tableExists(table)
            or spark.sql(f"SELECT sum(ca) FROM {table}").first()[0] != expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streams.stream_daily_revenue,
            spark,
            folder,
            warehouse.database,
            every="1 second",
        )
        try:
            wait_for_revenue(306)
            write_shop(
                tmp_path / "incoming",
                {"raw_payments": [("o8", 1, "wallet", 1, 10.0)]},
                part=1,
            )
            new_file = "raw_payments.parquet/part-001.parquet"
            (tmp_path / "incoming" / new_file).rename(tmp_path / new_file)
            wait_for_revenue(316)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_large_tables_are_prefiltered_only_for_small_batches(spark):
    df = spark.range(5000).selectExpr("string(id % 1000) AS key", "id")
    keys_df = spark.range(3).selectExpr("string(id) AS key")
    batch = MicroBatch(keys_df, 0, scratch_folder(spark, "test"))
    with settings(spark, ONLY_MEASURED_BROADCASTS):
        assert_same_rows(*batch.narrow(keys_df, df), df.filter("id % 1000 < 3"))
        assert batch.narrow(df.select("key"), df)[0] is df


def test_large_batch_prefilters_table_without_broadcasting_keys(spark):
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS key", "id"
    )
    keys_df = spark.range(20_000, numPartitions=2).selectExpr(
        "sha2(string(id), 256) AS key"
    )
    batch = MicroBatch(keys_df, 0, scratch_folder(spark, "test"))
    with settings(spark, ONLY_MEASURED_BROADCASTS), returning_bytes(
        spark, at_most=20_000 * 64 // 4
    ):
        [filtered_df] = batch.narrow(keys_df, df)
    assert (
        filtered_df.filter("id < 20000").count() == 20_000
        and filtered_df.count() < 40_000
    )


def test_static_lookup_table_is_pruned_after_first_batch(spark, small_buckets):
    df = spooled(spark.range(5_000).selectExpr("string(id % 1000) AS key", "id"))
    lookup_table = StaticLookupTable(df, "key")
    key_df = df.filter("id = 7").select("key")
    assert lookup_table.near(key_df) is df
    assert lookup_table.near(key_df).count() < 5_000 / 3
    assert_same_rows(
        lookup_table.near(key_df).filter("key = '7'"), df.filter("key = '7'")
    )


def test_stream_over_clustered_tables_matches_batch_result(
    spark, untidy, warehouse, small_buckets
):
    result = streams.stream_mart_general(
        spark, untidy, warehouse.database, files_per_batch=1
    )
    assert_matches_sql_spec(result, "stream_mart_general", untidy)
