"""Tests for reading and validating raw tables and ingesting order files."""

import pytest
from pyspark.sql import functions as F

from comptoir import Source, SourceError
from comptoir.sources.order_files import ingest_order_lines
from comptoir.sources.schemas import CORE_TABLES, SCHEMAS
from tests.comparing import assert_matches_sql_spec, assert_same_rows
from tests.sessions import settings, stopping_at
from tests.shops import WORKED_EXAMPLE, ts, write_shop


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_tables_round_trip_through_other_file_formats(
    spark, example, tmp_path, file_format
):
    for table, df in Source(spark, example).read_all().items():
        df.write.save(str(tmp_path / table), file_format, header=True)
        reloaded_df = Source(spark, str(tmp_path), file_format).read(table)
        assert reloaded_df.dtypes == list(SCHEMAS[table].items())
        assert_same_rows(reloaded_df, df)


def test_reads_source_tables_from_catalog_database(spark, example, warehouse):
    tables = Source(spark, example).read_all()
    for table, df in tables.items():
        warehouse.replace(table, df)
    for table, df in Source(spark, warehouse.database).read_all().items():
        assert_same_rows(df, tables[table])
    with pytest.raises(SourceError, match="table raw_order_updates is missing"):
        Source(spark, warehouse.database).read("raw_order_updates")


def test_reports_all_validation_failures_in_one_error(spark, example, tmp_path):
    source = Source(spark, example)
    write_shop(tmp_path, {table: WORKED_EXAMPLE[table] for table in CORE_TABLES[:2]})
    source.read("raw_payments").withColumn(
        "payment_value", F.lit("much")
    ).write.parquet(f"{tmp_path}/raw_payments")
    source.read("raw_customers").drop("customer_city").write.parquet(
        f"{tmp_path}/raw_customers"
    )
    with pytest.raises(SourceError) as exc_info:
        Source(spark, str(tmp_path)).read_all()
    assert (
        "raw_payments.payment_value is string, which is not compatible with double"
        in str(exc_info.value)
    )
    assert "raw_customers.customer_city is missing" in str(exc_info.value)
    assert "table raw_products is missing" in str(exc_info.value)


def test_columns_are_reordered_cast_and_pruned_to_match_schema(
    spark, example, tmp_path
):
    raw_df = Source(spark, example).read("raw_orders").limit(1)
    raw_df.select(F.lit("x").alias("extra"), *reversed(raw_df.columns)).withColumns(
        {
            "order_id": F.lit(7),
            "order_purchase_timestamp": F.expr("TIMESTAMP '2024-03-10 02:30:00Z'"),
        }
    ).write.parquet(f"{tmp_path}/raw_orders")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        orders = Source(spark, str(tmp_path)).read("raw_orders")
        assert orders.dtypes == list(SCHEMAS["raw_orders"].items())
        assert orders.select("order_id", "order_purchase_timestamp").first() == (
            "7",
            ts("2024-03-10 02:30"),
        )


def test_empty_folder_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "raw_payments").mkdir()
    payments = Source(spark, str(tmp_path)).read("raw_payments")
    assert (payments.dtypes, payments.count()) == (
        list(SCHEMAS["raw_payments"].items()),
        0,
    )


def test_reingestion_appends_only_new_order_lines(spark, untidy, warehouse):
    lines = Source(spark, untidy).read("raw_order_file_lines")
    ingest_order_lines(lines.filter("line_id < 100"), warehouse)
    with stopping_at("rejected_order_lines"):
        ingest_order_lines(lines, warehouse)
    for _ in range(2):
        assert_matches_sql_spec(
            ingest_order_lines(lines, warehouse), "ingest_order_files", untidy
        )

    rejected_df = spark.table(warehouse.full_name("rejected_order_lines"))
    assert {row.reject_reason for row in rejected_df.collect()} == {
        "field_count",
        "bad_time",
    }
    assert rejected_df.select(*lines.columns).exceptAll(lines).isEmpty()
