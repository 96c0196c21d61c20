"""Tests for skewed joins, bitmap filtering and intermediate table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from comptoir.llm.tables import BitmapFilter, intermediate_tables, join_groups
from tests.comparing import assert_same_rows
from tests.sessions import settings


def test_join_groups_spreads_hot_key_across_partitions(spark, without_broadcasts):
    members_df = spark.range(30_000).selectExpr(
        "id AS lane", "if(id < 10000, -1, id % 997) AS key"
    )
    groups_df = members_df.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_groups(members_df, groups_df, "key", "count")
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(F.spark_partition_id())
                .agg(F.count("*"))
                .collect()
            )
            < 3_000
        )
        assert_same_rows(joined_df, members_df.join(groups_df, "key"))


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    bitmap_filter = BitmapFilter(df.filter("id % 20 = 0"))
    matched_ids = {row.id for row in bitmap_filter.passing(df, F.col("id")).collect()}
    assert matched_ids >= set(range(0, 20_000, 20)) and len(matched_ids) < 1_500
    assert bitmap_filter.failing(df, F.col("id")).count() == 20_000 - len(matched_ids)


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    with intermediate_tables(spark) as materialize:
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
