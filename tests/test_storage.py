"""Tests for atomic table updates, recovery from catalog loss, and idempotent batch writes."""

import re
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comptoir import Shop, Warehouse
from comptoir.operators.summaries import add_increments
from comptoir.session import temporary_folder
from comptoir.storage.exports import export_table
from comptoir.storage.incremental import (
    AppendTable,
    KeyedTable,
    StateTable,
    SummaryTable,
)
from comptoir.storage.paths import StoragePath
from tests.comparing import assert_same_rows
from tests.sessions import WITHOUT_BROADCASTS, returning_bytes, settings, stopping_at
from tests.shops import make_df

SCHEMA = "name string, amount bigint"


def read_catalog_table(warehouse, table):
    return warehouse.spark.table(warehouse.full_name(table))


def test_replace_preserves_snapshot_for_active_readers(spark, warehouse):
    old_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(5))
    assert (old_df.count(), read_catalog_table(warehouse, "numbers").count()) == (3, 5)
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.superseded("numbers")
    ] == [3]


def test_ids_are_compressed_on_disk(spark, warehouse):
    warehouse.replace("ids", spark.range(50_000).selectExpr("md5(string(id)) AS id"))
    assert warehouse.path(warehouse.current("ids")).size() < 50_000 * 32 * 0.7


def test_failed_rebuild_preserves_previous_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        warehouse.replace(
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "bad row").isNull()),
        )
    with stopping_at("numbers"):
        warehouse.replace("numbers", spark.range(9))
    assert (
        read_catalog_table(warehouse, "numbers").count()
        == warehouse.table("numbers").count()
        == 3
    )


def test_replace_supports_schema_and_partitioning_changes(spark, warehouse):
    df = make_df(spark, [("a", 1), (None, 2)], SCHEMA)
    warehouse.replace("things", spark.range(3))
    for partition_by in ([], ["name"], ["amount"], []):
        assert_same_rows(warehouse.replace("things", df, partition_by), df)
    assert [
        table.name
        for table in spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    ] == ["things"]


@pytest.mark.parametrize(
    "old_layout, new_layout", [([], ["name"]), (["name"], ["amount"])]
)
def test_table_stays_readable_if_interrupted_after_any_catalog_statement(
    spark, warehouse, old_layout, new_layout
):
    df = make_df(spark, [("a", 1), (None, 2)], SCHEMA)
    original_sql = spark.sql
    warehouse.replace("things", df, old_layout)
    for max_statements in range(4):
        remaining_calls = iter(range(max_statements))

        def execute_or_interrupt(statement):
            if next(remaining_calls, None) is None:
                raise InterruptedError
            return original_sql(statement)

        with patch.object(spark, "sql", execute_or_interrupt), suppress(
            InterruptedError
        ):
            warehouse.replace("things", df.withColumn("more", F.lit(0)), new_layout)
        assert_same_rows(read_catalog_table(warehouse, "things").select(df.columns), df)
    assert "more" in read_catalog_table(warehouse, "things").columns


def test_retention_removes_only_old_builds_from_current_run(spark, warehouse):
    with patch("comptoir.storage.paths._made_here", set()):
        warehouse.replace("numbers", spark.range(9))
    folder = Path(urlparse(str(warehouse.root)).path, "numbers")
    (folder / "notes.txt").write_text("keep me")
    for num_rows in range(5):
        Warehouse(spark, warehouse.database, kept_builds=2).replace(
            "numbers", spark.range(num_rows)
        )
    assert sorted(
        pq.read_table(build).num_rows for build in folder.glob("build_*")
    ) == [3, 4, 9]
    assert (folder / "notes.txt").exists() and len(warehouse.superseded("numbers")) == 2


def test_tables_are_recovered_without_catalog_entries(spark, warehouse):
    df = make_df(spark, [("a", 1)], SCHEMA)
    warehouse.replace("whole", df)
    AppendTable(warehouse, "growing", SCHEMA).append(df)
    recovered_warehouse = Warehouse(
        spark, f"{warehouse.database}_again", str(warehouse.root)
    )
    assert_same_rows(recovered_warehouse.table("whole"), df)
    assert_same_rows(AppendTable(recovered_warehouse, "growing", SCHEMA).read(), df)
    with pytest.raises(LookupError):
        recovered_warehouse.table("absent")


def test_replace_rejects_table_not_owned_by_warehouse(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.full_name("theirs"))
    with pytest.raises(FileExistsError):
        warehouse.replace("theirs", spark.range(9))
    assert read_catalog_table(warehouse, "theirs").count() == 2


@pytest.mark.parametrize("after_commit", [False, True])
def test_replayed_batch_is_appended_once(spark, warehouse, after_commit):
    df = make_df(spark, [("a", 1)], SCHEMA)
    AppendTable(warehouse, "log", SCHEMA).append(df, 0)
    with stopping_at("log", after_commit=after_commit):
        AppendTable(warehouse, "log", SCHEMA).append(df, 1)
    AppendTable(warehouse, "log", SCHEMA).append(df, 1)
    assert_same_rows(read_catalog_table(warehouse, "log"), [("a", 1, 0), ("a", 1, 1)])


def test_replayed_batch_is_added_to_totals_once(spark, warehouse):
    df = make_df(spark, [("a", 1), (None, 10)], SCHEMA)
    for batch_id in (0, 1, 1):
        SummaryTable(warehouse, "totals", df).update(
            lambda totals: add_increments(totals, df, "name"), batch_id
        )
    assert_same_rows(read_catalog_table(warehouse, "totals"), [("a", 3), (None, 30)])


@pytest.mark.parametrize("fold_every", [2, 100])
def test_upserts_and_deletes_rows_by_key(spark, warehouse, fold_every):
    initial_df = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], SCHEMA
    )
    changes = [
        (["a", "b"], [("a", 6)]),
        ([None, "d"], [("d", 7), ("d", 7)]),
        (["b", "a"], [("b", 8)]),
    ]
    for keys, rows in changes:
        table = KeyedTable(
            warehouse, "keyed", ["name"], lambda: initial_df, fold_every=fold_every
        )
        previous_df = table.read()
        table.replace(
            make_df(spark, [(key,) for key in keys], "name string"),
            make_df(spark, rows, SCHEMA),
        )
    assert_same_rows(previous_df, [("a", 6), ("c", 4), ("d", 7), ("d", 7)])
    assert_same_rows(
        read_catalog_table(warehouse, "keyed"), [("b", 8), ("c", 4), ("d", 7), ("d", 7)]
    )


@pytest.mark.parametrize("max_pending_bytes", [0, 1_000])
def test_reads_do_not_shuffle_snapshot_regardless_of_change_size(
    spark, warehouse, capsys, max_pending_bytes
):
    initial_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS name", "id"
    )
    with settings(spark, WITHOUT_BROADCASTS):
        table = KeyedTable(
            warehouse,
            "keyed",
            ["name"],
            lambda: initial_df,
            max_pending_bytes=max_pending_bytes,
        )
        table.replace(make_df(spark, [("1",)], "name string"), initial_df.limit(0))
        df = read_catalog_table(warehouse, "keyed")
        assert len(df.collect()) == 59_999
        df.explain()
    assert not re.search("SortMergeJoin|ShuffledHashJoin", capsys.readouterr().out)
    assert warehouse.current("keyed_snapshot").notes["folded"] == (
        -1 if max_pending_bytes else 0
    )


def test_merge_on_read_does_not_broadcast_large_set_of_changed_keys(spark, warehouse):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "sha2(string(nullif(id, 0)), 512) AS name", "id"
    )
    table = KeyedTable(
        warehouse, "keyed", ["name"], lambda: df.withColumn("version", F.lit(0))
    )
    for version, key_filter, row_filter in [
        (1, "id % 4 = 0", "id % 8 = 0"),
        (2, "id % 6 = 0", "id % 18 = 0"),
    ]:
        table.replace(
            df.filter(key_filter).select("name"),
            df.filter(row_filter).withColumn("version", F.lit(version)),
        )
    expected_df = df.filter("if(id % 6 = 0, id % 18 = 0, id % 8 != 4)").selectExpr(
        "*", "CASE WHEN id % 6 = 0 THEN 2 WHEN id % 4 = 0 THEN 1 ELSE 0 END AS version"
    )
    changed_key_bytes = 20_000 * 128
    with returning_bytes(spark, at_most=changed_key_bytes // 4):
        read_catalog_table(warehouse, "keyed").count()
    assert_same_rows(
        read_catalog_table(warehouse, "keyed").drop("name"), expected_df.drop("name")
    )
    assert_same_rows(
        table.read(near=df.filter("id = 0").select("name")).filter("id = 0"),
        [(None, 0, 2)],
    )
    assert warehouse.current("keyed_snapshot").notes["folded"] == -1


def test_key_lookup_prunes_buckets(spark, warehouse, small_buckets):
    df = spark.range(5_000).selectExpr("string(id) AS name", "id AS amount")
    key_df = make_df(spark, [("7",)], "name string")
    table = KeyedTable(
        warehouse, "keyed", ["name"], lambda: df, stamp=["version int"], fold_every=2
    )
    for version in range(3):
        table.replace(
            key_df.withColumn("version", F.lit(version)),
            make_df(spark, [("7", -version)], SCHEMA),
        )
    assert table.read(near=key_df).count() < table.read().count() / 3
    assert_same_rows(table.read(near=key_df).filter("name = '7'"), [("7", -2)])
    assert_same_rows(table.changed_keys(near=key_df), [("7", 0), ("7", 1), ("7", 2)])


def test_state_table_compacts_and_handles_replayed_batches(
    spark, warehouse, small_buckets
):
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        state_table = StateTable(warehouse, "ledger", "name", SCHEMA, fold_every=2)
        assert state_table.before(batch_id).count() == 2_000 * batch_id
        state_table.append(
            spark.range(2_000).selectExpr(
                "string(id) AS name", f"{batch_id}L AS amount"
            ),
            batch_id,
        )
    pruned_df = state_table.before(4, near=make_df(spark, [("7",)], "name string"))
    assert pruned_df.count() < 8_000 / 3
    assert_same_rows(
        pruned_df.filter("name = '7'"), [("7", batch_id) for batch_id in range(4)]
    )
    assert {
        row.batch
        for row in read_catalog_table(warehouse, "ledger")
        .select("batch")
        .distinct()
        .collect()
    } == {2, 3, 4, 5}


def test_failed_export_swap_preserves_previous_export(spark, tmp_path):
    export_table("numbers", spark.range(3), str(tmp_path))
    original_move_to = StoragePath.move_to

    def fail_on_staged_export(path, target):
        if path.name.startswith("_incoming"):
            raise InterruptedError
        original_move_to(path, target)

    with patch.object(StoragePath, "move_to", fail_on_staged_export), pytest.raises(
        InterruptedError
    ):
        export_table("numbers", spark.range(9), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 3


def test_export_replaces_previous_export_and_preserves_unrelated_files(
    spark, example, tmp_path
):
    sales = Shop(spark, example).sales
    (tmp_path / "notes.txt").write_text("keep me")
    export_table("sales", sales.limit(1), str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.parquet.compression.codec": "gzip",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        export_table("sales", sales, str(tmp_path))

    assert_same_rows(
        (row.values() for row in pq.read_table(tmp_path / "sales.parquet").to_pylist()),
        sales,
    )
    for part_file in (tmp_path / "sales.parquet").glob("*.parquet"):
        assert (
            pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
        )
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_replaced",
        "notes.txt",
        "sales.parquet",
    ]


def test_retention_removes_only_old_exports_from_current_run(spark, tmp_path):
    for num_rows in range(6):
        export_table("numbers", spark.range(num_rows), str(tmp_path), kept_builds=2)
        if num_rows == 1:
            spark.range(9).write.parquet(f"{tmp_path}/numbers.parquet", mode="append")
    assert sorted(
        pq.read_table(export).num_rows for export in (tmp_path / "_replaced").iterdir()
    ) == [4, 10]


def test_high_cardinality_product_ids_are_dictionary_encoded(
    spark, warehouse, tmp_path
):
    lines = spark.range(400_000, numPartitions=1).selectExpr(
        "md5(string(pmod(hash(id DIV 2), 50000))) AS product_id"
    )
    export_table("lines", warehouse.replace("lines", lines), str(tmp_path))
    for folder in (
        warehouse.path(warehouse.current("lines")),
        StoragePath(spark, f"{tmp_path}/lines.parquet"),
    ):
        assert folder.size() < 50_000 * 36 + 400_000 * 2


def test_partitioned_export_preserves_column_types(spark, example, tmp_path):
    sales = Shop(spark, example).sales
    exported_df = export_table(
        "sales", sales, str(tmp_path / "new"), ["mois_de_commande"]
    )
    assert exported_df.dtypes == sales.dtypes
    assert_same_rows(exported_df, sales)
    assert (tmp_path / "new" / "sales.parquet" / "mois_de_commande=4").is_dir()


def test_temporary_folder_cleanup_preserves_parent(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    path = Path(urlparse(folder).path)
    assert path.parent.is_dir() and not path.exists()
