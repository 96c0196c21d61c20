"""Ingests order CSV lines into a typed table and quarantines malformed lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.columns import with_columns_no_pushdown
from comptoir.session import map_concurrently
from comptoir.sources.schemas import ORDER_COLUMNS
from comptoir.storage.incremental import AppendTable
from comptoir.storage.warehouse import Warehouse, schema_to_ddl

# Enforce strict formats. Spark's casts would also accept whitespace, time zones and partial values.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": rf"\A{_DATE_PATTERN}\z",
    "timestamp_ntz": rf"\A{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
}


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add the typed order columns and a ``reject_reason`` to the rest.

    Fields are comma-separated, without quoting or trimming, and empty fields become null. The
    reason is ``field_count``, ``bad_time`` or null. All order columns are null for rejected lines.
    """
    df = with_columns_no_pushdown(
        lines.filter(F.col("line_no") != 1), {"_fields": F.split("line_text", ",", -1)}
    )
    fields = {
        name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, name in enumerate(ORDER_COLUMNS)
    }
    typed_df = with_columns_no_pushdown(
        df,
        {
            name: _parse_field(fields[name], dtype)
            for name, dtype in ORDER_COLUMNS.items()
        },
    )

    time_columns = [
        name for name, dtype in ORDER_COLUMNS.items() if dtype in _TYPE_PATTERNS
    ]
    has_invalid_time = reduce(
        or_, (fields[name].isNotNull() & F.col(name).isNull() for name in time_columns)
    )
    reason = F.when(F.size("_fields") != len(ORDER_COLUMNS), "field_count").when(
        has_invalid_time, "bad_time"
    )
    return typed_df.withColumn("reject_reason", reason).select(
        *lines.columns,
        *(
            F.when(F.col("reject_reason").isNull(), F.col(name)).alias(name)
            for name in ORDER_COLUMNS
        ),
        "reject_reason",
    )


def ingest_order_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new lines to ``ingested_orders`` or ``rejected_order_lines``; return the outcome of every stored line.

    The load is idempotent: each table skips ``line_id`` values it already contains, so a rerun adds no
    duplicates and completes a load that failed after writing only one table.
    """
    parsed_df = parse_order_lines(lines)
    is_valid = F.col("reject_reason").isNull()
    batches = {
        "ingested_orders": parsed_df.filter(is_valid).select("line_id", *ORDER_COLUMNS),
        "rejected_order_lines": parsed_df.filter(~is_valid).select(
            *lines.columns, "reject_reason"
        ),
    }

    def append_new_rows(name: str) -> DataFrame:
        table = AppendTable(warehouse, name, schema_to_ddl(batches[name].schema))
        table.append(batches[name].join(table.read(), "line_id", "left_anti"))
        return table.read()

    orders_df, rejected_df = map_concurrently(
        warehouse.spark, append_new_rows, batches
    ).values()
    return orders_df.unionByName(
        rejected_df.select("line_id", "reject_reason"), allowMissingColumns=True
    )


def _parse_field(field: Column, dtype: str) -> Column:
    return (
        F.when(field.rlike(_TYPE_PATTERNS[dtype]), field.try_cast(dtype))
        if dtype in _TYPE_PATTERNS
        else field
    )
