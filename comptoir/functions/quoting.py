"""Helpers for converting Python names and values to Spark SQL identifiers and literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single array or map literal from a list or dict, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
