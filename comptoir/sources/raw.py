"""Reads raw tables from files or a catalog database and enforces their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from comptoir.functions.quoting import quoted
from comptoir.session import map_concurrently
from comptoir.sources.schemas import CORE_TABLES, SCHEMAS, schema_ddl
from comptoir.storage.paths import StoragePath

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
# For each declared type, the other source types that are cast rather than rejected.
_CASTABLE_TYPES = {
    "string": _INTEGER_TYPES | {"char", "varchar"},
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float", "decimal"},
    "timestamp_ntz": {"date", "timestamp"},
}
# Untyped formats are read as strings and then cast, failing fast on malformed records.
_TEXT_FORMATS = {
    "csv": {
        "header": "true",
        "mode": "FAILFAST",
        "escape": '"',
        "enforceSchema": "false",
    },
    "json": {"mode": "FAILFAST"},
}


class SourceError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Source:
    """Reader for the raw tables at ``location``.

    The location is a catalog database name, or a folder in which each table is a file or folder
    named ``<table>.<file_format>`` or ``<table>``.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.file_format = file_format
        is_identifier = all(part.isidentifier() for part in self.location.split("."))
        self._in_catalog = is_identifier and spark.catalog.databaseExists(self.location)
        self._options = _TEXT_FORMATS.get(file_format, {})
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: SourceLike) -> Source:
        """Return an existing ``Source`` unchanged, or create one from a location, defaulting to Parquet."""
        return source if isinstance(source, cls) else cls(spark, source)

    def read(self, table: str) -> DataFrame:
        """Read a table with exactly its declared columns, without filtering or cleaning."""
        if table not in self._tables:
            self._tables[table] = self._conform(table, self._as_stored(table))
        return self._tables[table]

    def read_all(self, tables: Iterable[str] = CORE_TABLES) -> dict[str, DataFrame]:
        """Read several tables, combining any validation errors into a single ``SourceError``."""

        def validate_table(table: str) -> str | None:
            try:
                self.read(table)
            except SourceError as error:
                return str(error)
            return None

        tables = list(tables)
        errors = map_concurrently(
            self.spark,
            validate_table,
            (table for table in tables if table not in self._tables),
        )
        if any(errors.values()):
            raise SourceError("; ".join(filter(None, errors.values())))
        return {table: self.read(table) for table in tables}

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. By default, all available files are processed in one micro-batch."""
        raw_df = self._as_stored(table)
        reader = self.spark.readStream.options(**self._options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._in_catalog:
            return self._conform(table, reader.table(f"{self.location}.{table}"))
        path = self._find(table)
        folder, name = str(path).rsplit("/", 1)
        # The file stream source requires a folder or glob, so match a single file with a glob pattern.
        stream_path = f"{folder}/{{{name}}}" if path.is_file() else str(path)
        return self._conform(
            table, reader.load(stream_path, self.file_format, raw_df.schema)
        )

    def as_sql(self, table: str, helper_table: str) -> str:
        """Return a SQL query equivalent to :meth:`read` that any session sharing the catalog can run.

        Self-describing files are queried by path and re-listed on every query. Other file sources need their
        schema and options registered as the external table ``helper_table``; no data is copied.
        """
        raw_df = self._as_stored(table)
        if self._in_catalog:
            name = f"{self.location}.{table}"
        elif self.file_format not in _TEXT_FORMATS and raw_df.inputFiles():
            name = f"{self.file_format}.{quoted(str(self._find(table)))}"
        else:
            name = helper_table
            if (
                self.spark.catalog.tableExists(name)
                and self.spark.catalog.getTable(name).tableType == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {name}")
            path = str(self._find(table))
            self.spark.catalog.createTable(
                name, path, self.file_format, raw_df.schema, **self._options
            )
        return f"SELECT {', '.join(self._declared_columns(table, raw_df))} FROM {name}"

    def _find(self, table: str) -> StoragePath:
        for name in (f"{table}.{self.file_format}", table):
            path = StoragePath(self.spark, f"{self.location}/{name}")
            if path.exists():
                return path
        raise SourceError(f"table {table} is missing from {self.location}")

    def _as_stored(self, table: str) -> DataFrame:
        if self._in_catalog:
            if not self.spark.catalog.tableExists(f"{self.location}.{table}"):
                raise SourceError(
                    f"table {table} is missing from database {self.location}"
                )
            return self.spark.table(f"{self.location}.{table}")
        path = str(self._find(table))
        if self.file_format == "json":
            # JSON omits null fields, so schema inference cannot distinguish a missing column from an all-null one.
            return self.spark.read.json(
                path,
                ", ".join(f"{name} string" for name in SCHEMAS[table]),
                **self._options,
            )
        try:
            return self.spark.read.load(path, self.file_format, **self._options)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # Treat a folder with no files yet as an empty table.
        return self.spark.read.load(
            path, self.file_format, schema_ddl(table), **self._options
        )

    def _conform(self, table: str, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*self._declared_columns(table, raw_df))

    def _declared_columns(self, table: str, raw_df: DataFrame) -> list[str]:
        raw_types = {name.lower(): dtype.split("(")[0] for name, dtype in raw_df.dtypes}
        always_castable = (
            {"void", "string"} if self.file_format in _TEXT_FORMATS else {"void"}
        )
        errors = []
        for column, dtype in SCHEMAS[table].items():
            if column not in raw_types:
                errors.append(f"column {table}.{column} is missing")
            elif raw_types[column] not in {
                dtype,
                *always_castable,
                *_CASTABLE_TYPES.get(dtype, ()),
            }:
                errors.append(
                    f"column {table}.{column} is {raw_types[column]}, which is not compatible with {dtype}"
                )
        if errors:
            raise SourceError("; ".join(errors))
        return [
            _cast_sql(column, raw_types[column], dtype)
            for column, dtype in SCHEMAS[table].items()
        ]


SourceLike = Source | str


def _cast_sql(column: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return column
    if source_type == "timestamp":
        # Convert instants to UTC wall-clock time, regardless of the session time zone.
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS {column}"
    return f"cast({column} AS {target_type}) AS {column}"
