"""A catalog database with atomic full-table overwrites.

Overwriting a Parquet table in place deletes the old rows before the new ones exist. Instead, each
build is a separate table in its own directory. A small versioned commit record marks it as published,
and one catalog statement then points the table's view at it, regardless of schema or partitioning.
Commit records are stored with the data, so a later session can recover the tables even if its catalog
is empty. Each table should have one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comptoir.functions.quoting import quoted, to_sql_literal
from comptoir.session import COMPRESSION, scratch_folder, shared_folder
from comptoir.storage.paths import StoragePath, unique_name

SANDBOX_DATABASE = "comptoir_sandbox"
RETAINED_BUILDS = 3
# Parquet's default dictionary page fills up at about 30,000 ids, after which it falls back to plain encoding.
# Enlarge the page and cap the rows per row group so that all of a row group's ids fit.
PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 16 << 20,
    "parquet.block.row.count.limit": 1 << 20,
}
# Commit records are sharded into directories so that finding the latest does not list the entire history.
_RECORDS_PER_FOLDER = 1_000


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as the column list of a CREATE TABLE statement."""
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}" for column in schema
    )


@dataclass(frozen=True)
class Build:
    """One completed write of a table: its directory, schema, partitioning and writer-supplied metadata."""

    table: str
    folder: str
    columns: str
    partition_by: list[str]
    notes: dict


class Warehouse:
    """Manages the tables of ``database``, stored under ``location`` or, by default, the database's location.

    The underlying builds are registered in the database ``<database>_builds``. The latest ``kept_builds``
    of each table are retained for active readers. Older ones are deleted if this process wrote them;
    builds from earlier runs are never deleted, and :meth:`superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        kept_builds: int = RETAINED_BUILDS,
    ) -> None:
        if kept_builds < 1:
            raise ValueError("At least the current build has to be kept")
        self.spark = spark
        self.database = database
        self.kept_builds = kept_builds
        location_clause = (
            f"LOCATION {to_sql_literal(StoragePath(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
        if location is None:
            location = dict(
                spark.sql(f"DESCRIBE DATABASE {quoted(database)}").collect()
            )["Location"]
        self.root = StoragePath(spark, location)
        self._builds = quoted(f"{database}_builds")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._builds} LOCATION {to_sql_literal(self.root / '_builds')}"
        )

    @classmethod
    def named_or_sandbox(
        cls,
        spark: SparkSession,
        database: str | None,
        kept_builds: int = RETAINED_BUILDS,
    ) -> Warehouse:
        """Open ``database``, falling back to this application's sandbox in the shared directory."""
        return cls(
            spark,
            database or SANDBOX_DATABASE,
            None if database else f"{shared_folder(spark)}/{SANDBOX_DATABASE}",
            kept_builds,
        )

    @classmethod
    def named_or_new(cls, spark: SparkSession, database: str | None) -> Warehouse:
        """Open ``database`` or, if none is given, create an empty one so that a stateful job starts from scratch."""
        return (
            cls(spark, database)
            if database
            else cls(
                spark,
                unique_name(SANDBOX_DATABASE),
                scratch_folder(spark, SANDBOX_DATABASE),
            )
        )

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def build_name(self, build: Build) -> str:
        """Return the qualified name of the table that backs a published build."""
        return f"{self._builds}.{quoted(f'{build.table}_{build.folder}')}"

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **notes: object,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it. Readers see the previous version until this succeeds."""
        self._is_taken_by_view(table)
        return self._publish(
            self.stage(table, rows, partition_by, **notes), rows.columns
        )

    def hold(self, table: str, rows: DataFrame, **notes: object) -> Build:
        """Stage the table's next build without publishing it, and record it so that a later session can find it."""
        build = self.stage(table, rows, **notes)
        held_prefix = self._shelf(table)
        self._record_path(held_prefix, self.last_number(held_prefix) + 1).create_text(
            json.dumps(asdict(build))
        )
        return build

    def held(self, table: str) -> Build | None:
        """Return the latest build from :meth:`hold`, unless the table has been published since."""
        return self.current(self._shelf(table))

    def held_rows(self, build: Build) -> DataFrame:
        """Read the rows of a held build."""
        return self.spark.read.schema(build.columns).parquet(str(self.path(build)))

    def publish_held(
        self, build: Build, partition_by: Sequence[str] = (), **notes: object
    ) -> DataFrame:
        """Publish a held build as :meth:`replace` would. The data is rewritten only if it must be partitioned."""
        rows = self.held_rows(build)
        if partition_by:
            return self.replace(build.table, rows, partition_by, **notes)
        self._is_taken_by_view(build.table)
        return self._publish(replace(build, notes=notes), rows.columns)

    def table(self, table: str) -> DataFrame:
        """Return the published table, restoring its catalog entry if it is missing or stale."""
        build = self.current(table)
        if build is None:
            raise LookupError(f"Table {table} has not been published in {self.root}")
        published_df = self._attach(build, StructType.fromDDL(build.columns).names)
        self.spark.catalog.refreshTable(self.build_name(build))
        return published_df

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace the view ``name`` as ``query`` in a single catalog statement, and return it."""
        command = "ALTER" if self._is_taken_by_view(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.full_name(name)} AS {query}")
        return self.spark.table(self.full_name(name))

    def current(self, table: str) -> Build | None:
        """Return the table's latest published build, if any."""
        return self.published(table, self.last_number(table))

    def superseded(self, table: str) -> list[str]:
        """List the remaining directories of an overwritten table's earlier builds, which are safe to expire."""
        paths = (
            self.path(self.published(table, version))
            for version in self.numbers(table)[:-1]
        )
        return [str(path) for path in paths if path.exists()]

    def stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **notes: object,
    ) -> Build:
        """Write ``rows`` to a new build directory that is not yet visible to readers."""
        path = (self.root / table).new_folder("build")
        rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            str(path), compression=COMPRESSION
        )
        return Build(
            table, path.name, schema_to_ddl(rows.schema), list(partition_by), notes
        )

    def record(self, build: Build, version: int) -> None:
        """Durably mark a staged build as published under ``version``. This is the commit point."""
        self._record_path(build.table, version).create_text(json.dumps(asdict(build)))

    def published(self, table: str, version: int) -> Build | None:
        """Return the build published under ``version``, if any."""
        if version < 0 or not (path := self._record_path(table, version)).exists():
            return None
        return Build(**json.loads(path.read_text()))

    def latest_numbers(self, table: str) -> Iterator[int]:
        """Yield the table's published versions in descending order, listing directories lazily."""
        for shard in reversed(self._numbered(table)):
            yield from reversed(self._numbered(table, shard))

    def numbers(self, table: str, min_version: int = 0) -> list[int]:
        """Return the table's published versions from ``min_version`` on, in ascending order."""
        return sorted(
            takewhile(
                lambda version: version >= min_version, self.latest_numbers(table)
            )
        )

    def last_number(self, table: str) -> int:
        """Return the table's latest published version, or -1 if there is none."""
        return next(self.latest_numbers(table), -1)

    def path(self, build: Build) -> StoragePath:
        """Return the build's data directory."""
        return self.root / f"{build.table}/{build.folder}"

    def _publish(self, build: Build, columns: Sequence[str]) -> DataFrame:
        version = self.last_number(build.table) + 1
        self.record(build, version)
        published_df = self._attach(build, columns)
        if expired_build := self.published(build.table, version - self.kept_builds):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.build_name(expired_build)}")
            self.path(expired_build).discard()
        return published_df

    def _shelf(self, table: str) -> str:
        """Return the path prefix for records of builds held for the table's next version."""
        return f"{table}/_held/{self.last_number(table) + 1}"

    def _numbered(self, table: str, shard: int | str = "") -> list[int]:
        return sorted(
            int(name)
            for name in (self.root / f"{table}/_records/{shard}").names()
            if name.isdigit()
        )

    def _record_path(self, table: str, version: int) -> StoragePath:
        return (
            self.root / f"{table}/_records/{version // _RECORDS_PER_FOLDER}/{version}"
        )

    def _is_taken_by_view(self, table: str) -> bool:
        """Return whether a view has this name. Raise if it belongs to a table that this library did not publish."""
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "VIEW":
            raise FileExistsError(
                f"{name} was not published by this library; drop or rename it first"
            )
        return True

    def _attach(self, build: Build, columns: Sequence[str]) -> DataFrame:
        build_table = self.build_name(build)
        location = to_sql_literal(self.path(build))
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, build.partition_by))})"
            if build.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {build_table} ({build.columns}) USING parquet {partitioning} LOCATION {location}"
        )
        if build.partition_by:
            self.spark.catalog.recoverPartitions(build_table)
        return self.publish_view(
            build.table, f"SELECT {', '.join(map(quoted, columns))} FROM {build_table}"
        )
