"""Tables that are updated incrementally, one batch at a time.

Writes are idempotent: a batch number that is already committed is ignored. That makes these tables
exactly-once sinks for ``foreachBatch``, which replays its last batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted, to_sql_literal
from comptoir.operators.joins import (
    MAX_BROADCAST_BYTES,
    measure_broadcast_bytes,
    lookup_join,
)
from comptoir.operators.sieve import MAX_KEY_BYTES, BloomFilter
from comptoir.storage.clustering import Clustering
from comptoir.storage.warehouse import Build, Warehouse, schema_to_ddl

COMPACTION_INTERVAL = 32


class AppendTable:
    """An append-only table of the given ``columns``, with one catalog partition per ``batch`` from ``first`` on."""

    def __init__(
        self, warehouse: Warehouse, name: str, columns: str, first: int = 0
    ) -> None:
        self._warehouse, self._name = warehouse, name
        self.full_name = warehouse.full_name(name)
        self.last_batch = warehouse.last_number(name)
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({columns}, batch bigint) "
            f"USING parquet PARTITIONED BY (batch) LOCATION {to_sql_literal(warehouse.root / name)}"
        )
        # Partitions are registered in batch order, so only the latest ones can be missing from the catalog.
        missing = takewhile(
            lambda batch: batch >= first and not self._has(batch),
            warehouse.latest_numbers(name),
        )
        for batch_id in sorted(missing):
            self._attach(warehouse.published(name, batch_id), batch_id)

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Atomically append ``rows`` as ``batch`` (by default the next number) and return the stored batch."""
        batch = self.last_batch + 1 if batch is None else batch
        build = self._warehouse.published(self._name, batch)
        if build is None:
            build = self._warehouse.stage(self._name, rows)
            self._warehouse.record(build, batch)
        self._attach(build, batch)
        self.last_batch = max(self.last_batch, batch)
        return self.read(batch, batch)

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches ``first`` through ``last``, by default all of them."""
        in_range = F.col("batch").between(
            first, self.last_batch if last is None else last
        )
        return (
            self._warehouse.spark.table(self.full_name).filter(in_range).drop("batch")
        )

    def size(self, first: int) -> int:
        """Return the stored size in bytes of the batches from ``first`` on."""
        return sum(
            self._warehouse.path(build).size()
            for build in self._builds(first, self.last_batch).values()
        )

    def release(self, first: int, last: int) -> None:
        """Drop the partitions of compacted batches. Their files are deleted only if this process wrote them."""
        for batch, build in self._builds(first, last).items():
            self._warehouse.spark.sql(
                f"ALTER TABLE {self.full_name} DROP IF EXISTS PARTITION (batch = {batch})"
            )
            self._warehouse.path(build).discard()

    def _builds(self, first: int, last: int) -> dict[int, Build]:
        batch_ids = self._warehouse.numbers(self._name, first)
        return {
            batch: self._warehouse.published(self._name, batch)
            for batch in batch_ids
            if batch <= last
        }

    def _has(self, batch: int) -> bool:
        partitions = self._warehouse.spark.sql(
            f"SHOW PARTITIONS {self.full_name} PARTITION (batch = {batch})"
        )
        return bool(partitions.collect())

    def _attach(self, build: Build, batch: int) -> None:
        self._warehouse.spark.sql(
            f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS PARTITION (batch = {batch}) "
            f"LOCATION {to_sql_literal(self._warehouse.path(build))}"
        )


class SummaryTable:
    """An aggregate table small enough to be rewritten on every batch.

    ``initial`` seeds the table only if it does not exist yet.
    """

    def __init__(self, warehouse: Warehouse, name: str, initial: DataFrame) -> None:
        self._warehouse, self._name = warehouse, name
        build = warehouse.current(name)
        self._last_batch = build.notes["batch"] if build else -1
        self._rows = (
            warehouse.table(name)
            if build
            else warehouse.replace(name, initial, batch=-1)
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._rows

    def update(self, transform: Callable[[DataFrame], DataFrame], batch: int) -> None:
        """Overwrite the table with ``transform`` applied to its rows, unless ``batch`` was already applied."""
        if batch > self._last_batch:
            self._rows = self._warehouse.replace(
                self._name, transform(self._rows), batch=batch
            )
            self._last_batch = batch


class _Snapshot:
    """The compacted state of all batches up to and including batch ``folded``, clustered by key."""

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]) -> None:
        self._warehouse = warehouse
        self._name = name
        self._key = key
        self.build = warehouse.current(name)
        self._rows = warehouse.table(name) if self.build else None

    @property
    def folded(self) -> int:
        return self.build.notes["folded"] if self.build else -1

    def read(self, near: DataFrame | None = None) -> DataFrame:
        return Clustering(self._key, self.build.notes["buckets"]).near(self._rows, near)

    def with_later(
        self, pending_rows: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        return self.read(near).unionByName(pending_rows) if self.build else pending_rows

    def write(
        self, rows: DataFrame, last_batch: int = -1, added_bytes: int = 0
    ) -> None:
        size_bytes = added_bytes + (
            self._warehouse.path(self.build).size() if self.build else 0
        )
        clustering = Clustering.for_size(self._key, size_bytes)
        metadata = {
            "first": self.folded + 1,
            "folded": last_batch,
            "buckets": clustering.buckets,
        }
        self._rows = self._warehouse.replace(
            self._name, clustering.arranged(rows), clustering.partition_by, **metadata
        )
        self.build = self._warehouse.current(self._name)

    def absorb(self, batches: AppendTable, last: int, rows: DataFrame) -> None:
        """Write ``rows`` as the new snapshot and drop the batches covered by the previous compaction.

        The batches covered by this compaction are retained because readers may still need them.
        """
        previous_build = self.build
        self.write(rows, last, batches.size(self.folded + 1))
        if previous_build:
            batches.release(
                previous_build.notes["first"], previous_build.notes["folded"]
            )


class StateTable:
    """Streaming state from earlier batches, stored for lookup by ``key``.

    Every ``fold_every`` batches are compacted into ``<name>_snapshot``, where a small batch reads only its buckets.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        columns: str,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._snapshot = _Snapshot(warehouse, f"{name}_snapshot", [key])
        self._fold_every = fold_every
        self._batches = AppendTable(warehouse, name, columns, self._snapshot.folded + 1)

    def before(self, batch: int, near: DataFrame | None = None) -> DataFrame:
        """Return the state before ``batch``, optionally pruned to a superset of the rows with keys in ``near``."""
        return self._snapshot.with_later(
            self._batches.read(self._snapshot.folded + 1, batch - 1), near
        )

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append a batch and return it as stored. It is not compacted yet because a restart may replay it."""
        if batch - 1 - self._snapshot.folded >= self._fold_every:
            self._snapshot.absorb(self._batches, batch - 1, self.before(batch))
        return self._batches.append(rows, batch)


class KeyedTable:
    """A large merge-on-read table that supports upserts and deletes by key.

    Random ids touch every file, so copy-on-write would rewrite the whole table per batch. Changes
    are appended to ``<name>_changes`` instead, and readers use the view ``<name>``, which merges
    them with ``<name>_snapshot`` by broadcasting their keys or, for large key sets, a Bloom filter. Changes are
    compacted into a new snapshot every ``fold_every`` batches, and whenever that broadcast exceeds
    ``max_pending_bytes``. A reader therefore shuffles at most the snapshot rows that pass the Bloom filter.

    A key may have several rows, and key matching is null-safe. ``initial`` seeds the table if it
    does not exist yet. ``stamp`` declares metadata columns, such as a version, that are stored
    with each changed key and excluded from the view.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        initial: Callable[[], DataFrame],
        stamp: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
        max_pending_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._key = list(key)
        self._fold_every = fold_every
        self._max_pending_bytes = max_pending_bytes
        self._snapshot = _Snapshot(warehouse, f"{name}_snapshot", key)
        if not self._snapshot.build:
            self._snapshot.write(initial())
        self._stamps = _Snapshot(warehouse, f"{name}_stamps", key)
        self._stamp = [c.split()[0] for c in stamp]
        schema = self._snapshot.read().schema
        self._columns = schema.names
        change_columns = ", ".join([schema_to_ddl(schema), *stamp, "_is_row boolean"])
        self._changes = AppendTable(
            warehouse, f"{name}_changes", change_columns, self._snapshot.folded + 1
        )
        self._publish()

    @property
    def last_batch(self) -> int:
        """The number of the latest change batch, or -1 if there is none."""
        return self._changes.last_batch

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to a superset of those with keys in ``near``.

        The result does not reflect later changes.
        """
        if near is None:
            return self._rows
        return self._warehouse.spark.sql(
            self._overlay("{snapshot}"), snapshot=self._snapshot.read(near)
        )

    def changed_keys(self, near: DataFrame | None = None) -> DataFrame:
        """Return every key ever replaced, with one row per change and its ``stamp`` columns.

        If ``near`` is given, the result is pruned to a superset of the rows with those keys.
        """
        tombstones = self._changes.read(self._stamps.folded + 1).filter(
            ~F.col("_is_row")
        )
        return self._stamps.with_later(
            tombstones.select(*self._key, *self._stamp), near
        )

    def replace(
        self, keys: DataFrame, rows: DataFrame, batch: int | None = None
    ) -> None:
        """Atomically delete all rows matching ``keys`` and insert ``rows``, whose keys must be in ``keys``."""
        if batch is not None and batch <= self.last_batch:
            return
        tombstones = keys.withColumn("_is_row", F.lit(False))
        changes = rows.select(*self._columns, F.lit(True).alias("_is_row")).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._changes.append(changes, batch)
        self._publish()

    def _publish(self) -> None:
        """Publish the view, compacting first if the pending changes are too large or too many to merge on read."""
        num_pending = self.last_batch - self._snapshot.folded
        self._sieve, pending_bytes = (
            self._pending_broadcast()
            if 0 < num_pending < self._fold_every
            else (None, 0)
        )
        if num_pending and (
            num_pending >= self._fold_every or pending_bytes > self._max_pending_bytes
        ):
            self._fold()
        snapshot = self._warehouse.build_name(self._snapshot.build)
        self._rows = self._warehouse.publish_view(self._name, self._overlay(snapshot))

    def _pending_broadcast(self) -> tuple[BloomFilter | None, int]:
        """Return a Bloom filter for the pending keys (None for a small key set) and the bytes broadcast per read."""
        keys = (
            self._changes.read(self._snapshot.folded + 1)
            .filter(~F.col("_is_row"))
            .select(self._key)
        )
        if (size_bytes := measure_broadcast_bytes(keys)) <= MAX_KEY_BYTES:
            return None, size_bytes
        bloom = BloomFilter(self._key, keys.count())
        return bloom, bloom.needed_bytes

    def _fold(self) -> None:
        """Compact pending changes into a new snapshot, using joins that handle any change volume and key skew."""
        first = self._snapshot.folded + 1
        last = self.last_batch
        if self._stamp and self._stamps.folded < last:
            self._stamps.write(self.changed_keys(), last, self._changes.size(first))
        join_key = F.to_json(F.struct(*self._key))
        changes = self._warehouse.spark.table(self._changes.full_name).filter(
            F.col("batch").between(first, last)
        )
        changes, snapshot = (
            df.withColumn("_key", join_key) for df in (changes, self._snapshot.read())
        )
        latest = changes.groupBy("_key").agg(F.max("batch").alias("_latest"))
        unchanged = lookup_join(snapshot, "_key", latest, how="left_anti")
        upserts = lookup_join(changes.filter("_is_row"), "_key", latest).filter(
            F.col("batch") == F.col("_latest")
        )
        self._snapshot.absorb(
            self._changes,
            last,
            unchanged.select(self._columns).union(upserts.select(self._columns)),
        )

    def _overlay(self, snapshot: str) -> str:
        """Build the merge-on-read query that applies the pending changes to ``snapshot``."""
        columns = ", ".join(map(quoted, self._columns))
        if self.last_batch == self._snapshot.folded:
            return f"SELECT {columns} FROM {snapshot}"
        key = ", ".join(map(quoted, self._key))
        join_condition = " AND ".join(
            f"kept.{quoted(name)} <=> latest.{quoted(name)}" for name in self._key
        )
        changes = f"{self._changes.full_name} WHERE batch > {self._snapshot.folded} AND batch <= {self.last_batch}"
        if bloom := self._sieve:
            # Keep a row unless a later batch has a tombstone for its key. The MERGE hint prevents a key broadcast.
            return f"""
                WITH latest AS (SELECT {key}, batch FROM {changes} AND NOT _is_row),
                sieve AS (SELECT {bloom.word} AS _word, bit_or({bloom.mask}) AS _bits FROM latest GROUP BY ALL),
                sifted AS (
                    SELECT /*+ BROADCAST(sieve) */ {columns}, {bloom.passes("_bits")} AS _in_doubt
                    FROM {snapshot} LEFT JOIN sieve ON {bloom.word} = _word
                ),
                kept AS (
                    SELECT {columns}, {self._snapshot.folded} AS batch FROM sifted WHERE _in_doubt
                    UNION ALL
                    SELECT {columns}, batch FROM {changes} AND _is_row AND batch < {self.last_batch}
                )
                SELECT {columns} FROM sifted WHERE NOT _in_doubt
                UNION ALL
                SELECT /*+ MERGE(latest) */ {columns}
                FROM kept LEFT ANTI JOIN latest ON {join_condition} AND kept.batch < latest.batch
                UNION ALL
                SELECT {columns} FROM {changes} AND _is_row AND batch = {self.last_batch}
            """
        return f"""
            WITH latest AS (SELECT {key}, max(batch) AS batch FROM {changes} AND NOT _is_row GROUP BY {key})
            SELECT /*+ BROADCAST(latest) */ {columns} FROM {snapshot} AS kept LEFT ANTI JOIN latest ON {join_condition}
            UNION ALL
            SELECT /*+ BROADCAST(latest) */ {columns} FROM (SELECT * FROM {changes} AND _is_row) AS kept
                LEFT SEMI JOIN latest ON {join_condition} AND kept.batch = latest.batch
        """
