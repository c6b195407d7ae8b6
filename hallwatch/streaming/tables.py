"""Incrementally maintained streaming tables with exactly-once semantics.

Each micro-batch commits only its changes, as a single batch, and batches are merged on read. Compaction is tiered:
every sixteen batches are merged into a snapshot, as are every sixteen snapshots, and so on. Readers therefore have
few segments to merge, and write amplification stays low however long the stream runs. If Spark replays a committed
micro-batch after a restart, the write is a no-op.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hallwatch.operators.aggregates import add_up
from hallwatch.operators.versions import latest_per_key
from hallwatch.runtime import run_concurrently
from hallwatch.sources.batches import BatchStore, read_parquet_folders
from hallwatch.sources.folders import Folder
from hallwatch.sources.key_ranges import build_key_range_filter, write_sorted_by_key

BATCHES_PER_SNAPSHOT = 16
_SEGMENTS = "segments.json"

SaveFn = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class OutputTable:
    """An output table's schema and the function that merges its stored changes into its current rows.

    Set ``key`` to store the table sorted by that column when micro-batches need to look up its rows.
    """

    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    key: str | None = None


class StreamOutput:
    """A sink that keeps one stream's output tables and checkpoint in a single store."""

    def __init__(
        self,
        store: BatchStore,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        **tables: OutputTable,
    ):
        if batches_per_snapshot < 2:
            raise ValueError("A snapshot merges at least two batches.")
        self._store = store
        self._batches_per_snapshot = batches_per_snapshot
        self._parts = tables

    def changes(self, name: str) -> DataFrame:
        """Return a table's snapshots and all subsequent changes, without merging them."""
        return self._stored([folder for folder, _ in self._newest()[1]], name)

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        return self._parts[name].merge(self.changes(name))

    def commit(self, batch_id: int, write_changes: Callable[[SaveFn], object]) -> bool:
        """Commit a micro-batch, or return False if it is already committed.

        ``write_changes`` is called with a function that saves a table's changes.
        """
        latest_batch_id, segments = self._newest()
        if batch_id <= latest_batch_id:
            return False

        def write_and_compact(folder: str) -> None:
            write_changes(partial(self._save, folder))
            sources, level, num_previous = [folder], 0, self._batches_per_snapshot - 1
            while [segment_level for _, segment_level in segments[-num_previous:]] == [
                level
            ] * num_previous:
                sources += [segments.pop()[0] for _ in range(num_previous)]
                level += 1
            target = f"{folder}/snapshot" if level else folder
            if level:
                run_concurrently(
                    self._store.spark,
                    *(
                        partial(self._merge, sources, target, name)
                        for name in self._parts
                    ),
                )
            manifest = [
                (path.removeprefix(self._store.root.rstrip("/")), n)
                for path, n in [*segments, (target, level)]
            ]
            Folder(self._store.spark, folder).write_text(
                _SEGMENTS, json.dumps(manifest)
            )

        self._store.write_once(str(batch_id), write_and_compact)
        return True

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        interval: str | None,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, triggering every ``interval`` or, if unset, until caught up."""
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._store.root}/_checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(process_batch).start()

    def _newest(self) -> tuple[int, list[tuple[str, int]]]:
        """Return the latest batch ID and its active segments as (folder, compaction level) pairs."""
        for batch_name, folder in self._store.newest_first():
            manifest = json.loads(
                Folder(self._store.spark, folder).read_text(_SEGMENTS)
            )
            return int(batch_name), [
                (self._store.root.rstrip("/") + path, level) for path, level in manifest
            ]
        return -1, []

    def _stored(self, folders: Sequence[str], name: str) -> DataFrame:
        return read_parquet_folders(
            self._store.spark,
            [f"{folder}/{name}" for folder in folders],
            self._parts[name].schema,
        )

    def _save(self, folder: str, name: str, changes_df: DataFrame) -> DataFrame:
        if key := self._parts[name].key:
            write_sorted_by_key(changes_df, key, f"{folder}/{name}")
        else:
            changes_df.write.parquet(f"{folder}/{name}")
        return self._stored([folder], name)

    def _merge(self, folders: Sequence[str], target: str, name: str) -> None:
        self._save(target, name, self._parts[name].merge(self._stored(folders, name)))


class VersionedTable:
    """The latest version of each key in a stream, with optional additive aggregates over those versions.

    Each micro-batch writes accepted versions with ``sign`` 1 and retracts the versions they replace with ``sign`` -1.
    ``contributions`` maps these rows to signed measures, which are summed per ``group``. A correction therefore
    subtracts exactly what the previous version contributed, and the totals never need a full recomputation.

    A batch reads only the stored rows in its key ranges. ``contributions`` receives the same filter for its lookups.
    """

    def __init__(
        self,
        store: BatchStore,
        schema: str,
        key: Sequence[str],
        version: str,
        contributions: Callable[[DataFrame, Column], DataFrame] | None = None,
        group: Sequence[str] = (),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._key, self._version = list(key), version
        self._contributions = contributions
        self._group = list(group)
        changes_schema = StructType.fromDDL(f"{schema}, sign bigint")
        tables = {
            "rows": OutputTable(
                changes_schema, self._newest, self._key[0] if contributions else None
            )
        }
        if contributions:
            empty_df = read_parquet_folders(store.spark, [], changes_schema)
            tables["totals"] = OutputTable(
                contributions(empty_df, F.lit(True)).schema,
                partial(add_up, by=self._group),
            )
        self._output = StreamOutput(store, batches_per_snapshot, **tables)

    def rows(self) -> DataFrame:
        """Return the latest version of each key."""
        return self._output.read("rows").drop("sign")

    def totals(self) -> DataFrame:
        """Return the current totals. Groups whose rows have all been retracted remain, with zero totals."""
        return self._output.read("totals")

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval`` such as ``"1 minute"``, or run until caught up."""
        return self._output.follow(stream_df, self.absorb, interval)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Stale versions, duplicate rows and replayed batches have no effect."""

        def write_changes(save: SaveFn) -> None:
            if self._contributions:
                key_filter = build_key_range_filter(batch_df, self._key[0])
                changes_df = save("rows", self._changes(batch_df, key_filter))
                save(
                    "totals",
                    add_up(self._contributions(changes_df, key_filter), self._group),
                )
            else:
                # With no totals to retract from, skip reading stored rows: the merge discards stale versions.
                save("rows", self._newest(batch_df.withColumn("sign", F.expr("1L"))))

        self._output.commit(batch_id, write_changes)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df.filter("sign > 0"), self._key, [self._version])

    def _changes(self, batch_df: DataFrame, key_filter: Column) -> DataFrame:
        """Compare the batch with the stored versions of its keys and return signed inserts and retractions."""
        stored_df = (
            self._output.changes("rows")
            .filter(key_filter)
            .filter("sign > 0")
            .drop("sign")
        )
        matched_df = stored_df.join(
            batch_df.select(*self._key).distinct(), self._key, "left_semi"
        )
        columns = ", ".join(f"`{column}`" for column in stored_df.columns)
        version = f"`{self._version}`"
        return (
            matched_df.withColumn("arrived", F.lit(False))
            .unionByName(batch_df.withColumn("arrived", F.lit(True)))
            .groupBy(*self._key)
            .agg(
                F.expr(
                    f"max_by(struct({columns}), if(arrived, {version}, NULL)) AS offered"
                ),
                F.expr(
                    f"max_by(struct({columns}), if(arrived, NULL, {version})) AS held"
                ),
            )
            .filter(f"held IS NULL OR offered.{version} > held.{version}")
            .selectExpr("stack(2, offered, 1L, held, -1L) AS (entry, sign)")
            .filter("entry IS NOT NULL")
            .select("entry.*", "sign")
        )
