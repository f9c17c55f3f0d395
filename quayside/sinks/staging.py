"""Merge-on-read staging tables with one row per key and atomic upserts.

To avoid rewriting a large table for a small load, an upsert writes only its deduplicated changes, and readers
merge them with the base rows. Once the changes exceed half the size of the base, both are compacted
into a new base, which keeps the total work proportional to the number of records loaded.

Small loads also avoid shuffling the table. For small change sets, the base is filtered by broadcasting
the changed keys. Larger change sets are joined to the base rows that pass a Bloom filter on those keys,
or to the whole base if ``compact`` has bucketed it by key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.endpoints import HASH_COLUMN, Endpoint
from quayside.operators.constraints import check_key, conform_to_schema
from quayside.operators.frames import create_small_dataframe, union_all
from quayside.operators.joins import is_large, bloom_semi_join, split_by_bloom_filter
from quayside.operators.upsert import (
    LAST_POSITION,
    MERGE_METADATA_COLUMNS,
    POSITION_TYPE,
    deduplicate_changes,
    select_insert_only_values,
    merge_changes,
    position_columns,
)
from quayside.sinks.buckets import Buckets, unregister
from quayside.sinks.versions import (
    ROWS,
    Transaction,
    Version,
    VersionedFolder,
    UncommittedPart,
)

CHANGES = "changes"
REVISIONS = "revisions"
REWRITE_AT_SHARE = 0.5

# Changed keys are broadcast only if the pending changes are within both thresholds.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024**2

_UPSERT_METRICS = {
    "rows_inserted": "count_if(action = 'insert')",
    "rows_updated": "count_if(action = 'update')",
    "rows_changed": f"count_if(action = 'update' AND NOT previous_hash <=> {HASH_COLUMN})",
}


@dataclass(frozen=True)
class UpsertMetrics:
    """Row counts for an upsert. ``rows_changed`` counts the updated rows whose row hash changed."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_changed: int = 0


class StagingTable:
    """An endpoint's staging table at a given location.

    Before its first commit, the table contains only the ``initial`` seed rows, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        location: str,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.endpoint = endpoint
        self.folder = VersionedFolder(spark, location)
        self._initial = initial

    @classmethod
    def in_store(
        cls,
        spark: SparkSession,
        endpoint: Endpoint,
        store: str,
        initial: DataFrame | None = None,
    ) -> "StagingTable":
        """Return the endpoint's table in ``store``, a folder with one table per endpoint."""
        return cls(spark, endpoint, f"{store.rstrip('/')}/{endpoint.name}", initial)

    def read(
        self, version: Version | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table as of ``version`` (default: current). Specifying ``columns`` can save a scan."""
        return self.read_with_positions(version, columns=columns).selectExpr(
            *(columns or self.endpoint.columns)
        )

    def read_with_positions(
        self,
        version: Version | None = None,
        keys: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read rows with their source record positions, optionally filtered to ``keys``.

        If ``columns`` is given, return only those columns, the key columns and the last position.
        """
        version = version or self.folder.current()
        if version is None and self._initial is None:
            raise FileNotFoundError(
                f"there is no {self.endpoint.name} table at {self.folder.location}"
            )
        version = version or Version(-1)
        if keys is None and version.rows(CHANGES):
            return union_all(self.read_apart(version, columns))
        rows = (
            self._base(version)
            if keys is None
            else bloom_semi_join(self._base(version), keys, self.endpoint.keys)
        )
        if version.rows(CHANGES):
            rows = self._merged(
                rows,
                bloom_semi_join(
                    self.folder.read(CHANGES, version), keys, self.endpoint.keys
                ),
                version,
            )
        return self._only(rows, columns)

    def read_apart(
        self, version: Version, columns: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``read_with_positions``, but return merged rows and unchanged base rows separately.

        Every key with a pending change is in the first DataFrame. The second is not shuffled.
        """
        base = self._base(version)
        join_keys = list(self.endpoint.keys)
        if not version.rows(CHANGES):
            return self._only(base.limit(0), columns), self._only(base, columns)
        changes = self.folder.read(CHANGES, version)
        if self._few_changes(version):
            changed_keys = F.broadcast(changes.select(*join_keys))
            to_merge = base.join(changed_keys, join_keys, "left_semi")
            unchanged = base.join(changed_keys, join_keys, "left_anti")
            if columns and self.has_initial_base(version):
                to_merge = select_insert_only_values(to_merge, self.endpoint, columns)
        elif version.sections[ROWS].buckets:
            to_merge, unchanged = base, base.limit(0)
        else:
            to_merge, unchanged = split_by_bloom_filter(base, changes, join_keys)
        return self._only(
            self._merged(to_merge, changes, version), columns
        ), self._only(unchanged, columns)

    def has_initial_base(self, version: Version) -> bool:
        """Return whether the base contains only initial rows, meaning all loaded rows are pending changes."""
        return (
            LAST_POSITION not in StructType.fromDDL(version.sections[ROWS].schema).names
        )

    def revisions(self, version: Version) -> DataFrame:
        """Return each key once per ``note_revisions`` upsert that inserted it or changed its row hash."""
        revision_log = self.folder.read_parts(
            version.parts(REVISIONS), f"{self.endpoint.schema}, is_revised boolean"
        )
        return revision_log.filter("is_revised").select(*self.endpoint.keys)

    def known_row_count(self, version: Version) -> int | None:
        """Return the row count from commit metadata, or None if unknown (streaming writes skip the key lookup)."""
        return (
            version.marks.get("row_count")
            if version.rows(CHANGES)
            else version.rows(ROWS)
        )

    def row_count(self, version: Version) -> int:
        """Return the row count from commit metadata, falling back to counting the rows."""
        known_count = self.known_row_count(version)
        return self.read(version).count() if known_count is None else known_count

    def create(self) -> None:
        """Commit the initial rows as the first version if the table does not exist."""
        with self.folder.transaction(operation="create") as transaction:
            self.create_in(transaction)

    def create_in(self, transaction: Transaction) -> None:
        """Like ``create``, but within an existing transaction."""
        if ROWS not in transaction.draft.sections:
            self.rewrite(transaction, self.read(transaction.draft))

    def add_audit_columns(self) -> list[str]:
        """Add any missing audit columns to the schema and return their names.

        No data is rewritten: the new columns read as null in existing files.
        """
        with self.folder.transaction(operation="add_audit_columns") as transaction:
            existing = self.folder.read(ROWS, transaction.draft).columns
            missing = {
                name: dtype
                for name, dtype in self.endpoint.audit_types.items()
                if name not in existing
            }
            old_section = transaction.draft.sections[ROWS]
            schema = ", ".join(
                [
                    old_section.schema,
                    *(f"{name} {dtype}" for name, dtype in missing.items()),
                ]
            )
            transaction.draft.sections[ROWS] = replace(old_section, schema=schema)
        return list(missing)

    def upsert(
        self, transaction: Transaction, changes: DataFrame, note_revisions: bool = False
    ) -> UpsertMetrics:
        """Upsert deduplicated changes and return the affected row counts.

        A missing table is created in the same pass, unless its initial data is too large to shuffle.
        With ``note_revisions``, it is created first and a per-key revision log is also committed; see ``revisions``.
        """
        if note_revisions or (self._initial is not None and is_large(self._initial)):
            self.create_in(transaction)
        if ROWS not in transaction.draft.sections:
            merged = merge_changes(
                self._base(transaction.draft), changes, self.endpoint
            )
            return UpsertMetrics(
                **self.rewrite(
                    transaction,
                    merged,
                    metrics=_UPSERT_METRICS,
                    without=MERGE_METADATA_COLUMNS,
                ).metrics
            )
        written, changes = self.write_changes(changes)
        merged = merge_changes(
            self.rows_for(changes, transaction.draft), changes, self.endpoint
        )
        if note_revisions:
            metrics = self._note_revisions(transaction, merged).metrics
        else:
            metrics = (
                merged.selectExpr(
                    *(f"{sql} AS {name}" for name, sql in _UPSERT_METRICS.items())
                )
                .first()
                .asDict()
            )
        self.add_changes(transaction, written, metrics["rows_inserted"])
        return UpsertMetrics(**metrics)

    def write_changes(self, changes: DataFrame) -> tuple[UncommittedPart, DataFrame]:
        """Write deduplicated changes without applying them, and return the uncommitted part and its rows."""
        written = self.folder.write(CHANGES, changes)
        return written, self.folder.read_written(written)

    def add_changes(
        self,
        transaction: Transaction,
        written: UncommittedPart,
        num_inserted: int | None = None,
    ) -> None:
        """Apply written changes containing ``num_inserted`` new keys. The table is read only if a rewrite is due."""
        if ROWS not in transaction.draft.sections and self._initial is None:
            self._declare(transaction)
            transaction.add(ROWS, written)
            return
        self.create_in(transaction)
        row_count = self.known_row_count(transaction.draft)
        transaction.draft.marks["row_count"] = (
            None
            if row_count is None or num_inserted is None
            else row_count + num_inserted
        )
        transaction.add(CHANGES, written)
        if transaction.draft.rows(CHANGES) > REWRITE_AT_SHARE * transaction.draft.rows(
            ROWS
        ):
            self.rewrite(transaction, self.read_with_positions(transaction.draft))

    def rows_for(self, changes: DataFrame, version: Version) -> DataFrame:
        """Return the existing rows whose keys appear in ``changes``, including their positions."""
        return self.read_with_positions(
            version, keys=changes.select(*self.endpoint.keys)
        )

    def keys_changed(
        self, from_version: Version, to_version: Version
    ) -> DataFrame | None:
        """Return a superset of the keys changed between two versions, or None if the base was rewritten."""
        if from_version.parts(ROWS) != to_version.parts(ROWS):
            return None
        parts = set(from_version.parts(CHANGES)) ^ set(to_version.parts(CHANGES))
        return self.folder.read_parts(list(parts), self.endpoint.schema).select(
            *self.endpoint.keys
        )

    def compact(self, buckets: int | None = None) -> None:
        """Compact all pending changes into the base so that readers do not have to merge them.

        ``buckets`` sets the bucket count for this and future rewrites; 0 disables bucketing. Bucketing by key
        avoids shuffling a large base and requires one catalog entry.
        """
        with self.folder.transaction(operation="compact") as transaction:
            if buckets is not None:
                transaction.draft.marks["buckets"] = buckets
            if buckets is not None or transaction.draft.rows(CHANGES):
                self.rewrite(transaction, self.read_with_positions(transaction.draft))

    def rewrite(
        self, transaction: Transaction, rows: DataFrame, **options: Any
    ) -> UncommittedPart:
        """Overwrite the table with ``rows``, which must map one-to-one to the table's own rows."""
        old_section = transaction.draft.sections.get(ROWS)
        num_buckets = transaction.draft.marks.get("buckets")
        if old_section is None:
            self._declare(transaction)
        buckets = (
            Buckets(num_buckets, list(self.endpoint.keys)) if num_buckets else None
        )
        written = transaction.replace(ROWS, rows, buckets=buckets, **options)
        transaction.draft.sections.pop(CHANGES, None)
        if old_section and old_section.buckets:
            unregister(self.spark, old_section.parts[0].folder)
        return written

    def _note_revisions(
        self, transaction: Transaction, merged: DataFrame
    ) -> UncommittedPart:
        """Record which merged keys are new or have a changed row hash, collecting metrics in the same pass."""
        metric_columns = (*MERGE_METADATA_COLUMNS, HASH_COLUMN)
        is_revised = (
            f"action = 'insert' OR NOT previous_hash <=> {HASH_COLUMN} AS is_revised"
        )
        revision_log = merged.selectExpr(
            *self.endpoint.keys, is_revised, *metric_columns
        )
        written = self.folder.write(
            REVISIONS, revision_log, metrics=_UPSERT_METRICS, without=metric_columns
        )
        transaction.add(REVISIONS, written)
        return written

    def _declare(self, transaction: Transaction) -> None:
        """Record the primary key and validate it on the initial rows. Later upserts preserve uniqueness."""
        if self._initial is not None:
            transaction.meanwhile(check_key, self._initial, self.endpoint)
        transaction.draft.marks["key"] = list(self.endpoint.keys)

    def _base(self, version: Version) -> DataFrame:
        if ROWS in version.sections:
            rows = self.folder.read(ROWS, version)
        else:
            rows = (
                create_small_dataframe(self.spark, [], self.endpoint.schema)
                if self._initial is None
                else self._initial
            )
        return conform_to_schema(
            rows,
            self.endpoint,
            dict.fromkeys(position_columns(self.endpoint), POSITION_TYPE),
        )

    def _merged(
        self, base: DataFrame, changes: DataFrame, version: Version
    ) -> DataFrame:
        buckets = version.sections[ROWS].buckets
        deduplicated = deduplicate_changes(
            buckets.align(changes) if buckets else changes, self.endpoint
        )
        return merge_changes(base, deduplicated, self.endpoint).drop(
            *MERGE_METADATA_COLUMNS
        )

    def _only(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return (
            rows.select(*dict.fromkeys([*self.endpoint.keys, *columns, LAST_POSITION]))
            if columns
            else rows
        )

    def _few_changes(self, version: Version) -> bool:
        """Return whether the changed keys can be broadcast to avoid shuffling the base."""
        return (
            version.rows(CHANGES) <= BROADCAST_ROWS
            and self.folder.size(version.parts(CHANGES)) <= BROADCAST_BYTES
        )
