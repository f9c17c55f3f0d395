"""Derived tables that are updated incrementally by key, without rewriting unchanged keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import skew_aware_join
from quayside.sinks.staging import REWRITE_AT_SHARE
from quayside.sinks.versions import Transaction, Version, VersionedFolder


@dataclass(frozen=True)
class PatchedTable:
    """A merge-on-read table with any number of rows per key, stored as a base section plus patches.

    Each patch replaces all rows for its keys. Once the patches exceed half the size of the base, both are
    compacted into a new base.
    """

    folder: VersionedFolder
    section: str
    keys: Sequence[str]

    @property
    def _patches(self) -> str:
        return f"{self.section}_patches"

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.folder.current()
        base = self.folder.read(self.section, version)
        if not version.rows(self._patches):
            return base
        patches = self.folder.read(self._patches, version)
        latest = patches.groupBy(*self.keys).agg(F.expr("max(revision) AS revision"))
        patched = skew_aware_join(
            patches.filter("row IS NOT NULL"),
            latest,
            [*self.keys, "revision"],
            "left_semi",
        )
        return patched.select("row.*").unionByName(
            skew_aware_join(base, latest, self.keys, "left_anti")
        )

    def patch(
        self, transaction: Transaction, changed_keys: DataFrame, rows: DataFrame
    ) -> None:
        """Replace all rows for ``changed_keys`` with ``rows``. Keys with no replacement rows are deleted."""
        patches = rows.select(*self.keys, F.struct("*").alias("row")).unionByName(
            changed_keys, allowMissingColumns=True
        )
        transaction.append(
            self._patches,
            patches.withColumn("revision", F.lit(transaction.draft.number)),
        )
        if transaction.draft.rows(
            self._patches
        ) > REWRITE_AT_SHARE * transaction.draft.rows(self.section):
            self.replace(transaction, self.read(transaction.draft))

    def replace(self, transaction: Transaction, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and clear its patches."""
        transaction.replace(self.section, rows)
        transaction.draft.sections.pop(self._patches, None)
