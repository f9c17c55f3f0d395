"""Atomic, versioned writes on plain Parquet.

Data is always written to new folders. It becomes visible when a small JSON manifest, the next
*version*, references those folders::

    <location>/_versions/0000000003.json
    <location>/rows/<random name>/part-*.parquet
    <location>/run_log/<random name>/part-*.parquet

A version can span several *sections*, such as a table's rows and its run log, which keeps them
consistent. An interrupted job leaves the current version unchanged, and old versions remain readable.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.concurrency import background_jobs
from quayside.files import Location
from quayside.operators.frames import observe_metrics, create_small_dataframe
from quayside.sinks.buckets import Buckets, catalog_name

ROWS = "rows"
VERSIONS = "_versions"
MAX_PARTS = 32
HISTORY_LENGTH = 100

# The tables are mostly hexadecimal IDs and hashes, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

# Key in ``Version.marks`` listing folders that a version needs but none of its sections reference.
RETAINED = "retained"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the same location first. None of this job's writes are visible."""


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files, with a path relative to the table location."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Section:
    """Parts that share a schema and are read together. A bucketed section has exactly one part."""

    schema: str
    parts: list[Part]
    buckets: Buckets | None = None

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Section":
        buckets = data["buckets"] and Buckets(**data["buckets"])
        return cls(data["schema"], [Part(**part) for part in data["parts"]], buckets)


@dataclass
class Version:
    """A committed snapshot. ``marks`` are properties inherited by later versions; ``notes`` are per-commit metadata."""

    number: int
    sections: dict[str, Section] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    committed_at: str | None = None

    def parts(self, section: str) -> list[Part]:
        return self.sections[section].parts if section in self.sections else []

    def rows(self, section: str) -> int:
        return sum(part.rows for part in self.parts(section))


@dataclass(frozen=True)
class UncommittedPart:
    """A part not yet referenced by any version, with the metrics collected while writing it."""

    part: Part
    schema: StructType
    metrics: Mapping[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A storage location whose contents change only through atomic, versioned commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = Location(spark, f"{self.location}/{VERSIONS}")
        self._latest: Version | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or None before the first commit."""
        # Version numbers are contiguous, so an exponential search from any known version finds the latest.
        number = self._latest.number if self._latest else next(self._numbers(), -1)
        step = 1
        while step:
            number, step = (
                (number + step, 2 * step)
                if self._file(number + step).exists()
                else (number, step // 2)
            )
        if number >= 0 and (self._latest is None or self._latest.number != number):
            self._latest = self.version(number)
        return self._latest

    def version(self, number: int) -> Version:
        manifest = json.loads(self._file(number).read_text())
        sections = {
            name: Section.from_json(section)
            for name, section in manifest.pop("sections").items()
        }
        return Version(sections=sections, **manifest)

    def history(self, latest: int = HISTORY_LENGTH) -> list[Version]:
        """Return up to ``latest`` of the most recent versions, oldest first."""
        end = current.number + 1 if (current := self.current()) else 0
        return [self.version(number) for number in range(max(end - latest, 0), end)]

    def read(self, section: str = ROWS, version: Version | None = None) -> DataFrame:
        """Read a section as of ``version`` (default: current)."""
        version = version or self.current()
        if version is None or section not in version.sections:
            raise FileNotFoundError(f"{self.location} holds no {section}")
        metadata = version.sections[section]
        if metadata.buckets and self.spark.catalog.tableExists(
            table_name := catalog_name(metadata.parts[0].folder)
        ):
            return self.spark.table(table_name).to(StructType.fromDDL(metadata.schema))
        return self.read_parts(metadata.parts, metadata.schema)

    def read_parts(self, parts: Sequence[Part], schema: str) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self.path(part) for part in parts)
        )

    def read_written(self, written: UncommittedPart) -> DataFrame:
        """Read back a written part, whether or not it has been committed."""
        return self.read_parts([written.part], written.schema.toDDL())

    def path(self, part: Part) -> str:
        return f"{self.location}/{part.folder}"

    def size(self, parts: Sequence[Part]) -> int:
        """Return the total on-disk size of the parts in bytes."""
        return sum(Location(self.spark, self.path(part)).size() for part in parts)

    def write(
        self,
        section: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        metrics: Mapping[str, str] | None = None,
        without: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> UncommittedPart:
        """Write ``rows`` to a new folder and compute ``metrics`` (SQL aggregate expressions) in the same pass.

        Columns in ``without`` are available to the metrics but are dropped before writing.
        """
        if buckets:
            rows = buckets.align(rows)
        elif partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows, observation = observe_metrics(
            rows, {"rows": "count(1)", **(metrics or {})}
        )
        output = rows.drop(*without)
        folder = f"{section}/{uuid4().hex}"
        if buckets:
            buckets.write(output, f"{self.location}/{folder}")
        else:
            output.write.partitionBy(*partition_by).parquet(
                f"{self.location}/{folder}", compression=COMPRESSION
            )
        metric_values = dict(observation.get)
        return UncommittedPart(
            Part(folder, metric_values.pop("rows")),
            output.schema.toNullable(),
            metric_values,
        )

    @contextmanager
    def transaction(self, **notes: Any) -> Iterator["Transaction"]:
        """Commit the changes made in the ``with`` block as one version, unless it fails or changes nothing."""
        parent = self.current() or Version(-1)
        draft = Version(
            parent.number + 1, dict(parent.sections), deepcopy(parent.marks), notes
        )
        with background_jobs(self.spark) as submit:
            yield Transaction(self, draft, submit)
        if (draft.sections, draft.marks) == (parent.sections, parent.marks):
            return
        draft.committed_at = datetime.now(timezone.utc).isoformat()
        try:
            self._file(draft.number).create_atomically(
                json.dumps(asdict(draft), indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.location} already has a version {draft.number}"
            ) from exc
        self._latest = draft

    def restore(self, version: Version) -> None:
        """Roll back to an earlier version by committing its contents as a new version."""
        with self.transaction(
            operation="restore", restored=version.number
        ) as transaction:
            transaction.draft.sections = dict(version.sections)
            transaction.draft.marks = deepcopy(version.marks)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data folders not referenced by the last ``keep_versions`` versions, without deleting them.

        The result includes folders that a running job has written but not yet committed.
        """
        retained_versions = self.history(keep_versions)
        parts = [
            part
            for version in retained_versions
            for section in version.sections.values()
            for part in section.parts
        ]
        folders = [part.folder for part in parts]
        folders += [
            folder
            for version in retained_versions
            for folder in version.marks.get(RETAINED, ())
        ]
        referenced = {tuple(folder.split("/")[:2]) for folder in folders}
        root = Location(self.spark, self.location)
        sections = set(root.names()) - {VERSIONS}
        existing = {
            (section, name) for section in sections for name in (root / section).names()
        }
        unused = [
            (section, name)
            for section, name in existing - referenced
            if re.fullmatch("[0-9a-f]{32}", name)
        ]
        return [f"{self.location}/{section}/{name}" for section, name in sorted(unused)]

    def _file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"

    def _numbers(self) -> Iterator[int]:
        return (
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        )


@dataclass
class Transaction:
    """An open transaction that builds the next version. Reads of ``draft`` include its uncommitted changes.

    ``meanwhile(job, *args)`` runs a job in the background, such as a validation or a write to another section.
    The commit waits for the job and is aborted if it fails.
    """

    folder: VersionedFolder
    draft: Version
    meanwhile: Callable[..., Future]

    def replace(self, section: str, rows: DataFrame, **options: Any) -> UncommittedPart:
        """Overwrite the section with ``rows``. ``options`` are passed to ``VersionedFolder.write``."""
        written = self.folder.write(section, rows, **options)
        self.draft.sections[section] = Section(
            written.schema.toDDL(), [written.part], options.get("buckets")
        )
        return written

    def append(
        self, section: str, rows: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> UncommittedPart:
        """Append ``rows`` to the section."""
        written = self.folder.write(section, rows, metrics=metrics)
        self.add(section, written)
        return written

    def add(self, section: str, written: UncommittedPart) -> None:
        """Add a written part. If the section exceeds ``MAX_PARTS``, compact the smaller half of its parts into one."""
        schema = written.schema.toDDL()
        parts = self.draft.parts(section) + (
            [written.part] if written.part.rows else []
        )
        if len(parts) > MAX_PARTS:
            parts.sort(key=lambda part: part.rows)
            small_parts = parts[: MAX_PARTS // 2]
            parts = parts[MAX_PARTS // 2 :]
            parts.append(
                self.folder.write(
                    section, self.folder.read_parts(small_parts, schema)
                ).part
            )
        self.draft.sections[section] = Section(schema, parts)
