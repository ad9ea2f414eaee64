"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they finish writing, so a failed job loses rows. Here every
write goes to a new directory and becomes visible once a versioned manifest references it. The
manifest also stores job state, such as a cursor, so data and state are committed together.
Nothing is deleted, so earlier versions stay readable. A table supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Sequence, Set
from dataclasses import asdict, dataclass, field
from posixpath import dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.functions.sql import identifier
from civiclake.storage.files import Folder
from civiclake.storage.scratch import write_parquet

# The values of a table's partition columns, which are non-null integers.
type Partition = tuple[int, ...]

# Every version is retained, and Spark's default codec compresses hashed keys and digits poorly.
COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when a table is read before its first write."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version; version 0 is the state before the first write.

    ``folders`` lists whole directories, or the remaining files of a partially rewritten one.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Changes:
    """The rows removed from and added to a table between an earlier version and ``version``.

    An unchanged row in a rewritten file appears in both ``removed`` and ``added``.
    """

    version: int
    removed: DataFrame
    added: DataFrame


class Table:
    """A versioned table at ``path``. With a ``schema``, it reads as empty until its first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)
        self._initial_schema = schema
        self._last_read: tuple[int, DataFrame] | None = None
        self._known_version = 0
        self._view: str | None = None
        self.path = self._folder.path

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, defaulting to the current version."""
        version = self._current_version() if version is None else version
        if not version:
            return Manifest()
        return Manifest(**json.loads(self._folder.read_text(_manifest_name(version))))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.manifest().version > 0

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {self._partition(path) for path in self.manifest().folders}

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot, by default the current version. Later writes do not affect it."""
        manifest = self.manifest(version)
        cached = self._last_read
        if not cached or cached[0] != manifest.version:
            # Versions are immutable, so their files only need to be listed once.
            cached = self._last_read = manifest.version, self._read(
                manifest, manifest.folders
            )
        return cached[1]

    def read_with_files(self, version: int, *exprs: str) -> DataFrame:
        """Select ``exprs`` from a version, plus a ``file`` column with each row's source file."""
        file_expr = f"substring_index(_metadata.file_path, '/', -{len(self.partition_by) + 3}) AS file"
        return self.read(version).selectExpr(*exprs, file_expr)

    def read_files(self, version: int, files: Iterable[str]) -> DataFrame:
        """Read only the given files of a version."""
        return self._read(self.manifest(version), sorted(files))

    def expose(self, view_name: str) -> None:
        """Register the table as a temp view, refreshed after each write through this instance."""
        self._view = view_name
        if self._initial_schema or self.exists():
            self.read().createOrReplaceTempView(view_name)

    def changed_partitions(self, from_version: int, to_version: int) -> set[Partition]:
        """Diff two versions' manifests to find the partitions that were written or emptied."""
        paths = set(self.manifest(from_version).folders) ^ set(
            self.manifest(to_version).folders
        )
        return {self._partition(path) for path in paths}

    def changes_since(self, version: int) -> Changes:
        """Read only the files removed and added since ``version``."""
        current = self.manifest()
        new_paths = set(current.folders)
        old_paths = set(self._split(self.manifest(version).folders, new_paths))
        return Changes(
            current.version,
            removed=self._read(current, sorted(old_paths - new_paths)),
            added=self._read(current, sorted(new_paths - old_paths)),
        )

    def draft(
        self,
        df: DataFrame,
        *,
        base: Manifest | None = None,
        clustered: bool = False,
        **metrics: str,
    ) -> "Draft":
        """Stage ``df`` without committing it, collecting ``metrics`` during the write.

        ``base`` is the version that ``df`` was derived from, by default the current one.
        Unless ``df`` is already ``clustered`` by partition, it is rebalanced: a small partition
        gets one file, and a large one is split across as many tasks as it needs.
        """
        base = base or self.manifest()
        write_dir = f"data/write=v{base.version + 1}-{uuid4().hex}"
        if self.partition_by and not clustered:
            df = df.hint("rebalance", *self.partition_by)
        path = f"{self.path}/{write_dir}"
        row_count, observed = write_parquet(
            df, path, self.partition_by, COMPRESSION, **metrics
        )
        partition_globs = [f"{column}=*" for column in self.partition_by]
        folders = (
            self._folder.glob("/".join([write_dir, *partition_globs]))
            if row_count
            else []
        )
        return Draft(self, base, df.schema, folders, row_count, observed)

    def replace(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        draft = self.draft(df)
        draft.replace(**notes)
        return draft.count

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        draft = self.draft(df)
        draft.append(**notes)
        return draft.count

    def annotate(self, **notes: Any) -> None:
        """Merge ``notes`` into the manifest in a metadata-only commit."""
        base = self.manifest()
        self._publish(
            Manifest(base.version + 1, base.schema, base.folders, base.notes | notes)
        )

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving rows and notes."""
        base = self.manifest()
        df = self.read(base.version).hint("rebalance", *self.partition_by)
        self.draft(df, base=base, clustered=True).replace(**base.notes)

    def adopt(self, path: str) -> None:
        """Initialize an unpartitioned table from existing Parquet files without copying them."""
        if self.partition_by:
            raise ValueError("only an unpartitioned table can adopt files")
        schema = self.spark.read.parquet(path).schema
        self._publish(Manifest(1, schema.jsonValue(), [Folder(self.spark, path).path]))

    def unused_paths(self, oldest_version: int) -> list[str]:
        """List the data paths not referenced by ``oldest_version`` or any later version.

        They are safe to expire while no job is writing to the table.
        """
        current_version = self.manifest().version
        versions = range(min(oldest_version, current_version), current_version + 1)
        referenced = {
            path for version in versions for path in self.manifest(version).folders
        }
        partition_globs = [f"{column}=*" for column in self.partition_by]
        written = set(self._folder.glob("/".join(["data/write=*", *partition_globs])))
        unreferenced = set(self._split(written - referenced, referenced)) - referenced
        return [f"{self.path}/{path}" for path in sorted(unreferenced)]

    def _current_version(self) -> int:
        """Find the latest version by exponential search, as listing cost grows with history."""
        version, step = self._known_version, 1
        while step:
            if self._folder.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def _split(self, folders: Iterable[str], files: Iterable[str]) -> list[str]:
        """Expand each folder that contains one of ``files`` into its part files."""
        parents = set(map(dirname, files))
        return [
            path
            for folder in folders
            for path in (
                self._folder.glob(f"{folder}/part-*") if folder in parents else [folder]
            )
        ]

    def _partition(self, path: str) -> Partition:
        values = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )
        return tuple(int(values[column]) for column in self.partition_by)

    def _read(self, manifest: Manifest, entries: Iterable[str]) -> DataFrame:
        if manifest.schema:
            schema = StructType.fromJson(manifest.schema)
        elif self._initial_schema:
            schema = StructType.fromDDL(self._initial_schema)
        else:
            raise MissingTableError(f"nothing has been written to {self.path}")
        paths = [
            f"{self.path}/{path}" if path.startswith("data/") else path
            for path in entries
        ]
        reader = self.spark.read.schema(schema)
        if not (self.partition_by and paths):
            return reader.parquet(*paths)
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.selectExpr(*map(identifier, schema.names))

    def _publish(self, manifest: Manifest) -> None:
        self._folder.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        if self._view:
            self.read().createOrReplaceTempView(self._view)


@dataclass(frozen=True)
class Draft:
    """A staged, uncommitted write. The commit fails if the table has changed since ``base``."""

    table: Table
    base: Manifest
    schema: StructType
    folders: list[str]
    count: int
    metrics: dict[str, Any]

    def replace(self, **notes: Any) -> None:
        """Commit as a full overwrite, discarding the previous schema and notes."""
        version = self.base.version + 1
        self.table._publish(
            Manifest(version, self.schema.jsonValue(), self.folders, notes)
        )

    def append(self, **notes: Any) -> None:
        """Commit as an append to the existing rows."""
        self.replace_partitions((), **notes)

    def replace_partitions(
        self, partitions: Collection[Partition], **notes: Any
    ) -> None:
        """Commit as an overwrite of ``partitions``, which may leave them empty.

        New columns are added to the table schema and read as null in existing rows.
        """
        get_partition = self.table._partition
        retained = [
            path for path in self.base.folders if get_partition(path) not in partitions
        ]
        self._publish_beside(retained, notes)

    def replace_files(self, files: Set[str], **notes: Any) -> None:
        """Commit as a replacement for ``files``, retaining the other files in their folders."""
        existing = self.table._split(self.base.folders, files)
        self._publish_beside([path for path in existing if path not in files], notes)

    def _publish_beside(self, retained: list[str], notes: dict[str, Any]) -> None:
        table, base = self.table, self.base
        base_schema = StructType.fromJson(base.schema) if base.schema else StructType()
        schema = _merge_schemas(base_schema, self.schema).jsonValue()
        table._publish(
            Manifest(
                base.version + 1, schema, retained + self.folders, base.notes | notes
            )
        )


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    dtypes = {col.name: col.dataType.simpleString() for col in existing}
    for col in incoming:
        dtype = col.dataType.simpleString()
        if dtypes.get(col.name, dtype) != dtype:
            raise TypeError(f"{col.name} is stored as {dtypes[col.name]}, not {dtype}")
    return StructType(
        existing.fields + [col for col in incoming if col.name not in dtypes]
    )
