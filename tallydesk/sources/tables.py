"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible once a numbered manifest listing the table's
current directories is committed, so a job that fails midway leaves the previous version intact::

    table/_versions/0000000002.json
    table/write=1-6f1c.../month=2025-02-01/part-....parquet
    table/write=2-90ab.../month=2025-03-01/part-....parquet

Nothing is overwritten or deleted; ``superseded`` lists what a retention job can remove. A table supports one
writer at a time. Its catalog names are recorded in ``table/_names`` and refreshed after every write.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.sources.files import SharedPath
from tallydesk.sources.sql_names import QualifiedName

MAX_FOLDERS_PER_PARTITION = 32


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories by partition value, and the writer's progress metadata (``note``).

    ``gathered`` maps each compacted directory to the number of writes it contains.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    gathered: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A table in ``folder``, optionally partitioned by one column and sorted within its partitions.

    For tables that store additive deltas, ``fold`` aggregates them on read and during compaction.
    """

    spark: SparkSession
    folder: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table has never been written."""
        name = self._path("_versions").last_child("*.json")
        return (
            TableVersion(**self._path(f"_versions/{name}").read_json())
            if name
            else TableVersion()
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.version().number:
            self._commit(TableVersion(1, schema.jsonValue()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        selected_partitions = (
            value
            for value in version.folders
            if partitions is None or value in partitions
        )
        return self.fold(
            self._scan(
                version,
                [
                    folder
                    for value in selected_partitions
                    for folder in version.folders[value]
                ],
            )
        )

    def location(self) -> str:
        """Return the plain Parquet directory of an unpartitioned table that consists of a single write."""
        folders = self.version().folders.get("", [])
        if len(folders) != 1:
            raise FileNotFoundError(
                f"{self.folder} holds no table that was written whole"
            )
        return self._path(folders[0]).qualified()

    def replace(self, df: DataFrame, **note) -> DataFrame:
        """Replace the table's contents with ``df`` and read the result back."""
        self.update(df, replacing=self.version().folders, **note)
        return self.read()

    def update(self, df: DataFrame, *, replacing: Collection[str] = (), **note) -> None:
        """Atomically clear the partitions in ``replacing`` and append ``df``.

        When a partition reaches the directory limit, its recent small appends are compacted into this write.
        """
        current = self.version()
        folders = {
            value: list(paths)
            for value, paths in current.folders.items()
            if value not in replacing
        }
        folders_to_compact = []
        write_counts = dict.fromkeys(folders, 1)
        for value, paths in folders.items():
            if len(paths) < MAX_FOLDERS_PER_PARTITION:
                continue
            # Compact a directory only if its write count at least doubles, so each row is rewritten O(log n)
            # times. The first directory, which holds most of the data after a backfill or rewrite, is never compacted.
            while (
                len(paths) > 1
                and current.gathered.get(paths[-1], 1) <= write_counts[value]
            ):
                write_counts[value] += current.gathered.get(paths[-1], 1)
                folders_to_compact.append(paths.pop())
        if folders_to_compact:
            df = self.fold(df.unionByName(self._scan(current, folders_to_compact)))
        next_version = current.number + 1
        retained_folders = {folder for paths in folders.values() for folder in paths}
        compacted_counts = {
            folder: count
            for folder, count in current.gathered.items()
            if folder in retained_folders
        }
        for value, folder in self._write(
            df, f"write={next_version}-{uuid4().hex}"
        ).items():
            folders.setdefault(value, []).append(folder)
            if write_counts.get(value, 1) > 1:
                compacted_counts[folder] = write_counts[value]
        self._commit(
            TableVersion(
                next_version, df.schema.jsonValue(), folders, note, compacted_counts
            )
        )
        for entry in self._sql_names():
            self._show(entry, entry.is_view())

    def name_in_sql(
        self, name: str, *, as_view: bool, comment: str | None = None
    ) -> None:
        """Register the table in the catalog as ``name``. Later writes refresh the entry.

        A partitioned table must be registered as a view, which omits the partition column.
        """
        marker_file = self._path(f"_names/{name}.json")
        if not marker_file.exists():
            marker_file.create_json({})
        self._show(QualifiedName(self.spark, name), as_view, comment)

    def superseded(self) -> list[str]:
        """List the data directories replaced by later writes or left uncommitted by a failed job.

        Excludes directories that a catalog entry still references because a job failed before refreshing it.
        """
        current = self.version()
        live_folders = {
            folder for folders in current.folders.values() for folder in folders
        }
        for entry in self._sql_names():
            input_files = self.spark.table(entry.name).inputFiles()
            live_folders |= {
                file[file.rindex("write=") : file.rindex("/")] for file in input_files
            }
        live_write_dirs = {folder.partition("/")[0] for folder in live_folders}
        unreferenced = []
        for write_dir in self._path("").children("write=*"):
            may_be_in_progress = (
                int(write_dir.removeprefix("write=").partition("-")[0]) > current.number
            )
            if may_be_in_progress:
                continue
            if write_dir not in live_write_dirs:
                unreferenced.append(write_dir)
            else:
                partitions = (
                    f"{write_dir}/{name}"
                    for name in self._path(write_dir).children("*=*")
                )
                unreferenced += [
                    partition
                    for partition in partitions
                    if partition not in live_folders
                ]
        return [f"{self.folder}/{folder}" for folder in unreferenced]

    def _sql_names(self) -> list[QualifiedName]:
        """Return the registered names that still point to this table in the session catalog."""
        registered = (
            QualifiedName(self.spark, file.removesuffix(".json"))
            for file in self._path("_names").children("*.json")
        )
        return [
            entry
            for entry in registered
            if entry.shown_folder() == self._path("").qualified()
        ]

    def _show(
        self, entry: QualifiedName, as_view: bool, comment: str | None = None
    ) -> None:
        version = self.version()
        table_root = self._path("").qualified()
        schema = StructType.fromJson(version.schema)
        if as_view:
            folders = [
                self._path(folder).qualified()
                for paths in version.folders.values()
                for folder in paths
            ]
            file_schema = StructType(
                [column for column in schema if column.name != self.partition_by]
            )
            entry.view_files(folders, file_schema, table_root)
        else:
            entry.point_table(self.location(), schema, table_root, comment)

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        """Write ``df`` and return a mapping from partition value to its new directory."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            # Range partitioning on the full sort key spreads a large partition or company over many files.
            sort_cols = [*partition_cols, *self.sort_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.parquet(f"{self.folder}/{write_dir}", partitionBy=self.partition_by)
        if not partition_cols:
            return {"": write_dir}
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in self._path(write_dir).children("*=*")
        }

    def _commit(self, version: TableVersion) -> None:
        self._path(f"_versions/{version.number:010}.json").create_json(asdict(version))

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{relative_path}")
