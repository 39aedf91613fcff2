"""Versioned Parquet tables with atomic commits and snapshot isolation for concurrent readers.

Every write goes to a new ``revision=`` folder and is committed by adding a manifest of the table's
current folders under ``_versions``. Nothing is overwritten or deleted, so an interrupted write
leaves the table unchanged, and a job can read the table that it is replacing.
"""

import json
import uuid
from collections.abc import Callable, Container
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tianguis.operators.staging import Staged, stage
from tianguis.sources.files import Folder


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class PublishedTable:
    """A single-writer table under ``root``, optionally partitioned by a non-null integer column.

    A write's ``notes`` are small metadata values committed atomically with its rows, such as the
    last streaming batch written to the table.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self._spark = spark
        self._root = root
        self._partition_by = partition_by
        self._versions = Folder(spark, f"{root}/_versions")
        self._latest = _Version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def notes(self) -> dict:
        """Return the commit metadata, with the latest value for each key."""
        return self._current().notes

    def folders(self, partitions: Container[int] | None = None) -> list[str]:
        """Return the current version's data folders. Unreferenced folders can be deleted once no job reads them."""
        names = self._current().folders
        return [
            f"{self._root}/{name}"
            for name in names
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def read(
        self, partitions: Container[int] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes.

        ``partitions`` selects the partitions to scan. If the table was never written, return an empty
        DataFrame with the schema of ``like``, or raise ``FileNotFoundError`` if ``like`` is omitted.
        """
        version = self._current()
        if version.schema is None and like is None:
            raise FileNotFoundError(f"No table has been published under {self._root}")
        schema = (
            like.schema
            if version.schema is None
            else StructType.fromJson(version.schema)
        )
        paths = self.folders(partitions)
        if not paths:
            return self._spark.range(0).select(
                *(F.lit(None).cast(col.dataType).alias(col.name) for col in schema)
            )
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*paths)
            .select(*schema.names)
        )

    def write(self, df: DataFrame, **notes) -> None:
        """Replace all rows."""
        self._commit(df, lambda folder: False, notes)

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows."""
        self._commit(df, lambda folder: True, notes)

    def missing(
        self,
        staged: Staged,
        key: str | list[str],
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Return the rows whose ``key`` is not in the table. Only the table's matching keys are shuffled."""
        keys = staged.frame.select(key)
        existing = self.read(partitions, like=keys).join(
            staged.broadcast_if_small(keys), key, "left_semi"
        )
        return staged.frame.join(existing, key, "left_anti").select(
            *staged.frame.columns
        )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Idempotently append the rows whose ``key`` is not already in their partition."""
        aggregates = (
            {"partitions": F.collect_set(self._partition_by)}
            if self._partition_by
            else {}
        )
        staged = stage(df, **aggregates)
        if staged.n_rows or not self.exists():
            self.append(self.missing(staged, key, staged.facts.get("partitions")))

    def replace(
        self,
        partitions: Container[int],
        df: DataFrame,
        retained: DataFrame | None = None,
        **notes,
    ) -> None:
        """Overwrite the given partitions, emptying any that receive no rows. Other partitions are unchanged.

        ``retained`` holds existing rows to keep from these partitions. They are already partitioned and
        are not shuffled.
        """
        self._commit(
            df,
            lambda folder: _parse_partition_value(folder) not in partitions,
            notes,
            retained,
        )

    def _current(self) -> _Version:
        if not self._latest.number or self._versions.has(
            _version_file_name(self._latest.number + 1)
        ):
            manifests = [
                name for name in self._versions.names() if name.endswith(".json")
            ]
            if manifests:
                self._latest = _Version(
                    **json.loads(self._versions.read_text(manifests[-1]))
                )
        return self._latest

    def _commit(
        self,
        df: DataFrame,
        should_keep: Callable[[str], bool],
        notes: dict,
        retained: DataFrame | None = None,
    ) -> None:
        previous = self._current()
        if not previous.number:
            self._refuse_foreign_files()
        number = previous.number + 1
        new_folders = self._write_files(
            df, f"revision=r{number}-{uuid.uuid4().hex[:8]}", retained
        )
        reused_folders = [folder for folder in previous.folders if should_keep(folder)]
        version = _Version(
            number,
            df.schema.jsonValue(),
            reused_folders + new_folders,
            {**previous.notes, **notes},
        )
        self._versions.publish_text(
            _version_file_name(number), json.dumps(asdict(version))
        )
        self._latest = version

    def _refuse_foreign_files(self) -> None:
        """Raise if the root folder contains unrelated files, which a new table would shadow."""
        for name in Folder(self._spark, self._root).names():
            if not name.startswith(("revision=", "_", ".")):
                raise FileExistsError(
                    f"{self._root} holds {name}, which is not part of a published table"
                )

    def _write_files(
        self, df: DataFrame, revision: str, retained: DataFrame | None
    ) -> list[str]:
        path = f"{self._root}/{revision}"
        partition_col = self._partition_by
        if partition_col is None:
            df.write.parquet(path)
            return [revision]
        # Rebalance so that large partitions are split across tasks and files, and small ones get a single file.
        partitioned = df.hint("rebalance", partition_col)
        if retained is not None:
            partitioned = partitioned.unionByName(retained)
        partitioned.write.partitionBy(partition_col).parquet(path)
        names = Folder(self._spark, path).names()
        return [
            f"{revision}/{name}"
            for name in names
            if name.startswith(f"{partition_col}=")
        ]


def publish(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table under ``root`` with ``df`` and return the published rows."""
    table = PublishedTable(df.sparkSession, root, partition_by)
    table.write(df)
    return table.read()
