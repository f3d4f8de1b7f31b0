"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old rows before the new ones exist. Here every write is staged in a new folder, then
committed by a numbered JSON manifest that lists the table's folders. Readers see the previous version until the
manifest appears, so a table can also be overwritten from its own contents. Nothing is deleted; `superseded_folders`
lists what a retention policy may remove. Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.functions.text import or_blank
from tagloom.scaling.bounded import create_local_df
from tagloom.sources.files import Folder


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    parts: dict[str, str | None] = field(default_factory=dict)
    adopted: str | None = None
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a table's folder but not yet committed."""

    folder: str
    schema: StructType


class Table:
    """A table made of named parts, keyed by `partition_by` value or, if unpartitioned, by append label.

    Without a declared `schema`, the table uses the schema of the latest write. Writes accept `notes`, small JSON
    metadata committed atomically with the data, which jobs use to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._declared = StructType.fromDDL(schema) if schema else None

    @property
    def path(self) -> str:
        """The table's root folder."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_version(1)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().number

    def parts(self) -> list[str]:
        """Return the sorted names of the committed parts, including empty ones."""
        return sorted(self._current().parts)

    def notes(self) -> dict:
        """Return the metadata committed so far."""
        return self._current().notes

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `parts`. Later writes do not affect the result."""
        return self._read(self._current(), None if parts is None else set(parts))

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write `df` without committing it. The write methods accept the result in place of a DataFrame."""
        if self._declared:
            df = df.selectExpr(
                *(
                    f"CAST({f.name} AS {f.dataType.simpleString()})"
                    for f in self._declared
                )
            )
        folder = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
        return StagedWrite(folder, df.schema)

    def replace(
        self,
        data: DataFrame | StagedWrite,
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table. `check` receives the staged data and may raise to abort the commit."""
        version = self._current()
        version.parts, version.adopted = self._write(version, data, "all"), None
        if check:
            check(self._read(version, None))
        self._commit(version, notes)

    def replace_partitions(
        self,
        data: DataFrame | StagedWrite,
        partition_values: Iterable[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in `data`, truncate any others in `partition_values`, and keep the rest."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned.")
        version = self._current()
        version.parts |= dict.fromkeys(partition_values) | self._write(version, data)
        self._commit(version, notes)

    def append(
        self,
        data: DataFrame | StagedWrite,
        label: str | None = None,
        replacing: Collection[str] = (),
    ) -> str:
        """Append `data` and return its label. Reusing a label overwrites that part, which makes retries idempotent.

        The parts named in `replacing` are removed in the same commit.
        """
        if self.partition_by:
            raise ValueError(f"{self.path} is partitioned; use replace_partitions.")
        label = label or uuid.uuid4().hex
        version = self._current()
        retained_parts = {
            name: folder
            for name, folder in version.parts.items()
            if name not in replacing
        }
        version.parts = retained_parts | self._write(version, data, label)
        self._commit(version, None)
        return label

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet data, which is never copied or modified."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table.")
        schema = self._declared or self.spark.read.parquet(parquet_path).schema
        self._commit(
            _Version(
                schema=schema.jsonValue(),
                partition_by=self.partition_by,
                adopted=parquet_path,
            ),
            None,
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier or uncommitted writes. Call only while no job is writing."""
        referenced = {folder for folder in self._current().parts.values() if folder}
        partly_referenced = {folder.split("/")[0] for folder in referenced} - referenced
        candidates = [
            name
            for name in self._folder.names()
            if name.startswith("write=") and name not in partly_referenced
        ]
        candidates += [
            f"{parent}/{name}"
            for parent in sorted(partly_referenced)
            for name in self._folder.names(parent)
        ]
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def _write(
        self, version: _Version, data: DataFrame | StagedWrite, label: str = ""
    ) -> dict[str, str]:
        staged = data if isinstance(data, StagedWrite) else self.stage(data)
        version.schema, version.partition_by = (
            staged.schema.jsonValue(),
            self.partition_by,
        )
        if not self.partition_by:
            return {label: staged.folder}
        return {
            parse_partition_value(name): f"{staged.folder}/{name}"
            for name in self._folder.names(staged.folder)
        }

    def _read(self, version: _Version, selected_parts: set[str] | None) -> DataFrame:
        if not self._declared and not version.schema:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        schema = self._declared or StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/{folder}"
            for name, folder in version.parts.items()
            if folder and (selected_parts is None or name in selected_parts)
        ]
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .select(schema.names)
            )
        else:
            df = create_local_df(self.spark, [], schema)
        if version.partition_by and "" in version.parts:
            df = df.withColumn(version.partition_by, or_blank(version.partition_by))
        if version.adopted and (selected_parts is None or version.partition_by):
            df = df.unionByName(self._read_adopted(version, schema, selected_parts))
        return df

    def _read_adopted(
        self, version: _Version, schema: StructType, selected_parts: set[str] | None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(version.adopted)
        if not version.partition_by:
            return df
        partition_col = F.col(version.partition_by)
        if selected_parts is None:
            return df.filter(
                partition_col.isNull() | ~partition_col.isin(list(version.parts))
            )
        return df.filter(
            partition_col.isin(sorted(selected_parts - version.parts.keys()))
        )

    def _has_version(self, number: int) -> bool:
        return self._folder.exists(_get_version_path(number))

    def _current(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        return (
            _Version(**json.loads(self._folder.read_text(_get_version_path(latest))))
            if latest
            else _Version()
        )

    def _commit(self, version: _Version, notes: dict | None) -> None:
        version.number += 1
        version.notes |= notes or {}
        self._folder.publish_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )


def stage_concurrently(*writes: tuple[Table, DataFrame]) -> list[StagedWrite]:
    """Stage writes to several tables concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(table.spark)(table.stage), df)
            for table, df in writes
        ]
    return [future.result() for future in futures]


def _get_version_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def parse_partition_value(folder_name: str) -> str:
    """Extract the value from a Hive-style `column=value` partition folder name."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value
