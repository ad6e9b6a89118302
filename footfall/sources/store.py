"""Parquet tables with atomic multi-table commits.

Plain Parquet folders cannot be updated safely: an interrupted write leaves a mix of old and new
files. Here every update is written to new folders, and a small commit file then lists the folders
that make up each table::

    <root>/<table>/commit=00000007-3fa1c2d4/[<partition>=<value>/]part-*.parquet
    <root>/_commits/00000007.json

Readers use the latest commit file, so they never see uncommitted output from an interrupted run.
Nothing is ever deleted; :meth:`TableStore.unused_folders` lists what a retention job can remove.
A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.folders import Folder

# Upserts accumulate as merge-on-read layers, which are compacted into one at this limit.
MAX_LAYERS = 8

# Idempotency key for a commit. All string labels are stored; for increasing integers, such as
# streaming batch IDs, only the latest is needed.
CommitLabel = str | int


@dataclass(frozen=True)
class Append:
    """Append rows to a table, overwriting the partitions whose values are in ``replacing``."""

    rows: DataFrame
    partition_by: str | None = None
    replacing: Sequence[str] = ()


@dataclass(frozen=True)
class Replace:
    """Overwrite an entire table with the given rows."""

    rows: DataFrame
    partition_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing stored rows with the same ``key``. Input keys must be unique."""

    rows: DataFrame
    key: str


@dataclass(frozen=True)
class StagedAppend:
    """An append whose files are written but not yet committed. ``rows`` reads those files."""

    rows: DataFrame
    entry: dict[str, Any]


Change = Append | Replace | Upsert | StagedAppend


class TableStore:
    """A snapshot of the tables under ``root`` when opened, plus this instance's later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")
        self._state: dict[str, Any] = {
            "version": 0,
            "labels": [],
            "properties": {},
            "tables": {},
        }
        if commit_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            self._state = json.loads(self._commits.read_text(commit_files[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def properties(self) -> Mapping[str, Any]:
        """Key-value metadata committed alongside the tables."""
        return self._state["properties"]

    def has_commit(self, label: CommitLabel) -> bool:
        """Return whether this label is already committed, so that a rerun can skip the update."""
        if isinstance(label, int):
            return label <= self._state.get("number", -1)
        return label in self._state["labels"]

    def last_label(self, table: str) -> CommitLabel | None:
        """Return the label of a table's latest commit, or ``None`` if the table does not exist."""
        return self._state["tables"][table]["label"] if table in self else None

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame.

        ``only`` is a DataFrame of keys, applied as a semi join before upsert layers are merged.
        """
        if table not in self:
            raise FileNotFoundError(
                f"There is no finished table '{table}' in {self.root}."
            )
        entry = self._state["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        columns = schema.fieldNames()
        df = self._scan(table, schema, entry["folders"])
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if entry["key"] and len(entry["folders"]) > 1:
            dedup_window = Window.partitionBy(entry["key"]).orderBy(F.desc("commit"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*columns)

    def read_with(self, table: str, new_df: DataFrame) -> DataFrame:
        """Union a table's current rows, if the table exists, with ``new_df``."""
        return self.read(table).unionByName(new_df) if table in self else new_df

    def write_ahead(self, table: str, change: Append) -> StagedAppend:
        """Stage an append for the next commit, so that the commit's other changes can read it."""
        folder = self._new_folder()
        entry = self._write(folder, table, change)
        new_folders = [name for name in entry["folders"] if name.startswith(folder)]
        return StagedAppend(
            self._scan(table, change.rows.schema, new_folders).drop("commit"), entry
        )

    def commit(
        self, label: CommitLabel, changes: Mapping[str, Change], **properties: Any
    ) -> None:
        """Write the changes to their tables in parallel, then commit them atomically."""
        version = self._state["version"] + 1
        folder = self._new_folder()
        futures = {}
        with ThreadPoolExecutor() as pool:
            for table, change in changes.items():
                write_fn = inheritable_thread_target(self.spark)(self._write)
                futures[table] = pool.submit(write_fn, folder, table, change)
        entries = {
            table: future.result() | {"label": label}
            for table, future in futures.items()
        }
        state = self._state | {
            "version": version,
            "properties": self._state["properties"] | properties,
            "tables": self._state["tables"] | entries,
        }
        if not self.has_commit(label):
            is_numeric = isinstance(label, int)
            state |= (
                {"number": label}
                if is_numeric
                else {"labels": [*state["labels"], label]}
            )
        self._commits.create_text(f"{version:08d}.json", json.dumps(state))
        self._state = state

    def compact(self, table: str) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        partition_by = self._state["tables"][table]["partition_by"]
        df = self.read(table).hint("rebalance", *filter(None, [partition_by]))
        self.commit(self.last_label(table), {table: Replace(df, partition_by)})

    def unused_folders(self, table: str) -> list[str]:
        """List a table's folders that are superseded or were orphaned by an interrupted run."""
        referenced = {folder.split("/")[0] for folder in self._folders(table)}
        base_path = f"{self.root}/{table}"
        return [
            f"{base_path}/{name}"
            for name in Folder(self.spark, base_path).names()
            if name not in referenced
        ]

    def _folders(self, table: str) -> list[str]:
        return self._state["tables"][table]["folders"] if table in self else []

    def _new_folder(self) -> str:
        return f"commit={self._state['version'] + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _scan(
        self, table: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given folders of a table, including the ``commit`` partition column."""
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit", "string")
        )
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{name}" for name in folders)
        )

    def _write(self, folder: str, table: str, change: Change) -> dict[str, Any]:
        """Write one change to a new folder and return the table's updated metadata entry."""
        df, retained_folders, key, partition_by = (
            change.rows,
            self._folders(table),
            None,
            None,
        )
        match change:
            case StagedAppend():
                return change.entry
            case Replace():
                retained_folders, partition_by = [], change.partition_by
            case Append():
                partition_by = change.partition_by
                replaced_suffixes = tuple(
                    f"/{partition_by}={value}" for value in change.replacing
                )
                retained_folders = [
                    name
                    for name in retained_folders
                    if not name.endswith(replaced_suffixes)
                ]
            case Upsert():
                key = change.key
                if len(retained_folders) >= MAX_LAYERS:
                    unchanged_df = self.read(table).join(df, key, "left_anti")
                    df, retained_folders = df.unionByName(unchanged_df), []

        path = f"{self.root}/{table}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        new_folders = [folder]
        if partition_by:
            names = Folder(self.spark, path).names()
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{partition_by}=")
            ]
        metadata = {
            "schema": df.schema.jsonValue(),
            "key": key,
            "partition_by": partition_by,
        }
        return metadata | {"folders": retained_folders + new_folders}
