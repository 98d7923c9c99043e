"""Directory-based Spark tables with atomic writes.

Each write goes to a new subdirectory and becomes visible only once committed to the table's `WriteLog`. A job that
fails mid-write leaves the table unchanged, and no data is overwritten or deleted. Concurrent writers are not supported.
"""

import json
import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.schema import require_columns
from termcast.sources import files
from termcast.sources.write_log import WriteLogEntry, WriteLog

log = logging.getLogger(__name__)

# Write modes. JOINT is an append that becomes visible only when a linked write to another table is committed.
APPEND = "append"
REPLACE = "replace"
JOINT = "joint"

_NOTES_FILE = "_notes.txt"


@dataclass
class Table:
    """A table that supports atomic appends and replacements.

    `base` is the path of read-only Parquet data used as the initial contents, giving a zero-copy working copy.
    Writes with a `tag` are idempotent: a retry returns the rows from the original write.
    Columns outside the declared `schema` are stored as provenance and returned only on request.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    base: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self._log = WriteLog(self.spark, self.path)

    def parts(self) -> list[WriteLogEntry]:
        """Return all committed writes, oldest first."""
        return list(filter(self._counts, self._log.newest_first()))[::-1]

    def live_parts(self) -> list[WriteLogEntry]:
        """Return the latest replacement and all subsequent appends, oldest first."""
        active_entries = []
        for entry in filter(self._counts, self._log.newest_first()):
            active_entries.append(entry)
            if entry.mode == REPLACE:
                break
        return active_entries[::-1]

    def partitions(self) -> list[str]:
        """Return the active partition directories as PART/COLUMN=VALUE, excluding subsequent appends."""
        return [
            name
            for entry in self.live_parts()[:1]
            for name in self._notes(entry).get("partitions", ())
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded, unreferenced writes, which the table owner can archive or delete."""
        referenced = {entry.name for entry in self.live_parts()} | set(
            map(posixpath.dirname, self.partitions())
        )
        return [
            self.folder(entry) for entry in self.parts() if entry.name not in referenced
        ]

    def folder(self, entry: WriteLogEntry) -> str:
        return f"{self.path}/{entry.name}"

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return self._log.last_number()

    def has(self, tag: str | None) -> bool:
        return self._tagged(tag) is not None

    def exists(self) -> bool:
        return self._has_base() or any(map(self._counts, self._log.newest_first()))

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.append(create_small_dataframe(self.spark, [], self.schema))

    def read(
        self, provenance: Sequence[StructField] = (), skip: Sequence[str] = ()
    ) -> DataFrame:
        """Return a snapshot of the table, excluding the `partitions` in `skip`. Later writes do not affect it.

        Missing provenance columns are filled with nulls.
        """
        active_entries = self.live_parts()
        schema = StructType([*self.schema, *provenance]) if self.schema else None
        append_dirs = [entry.name for entry in active_entries if entry.mode != REPLACE]
        dfs = [self._load(append_dirs, schema)] if append_dirs else []
        if len(append_dirs) < len(active_entries):
            dfs.insert(0, self._replacement(active_entries[0], schema, skip))
        elif self._has_base():
            dfs.insert(0, self.spark.read.parquet(self.base))
        if not dfs:
            raise FileNotFoundError(f"No table at {self.base or self.path}")
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        missing_columns = [
            column for column in provenance if column.name not in df.columns
        ]
        return df.withColumns(
            {
                column.name: F.lit(None).cast(column.dataType)
                for column in missing_columns
            }
        )

    def written(self, tag: str) -> DataFrame:
        """Return the rows appended under `tag`, or the full table as of that write if it was a replacement."""
        return self._result(self._tagged(tag), self.schema)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df`, matching columns by name, and return the written rows read back from storage."""
        return self._result(*self._write(df, APPEND, tag))

    def append_jointly(
        self, df: DataFrame, other: "Table", other_df: DataFrame, tag: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Append to this table and `other` atomically: either both appends commit or neither does."""
        if self.has(tag):
            return self.append(df, tag), other.written(tag)
        df = self._conform(df)
        entry = self._log.next_part(APPEND, tag)
        marker_path = posixpath.relpath(self._log.entry_for(entry), other.path)
        _, other_write = run_concurrently(
            self.spark,
            partial(self._store, df, entry),
            partial(other._write, other_df, JOINT, tag, needs=marker_path),
        )
        self._log.add(entry)
        return self._result(entry, df.schema), other._result(*other_write)

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table contents with `df` and return the written rows. `df` may be derived from this table."""
        return self._result(*self._write(df, REPLACE, tag, partition_by))

    def replace_in_pieces(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Replace the table with the union of `dfs`, using one job each to avoid sending tasks an oversized plan."""
        entry = self._log.next_part(REPLACE, None)
        for df in dfs:
            self._store(self._conform(df), entry)
        self._log.add(entry)
        return self._result(entry, self.schema)

    def replace_partitions(
        self, df: DataFrame, column: str, keep: Sequence[str], tag: str | None = None
    ) -> None:
        """Replace the table contents with `df`, retaining the `partitions` in `keep` without reading or moving them.

        If `column` starts with an underscore, it is used only for partitioning and is not read back.
        """
        self._write(df, REPLACE, tag, column, keep)

    def replace_setting_aside(
        self, df: DataFrame, reason_column: str, other: "Table"
    ) -> DataFrame:
        """Split `df` between two tables in a single pass and return the rows that replace `other`.

        Rows where `reason_column` is null replace this table, with that column dropped. `other` is committed first,
        so rows are visible there before they are removed from this table.
        """
        column = "_aside"
        entry = self._log.next_part(REPLACE, None)
        other_entry = other._log.next_part(REPLACE, None)
        self._store(df.withColumn(column, F.isnotnull(reason_column)), entry, column)
        if files.exists(
            self.spark, flagged_path := f"{self.folder(entry)}/{column}=true"
        ):
            files.make_folder(self.spark, other.folder(other_entry))
            files.rename(
                self.spark, flagged_path, f"{other.folder(other_entry)}/{column}=true"
            )
        other._commit(other_entry, df.schema, column)
        self._commit(entry, df.drop(reason_column).schema, column)
        return other._result(other_entry, df.schema)

    def _has_base(self) -> bool:
        return self.base is not None and files.exists(self.spark, self.base)

    def _counts(self, entry: WriteLogEntry) -> bool:
        return entry.mode != JOINT or files.exists(
            self.spark, f"{self.path}/{self._notes(entry)['needs']}"
        )

    def _tagged(self, tag: str | None) -> WriteLogEntry | None:
        return (
            next(filter(self._counts, self._log.tagged(tag)), None)
            if tag is not None
            else None
        )

    def _notes(self, entry: WriteLogEntry) -> dict:
        path = f"{self.folder(entry)}/{_NOTES_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def _result(self, entry: WriteLogEntry, schema: StructType | None) -> DataFrame:
        return (
            self._replacement(entry, schema)
            if entry.mode == REPLACE
            else self._load([entry.name], schema)
        )

    def _replacement(
        self, entry: WriteLogEntry, schema: StructType | None, skip: Sequence[str] = ()
    ) -> DataFrame:
        meta = self._notes(entry)
        if not meta:
            return self._load([entry.name], schema)
        schema, partitions = schema or StructType.fromJson(meta["schema"]), sorted(
            set(meta["partitions"]) - set(skip)
        )
        if meta["column"] not in schema.names or not partitions:
            return self._load(partitions, schema)
        by_parent = groupby(partitions, posixpath.dirname)
        dfs = [
            self._load(list(subdirs), schema, basePath=f"{self.path}/{parent}")
            for parent, subdirs in by_parent
        ]
        return reduce(DataFrame.union, dfs)

    def _load(
        self, subdirs: Sequence[str], schema: StructType | None, **options: str
    ) -> DataFrame:
        paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        df = self.spark.read.load(
            paths, self.file_format, schema, **self.options, **options
        )
        return df.select(*schema.names) if schema and df.columns != schema.names else df

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        require_columns(df, self.schema.names, f"the table at {self.path}")
        provenance = [
            column for column in df.schema if column.name not in self.schema.names
        ]
        return df.to(StructType([*self.schema, *provenance]))

    def _store(
        self, df: DataFrame, entry: WriteLogEntry, partition_by: str | None = None
    ) -> None:
        df.write.options(**self.options).save(
            self.folder(entry), self.file_format, "append", partition_by
        )
        log.info("Wrote %s", self.folder(entry))

    def _write(
        self,
        df: DataFrame,
        mode: str,
        tag: str | None,
        column: str | None = None,
        keep: Sequence[str] = (),
        **meta,
    ) -> tuple[WriteLogEntry, StructType]:
        df = self._conform(df)
        schema = (
            df.drop(column).schema if column and column.startswith("_") else df.schema
        )
        entry = self._tagged(tag)
        if entry is None:
            entry = self._log.next_part(mode, tag)
            self._store(df, entry, column)
            self._commit(entry, schema, column, keep, **meta)
        return entry, schema

    def _commit(
        self,
        entry: WriteLogEntry,
        schema: StructType,
        column: str | None,
        keep: Sequence[str] = (),
        **meta,
    ) -> None:
        if column:
            new_dirs = [
                f"{entry.name}/{name}"
                for name in files.list_names(self.spark, self.folder(entry))
                if "=" in name
            ]
            meta |= {
                "column": column,
                "partitions": [*keep, *new_dirs],
                "schema": schema.jsonValue(),
            }
        if meta:
            files.write_text(
                self.spark, f"{self.folder(entry)}/{_NOTES_FILE}", json.dumps(meta)
            )
        self._log.add(entry)
