"""A table's commit log, paginated so that access stays cheap as the number of writes grows."""

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from termcast.sources import files

WRITES_PER_PAGE = 32
PART_PATTERN = r"\d{9}\.[a-z]+\.[0-9a-f]{8}[\w.-]*"


class WriteLogEntry(NamedTuple):
    """Identifies a single write to a table."""

    number: str
    mode: str
    attempt: str
    tag: str = ""

    @property
    def name(self) -> str:
        return ".".join(filter(None, self))


class WriteLog:
    """Stores an empty marker file per commit in numbered pages under `_done`, and per tagged attempt under `_tags`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def newest_first(self) -> Iterator[WriteLogEntry]:
        """Yield committed writes, newest first, listing pages lazily."""
        for page in reversed(range(self._page_count())):
            yield from reversed(self._listed(f"_done/{page}"))

    def last_number(self) -> int:
        return next((int(entry.number) for entry in self.newest_first()), 0)

    def tagged(self, tag: str) -> list[WriteLogEntry]:
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-', got {tag!r}"
            )
        return [
            entry
            for entry in self._listed(f"_tags/{tag}")
            if files.exists(self._spark, self.entry_for(entry))
        ]

    def next_part(self, mode: str, tag: str | None) -> WriteLogEntry:
        return WriteLogEntry(
            f"{self.last_number() + 1:09d}", mode, uuid4().hex[:8], tag or ""
        )

    def entry_for(self, entry: WriteLogEntry) -> str:
        """Return the path of the marker file whose existence commits `entry`."""
        return f"{self._path}/_done/{int(entry.number) // WRITES_PER_PAGE}/{entry.name}"

    def add(self, entry: WriteLogEntry) -> None:
        if self.last_number() != int(entry.number) - 1:
            raise RuntimeError(
                f"Another job changed {self._path} during this write, which was not applied"
            )
        if entry.tag:
            files.write_text(
                self._spark, f"{self._path}/_tags/{entry.tag}/{entry.name}", ""
            )
        files.write_text(self._spark, self.entry_for(entry), "")

    def _listed(self, subdir: str) -> list[WriteLogEntry]:
        return [
            WriteLogEntry(*name.split("."))
            for name in files.list_names(self._spark, f"{self._path}/{subdir}")
        ]

    def _page_count(self) -> int:
        def is_page_missing(page: int) -> bool:
            return not files.exists(self._spark, f"{self._path}/_done/{page}")

        upper_bound = 1
        while not is_page_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, upper_bound // 2 + 1, key=is_page_missing)
            if upper_bound > 1
            else 1
        )
