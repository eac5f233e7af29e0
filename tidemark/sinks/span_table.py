"""A Parquet table kept by numbered runs, compacted while it grows.

Each run, such as a micro-batch, stores its rows in a folder of its own. Whenever ``FAN`` neighbouring folders are full,
their merged rows are written to one more folder that covers them all, and so on in levels. A reader takes the widest
complete folders and merges them: after a thousand runs these are a few dozen at most, instead of a thousand.

The merge must not mind rows that it sees twice or that were merged before, as a maximum, a minimum or a union of sets
does. A stop is then harmless at any moment, also during compaction: a run that is repeated replaces its own folder, and a
merged folder counts only once it is complete, while those it covers stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FAN = 16
_FOLDER = re.compile(r"runs=(\d+)-(\d+)")


class SpanTable:
    """Rows of ``schema`` under ``path``; ``merge`` turns the rows of several runs into those of the table."""

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], fan: int = FAN):
        self.path = path
        self.schema = schema
        self.merge = merge
        self.fan = fan

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/runs={first}-{last}"

    def store(self, rows: DataFrame, run: int) -> None:
        """Store the rows of a run, numbered from 0 on, in place of an earlier attempt, and compact what is full."""
        rows.write.mode("overwrite").parquet(self._folder(run, run))
        size = self.fan
        while (run + 1) % size == 0:
            first = run + 1 - size
            merged = self.read(rows.sparkSession, first, run, size // self.fan)
            merged.write.mode("overwrite").parquet(self._folder(first, run))
            size *= self.fan

    def spans(self, spark: SparkSession, widest: int | None = None) -> list[tuple[int, int]]:
        """The first and last run of each folder to read: the widest complete ones, up to ``widest`` runs."""
        at = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = at.getFileSystem(spark._jsc.hadoopConfiguration())
        found = []
        for folder in files.listStatus(at) if files.exists(at) else []:
            name = _FOLDER.fullmatch(folder.getPath().getName())
            if name:
                first, last = map(int, name.groups())
                done = spark._jvm.org.apache.hadoop.fs.Path(folder.getPath(), "_SUCCESS")
                if first == last or ((widest is None or last - first < widest) and files.exists(done)):
                    found.append((first, last))
        spans = []
        for first, last in sorted(found, key=lambda span: (span[0], -span[1])):
            if not spans or first > spans[-1][1]:
                spans.append((first, last))
        return spans

    def read(self, spark: SparkSession, first: int = 0, last: int | None = None, widest: int | None = None) -> DataFrame:
        """The merged rows of all runs, or of those from ``first`` to ``last``; none if nothing was stored."""
        folders = [self._folder(a, b) for a, b in self.spans(spark, widest) if a >= first and (last is None or b <= last)]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self.merge(spark.read.schema(self.schema).parquet(*folders))
