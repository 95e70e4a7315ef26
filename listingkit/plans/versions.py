"""Stored layers with versions: several tables that change together, or not at all.

A store is a folder.  Data is only ever added to it, as Parquet folders
(*parts*), each with the rows of one table and, if the table is split, of one
key such as a day.  A version is a small file that lists the parts of every
table::

    <root>/data/<table>-<id>/...     parts, never changed once written
    <root>/versions/00000012         one line per part: table, key, path

Creating that file is the commit.  Readers take the newest one, so they see all
tables as they were before or after a change, never a mix.  A run that stops
before its commit leaves parts that no version lists, and readers don't notice.
Old versions stay readable, and restoring one is a commit that lists its parts
again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table; ``key`` is what they share in the column that splits the table."""

    table: str
    key: str | None
    path: str


@dataclass(frozen=True)
class Version:
    number: int
    parts: tuple[Part, ...]

    def of(self, table: str) -> list[Part]:
        return [p for p in self.parts if p.table == table]


class VersionConflict(RuntimeError):
    """Another run has committed a version since this one read its own."""


class LayerStore:
    """Versioned tables under one folder on any Hadoop-compatible file system with atomic renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def numbers(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        return [int(name) for name in self._names(f"{self.root}/versions") if name.isdigit()]

    def version(self, number: int | None = None) -> Version:
        """A version, by default the newest; version 0 has no parts."""
        number = max(self.numbers(), default=0) if number is None else number
        if not number:
            return Version(0, ())
        lines = self.spark.read.text(f"{self.root}/versions/{number:08d}").collect()
        return Version(number, tuple(Part(*json.loads(line.value)) for line in lines if line.value))

    def read(self, table: str, schema: T.StructType, version: Version | None = None, keys: Iterable[str] | None = None) -> DataFrame:
        """The table's rows in a version, or only those with the given keys; a table without parts is empty."""
        version = version or self.version()
        wanted = None if keys is None else set(keys)
        paths = [p.path for p in version.of(table) if wanted is None or p.key in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, table: str, by: str | None = None) -> list[Part]:
        """Store rows as new parts, one per value of the column ``by``; no version lists them yet.

        The column stays in the files, so that parts can be read without it being known.
        """
        folder = f"{self.root}/data/{table}-{uuid.uuid4().hex}"
        if by is None:
            df.write.parquet(folder)
            return [Part(table, None, folder)]
        df.withColumn("__key", df[by].cast("string")).write.partitionBy("__key").parquet(folder)
        keys = [name.removeprefix("__key=") for name in self._names(folder) if name.startswith("__key=")]
        return [Part(table, key, f"{folder}/__key={key}") for key in keys]

    def commit(self, base: Version, changed: dict[str, list[Part]]) -> Version:
        """A new version that has ``changed`` tables' parts instead of those in ``base``, and all others as they are.

        Raises VersionConflict if ``base`` isn't the newest version any more.
        """
        parts = [p for p in base.parts if p.table not in changed] + [p for new in changed.values() for p in new]
        new = Version(base.number + 1, tuple(parts))
        target = f"{self.root}/versions/{new.number:08d}"
        draft = f"{self.root}/versions/_draft-{uuid.uuid4().hex}"
        text = "".join(json.dumps([p.table, p.key, p.path]) + "\n" for p in parts) or "\n"
        stream = self._fs.create(self._path(draft), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        # This rename, unlike the file system's own, fails if the target exists.
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        source, goal = (self._fs.makeQualified(self._path(p)) for p in (draft, target))
        try:
            files.rename(source, goal, options)
        except Py4JJavaError as error:
            if self._fs.exists(self._path(target)):
                self._fs.delete(self._path(draft), False)
                raise VersionConflict(f"version {new.number} of {self.root} was committed by another run") from error
            raise
        return new

    def restore(self, number: int) -> Version:
        """Make all tables what they were in an old version, as a new one."""
        old, newest = self.version(number), self.version()
        tables = {p.table for p in old.parts} | {p.table for p in newest.parts}
        return self.commit(newest, {table: old.of(table) for table in tables})
