"""Versioned layer storage: write beside the published version, check, then switch.

A layer (``bronze``, ``silver``, ``gold``) lives under ``<root>/<layer>/``.  Each load
writes its tables into a fresh version folder ``<root>/<layer>/<version>/<table>/``;
readers follow the newest pointer file in ``<root>/<layer>/_published/``.  A pointer
is a new file created without overwrite, so switching readers is one atomic file
creation on any Hadoop file system, and the previous version stays untouched and
readable until the pointer exists.  Several tables of one layer share a version, so a
reader that resolves the pointer once sees all of them from the same load.

Failed loads remove the version folder they created in the same run; nothing else is
ever deleted.  One writer per layer is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LayerStore:
    """Versions and the published pointer of one layer under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer = layer
        self.layer_path = f"{self.root}/{layer}"
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- Hadoop file system access (works for local, HDFS and object-store paths) --
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.layer_path).getFileSystem(self._conf)

    def _pointer_dir(self) -> str:
        return f"{self.layer_path}/_published"

    def published(self) -> list[tuple[int, str]]:
        """All pointers as (sequence, version), oldest first."""
        fs = self._fs()
        pdir = self._path(self._pointer_dir())
        if not fs.exists(pdir):
            return []
        out = []
        for status in fs.listStatus(pdir):
            name = status.getPath().getName()
            if name.startswith(".") or "-" not in name:
                continue
            seq, version = name.split("-", 1)
            out.append((int(seq), version))
        return sorted(out)

    def current(self) -> str | None:
        """The published version, or None before the first publish."""
        pointers = self.published()
        return pointers[-1][1] if pointers else None

    def new_version(self) -> str:
        return f"{int(time.time() * 1000):013d}{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.layer_path}/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as Parquet into the (unpublished) version; never overwrites."""
        path = self.table_path(version, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def partitions(self, version: str, table: str, column: str) -> dict[str, str]:
        """The folder of every value that a table partitioned by ``column`` holds."""
        folder = self.table_path(version, table)
        names = [status.getPath().getName() for status in self._fs().listStatus(self._path(folder))]
        return {n.partition("=")[2]: f"{folder}/{n}" for n in names if n.startswith(f"{column}=")}

    def note(self, version: str, name: str, lines: list[str]) -> None:
        """Keeps a few lines of text in the (unpublished) version."""
        out = self._fs().create(self._path(self.table_path(version, name)), False)
        out.write(bytearray("\n".join(lines).encode()))
        out.close()

    def noted(self, version: str, name: str) -> list[str]:
        """The lines of text kept under ``name``."""
        source = self._fs().open(self._path(self.table_path(version, name)))
        try:
            return bytes(source.readAllBytes()).decode().split("\n")
        finally:
            source.close()

    def begin(self, version: str, step: str) -> None:
        """Marks a step of the (unpublished) version as begun."""
        self.note(version, f"_steps/{step}.begun", [])

    def finish(self, version: str, step: str) -> None:
        """Marks a step of the (unpublished) version as done in full."""
        self.note(version, f"_steps/{step}.finished", [])

    def steps(self, version: str) -> dict[str, bool]:
        """The steps that a version has begun, each with whether it was finished."""
        fs, folder = self._fs(), self._path(self.table_path(version, "_steps"))
        names = {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()
        return {name.removesuffix(".begun"): name.replace(".begun", ".finished") in names
                for name in names if name.endswith(".begun")}

    def publish(self, version: str) -> None:
        """Switch readers to ``version`` by creating the next pointer file."""
        fs = self._fs()
        fs.mkdirs(self._path(self._pointer_dir()))
        seq = (self.published()[-1][0] + 1) if self.published() else 1
        out = fs.create(self._path(f"{self._pointer_dir()}/{seq:012d}-{version}"), False)
        out.close()

    def discard(self, version: str) -> None:
        """Remove an unpublished version folder made in this run."""
        if version == self.current():
            raise ValueError("a published version is never removed")
        fs = self._fs()
        p = self._path(f"{self.layer_path}/{version}")
        if fs.exists(p):
            fs.delete(p, True)

    def read(self, table: str, schema: T.StructType | None = None, columns: list[str] | None = None,
             version: str | None = None) -> DataFrame:
        """A table of the published (or the given) version.  ``columns`` restores the
        contract's column order, which partitioned writes move."""
        v = version or self.current()
        if v is None:
            raise LookupError(f"layer {self.layer} has no published version")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.table_path(v, table))
        return df.select(*columns) if columns else df


def full_refresh(store: LayerStore, tables: dict[str, DataFrame],
                 checks: Callable[[dict[str, DataFrame]], None] | None = None,
                 partition_by: dict[str, list[str]] | None = None,
                 schemas: dict[str, T.StructType] | None = None,
                 on_step: Callable[[str], None] | None = None) -> str:
    """Replace every table of a layer as one unit.

    The tables are written into a new version, read back, and ``checks`` runs on the
    read-back tables (it raises to reject the load).  Only then is the version
    published.  Any failure - in the write, the checks or the publish - removes the new
    version and leaves the previously published one as the readable state.
    ``on_step`` is called with the name of each step as it starts.
    """
    def step(name: str) -> None:
        if on_step is not None:
            on_step(name)

    version = store.new_version()
    try:
        for name, df in tables.items():
            step(f"write:{store.layer}.{name}")
            store.write(version, name, df, (partition_by or {}).get(name))
        written = {
            name: store.read(name, (schemas or {}).get(name), list(df.columns), version=version)
            for name, df in tables.items()
        }
        step(f"check:{store.layer}")
        if checks is not None:
            checks(written)
        step(f"publish:{store.layer}")
        store.publish(version)
    except BaseException:
        if store.current() != version:
            store.discard(version)
        raise
    return version


def reject_empty_segment(df: DataFrame, column: str) -> DataFrame:
    """Fail the query that writes ``df`` if ``column`` holds an empty string, which a
    partitioned layout cannot tell apart from null."""
    return df.withColumn(
        column,
        F.when(F.col(column) == "", F.raise_error(F.lit(f"empty string in partition column {column}")))
        .otherwise(F.col(column)),
    )
