"""Jobs of several tables that go on after a failure, and releases that readers switch to.

A folder holds any number of runs, each named after what it computes.  A finished table
is recorded by an empty file, which a store creates whole or not at all; a run that is
started again keeps the tables recorded and computes only the others.  Each try writes to
a folder of its own, so a half-written table is never taken for a finished one.

A release is published the same way: one more empty file names the run that readers see
from then on.  Until it exists they find the whole previous release.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.session import remove_written

_SCHEMA = "_schema.json"


class Store:
    """Small files and listings of a folder in any store that Spark reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        folder = self._path(self.folder)
        return sorted(f.getPath().getName() for f in self._fs.listStatus(folder)) if self._fs.exists(folder) else []

    def write(self, name: str, text: str = "") -> None:
        out = self._fs.create(self._path(f"{self.folder}/{name}"), False)
        out.write(bytearray(text.encode()))
        out.close()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(f"{self.folder}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def input_state(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Name, size and time of every file under ``paths``: it changes when the input does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


class Run:
    """The finished tables of one run in ``folder``.

    ``key`` is all that the tables depend on, such as the state of the input and the
    parameters; runs with equal keys share their tables.
    """

    def __init__(self, spark: SparkSession, folder: str, key: object):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.name = hashlib.sha256(json.dumps(key, default=str).encode()).hexdigest()[:32]
        self.store = Store(spark, f"{self.folder}/runs/{self.name}")

    def _finished(self, table: str) -> str | None:
        """Folder of the first recorded try of ``table``."""
        return next((n.removeprefix("finished-") for n in self.store.names() if n.startswith(f"finished-{table}-")), None)

    def keep(self, table: str, build: Callable[[], DataFrame], by: Sequence[str] = ()) -> DataFrame:
        """``build()`` written as ``table`` and read back, or as an earlier try left it.

        ``build`` is not called for a finished table.  A try that fails removes what it wrote."""
        if self._finished(table) is None:
            attempt = f"{table}-{uuid.uuid4().hex}"
            path = f"{self.store.folder}/{attempt}"
            try:
                df = build()
                writer = (df.hint("rebalance", *by) if by else df).write
                (writer.partitionBy(*by) if by else writer).parquet(path)
                Store(self.spark, path).write(_SCHEMA, df.schema.json())
            except BaseException:
                remove_written(self.spark, [path])
                raise
            self.store.write(f"finished-{attempt}")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """A finished table, with the columns and types that it was written with."""
        path = f"{self.store.folder}/{self._finished(table)}"
        schema = T.StructType.fromJson(json.loads(Store(self.spark, path).read(_SCHEMA)))
        return self.spark.read.schema(schema).parquet(path).select(*(f"`{c}`" for c in schema.names))

    def publish(self) -> None:
        """Readers of the folder see this run's tables from now on."""
        releases = Store(self.spark, f"{self.folder}/releases")
        latest = releases.names()[-1:]
        if not latest or latest[0].split("-")[1] != self.name:
            number = int(latest[0].split("-")[0]) + 1 if latest else 1
            releases.write(f"{number:012d}-{self.name}")


def current_release(spark: SparkSession, folder: str) -> Run | None:
    """The release that readers of ``folder`` see, or None before the first one."""
    names = Store(spark, f"{folder.rstrip('/')}/releases").names()
    if not names:
        return None
    run = Run(spark, folder, None)
    run.name = names[-1].split("-")[1]
    run.store = Store(spark, f"{run.folder}/runs/{run.name}")
    return run
