"""Parquet tables whose versions are each named by one small file.

Spark cannot ``MERGE`` into plain Parquet, and overwriting files that a job still reads
fails. Here files are never overwritten. Every change of a table goes through two steps:

1. ``stage``: the new content (of the whole table, or of every touched partition) is
   written to a fresh folder of the table;
2. ``commit``: a new version file says which folder holds each partition from now on.

Rows are thus written once, a reader keeps the version that it started with, and older
versions stay readable. Of two jobs that change one table at once, the second fails with
``ConcurrentChange`` and can be started again. Committing a staged folder again, as a job
does after a stop, changes nothing. ``superseded`` lists the folders that the latest
version no longer needs, for whatever job cleans up storage.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConcurrentChange(RuntimeError):
    """Raised when another job committed a version of the table in the meantime."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_clustered(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``, each partition in as few files as its size needs."""
    cols = _as_list(partition_by)
    if cols:
        df.hint("rebalance", *[F.col(c) for c in cols]).write.partitionBy(*cols).parquet(path)
    else:
        df.write.parquet(path)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _matching(self, pattern: str) -> list[str]:
        fs, hpath = self._hadoop(pattern)
        return [found.getPath().toString() for found in fs.globStatus(hpath) or []]

    def versions(self, name: str) -> list[int]:
        """The numbers of all versions, oldest first."""
        return sorted(int(p.rsplit("/", 1)[1]) for p in self._matching(f"{self.path(name)}/_versions/[0-9]*"))

    def _version(self, name: str, number: int | None = None) -> dict | None:
        """The folder of each partition, and how many partitions each folder was written with."""
        for found in [number] if number else reversed(self.versions(name)):
            fs, hpath = self._hadoop(f"{self.path(name)}/_versions/{found:08d}")
            stream = fs.open(hpath)
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text:  # an empty file is of a commit that has not ended
                return json.loads(text)
        return None

    def _new_version(self, name: str, number: int, content: dict) -> None:
        fs, hpath = self._hadoop(f"{self.path(name)}/_versions/{number:08d}")
        try:
            stream = fs.create(hpath, False)
        except Py4JJavaError as e:
            if "already exists" in str(e.java_exception):
                raise ConcurrentChange(f"another job has changed {self.path(name)}; run this one again") from e
            raise
        stream.write(bytearray(json.dumps(content, indent=0, sort_keys=True).encode()))
        stream.close()

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The rows of a version, the latest by default; an empty frame with ``schema`` if there is none."""
        found = self._version(name, version) or {"partitions": {}, "sizes": {}}
        held: dict[str, list[str]] = {}
        for partition, folder in found["partitions"].items():
            held.setdefault(folder, []).append(partition)
        paths = []
        for folder, partitions in held.items():
            whole = len(partitions) == found["sizes"][folder]
            paths += [f"{self.path(name)}/{folder}/{p}".rstrip("/") for p in ([""] if whole else partitions)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths).select(*[f.name for f in schema.fields])

    def stage(self, name: str, df: DataFrame, partition_by: str | list[str] | None = None) -> str:
        """Write ``df`` to a fresh folder of the table, which no version names yet, and return its path.

        Partitioned content is first clustered on the partition columns. Spark sizes the
        tasks at run time: small partitions share one, a large one is split over many.
        """
        path = f"{self.path(name)}/written={uuid.uuid4().hex}"
        write_clustered(df, path, partition_by)
        return path

    def commit(
        self,
        name: str,
        staged_path: str,
        partition_by: str | list[str] | None = None,
        whole: bool = False,
        emptied: list[str] | None = None,
    ) -> None:
        """Make a staged folder the content of the table, or of the partitions that it holds.

        ``whole`` drops all other partitions; ``emptied`` names some that go unless the folder holds them.
        """
        folder, depth = staged_path.rsplit("/", 1)[1], len(_as_list(partition_by))
        staged = [""] if not depth else ["/".join(p.split("/")[-depth:]) for p in self._matching(staged_path + "/*=*" * depth)]
        numbers = self.versions(name)
        before = self._version(name) or {"partitions": {}, "sizes": {}}
        if folder in before["sizes"]:
            return  # committed before a stop
        kept = {} if whole or not depth else {p: f for p, f in before["partitions"].items() if p not in (emptied or [])}
        partitions = kept | dict.fromkeys(staged, folder)
        sizes = {f: n for f, n in before["sizes"].items() if f in set(partitions.values())} | {folder: len(staged)}
        self._new_version(name, numbers[-1] + 1 if numbers else 1, {"partitions": partitions, "sizes": sizes})

    def append(self, name: str, df: DataFrame) -> None:
        """Add a few rows, such as those of a log, to the latest version of an unpartitioned table."""
        found = self._version(name)
        if found is None:
            self.commit(name, self.stage(name, df.coalesce(1)))
        else:
            df.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/{found['partitions']['']}")

    def replace(self, name: str, df: DataFrame, partition_by: str | list[str] | None = None) -> None:
        """Stage then commit in one call, for tables no restart depends on; all older partitions go."""
        self.commit(name, self.stage(name, df, partition_by), partition_by, whole=True)

    def superseded(self, name: str) -> list[str]:
        """Folders of the table that its latest version doesn't read."""
        needed = set((self._version(name) or {"partitions": {}})["partitions"].values())
        return [p for p in self._matching(f"{self.path(name)}/written=*") if p.rsplit("/", 1)[1] not in needed]


def _as_list(cols: str | list[str] | None) -> list[str]:
    if not cols:
        return []
    return [cols] if isinstance(cols, str) else list(cols)
