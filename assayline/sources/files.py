"""Small-file I/O through the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each of a DataFrame's input files, including zero-byte files.

    Scans return no rows for zero-byte files. This reuses Spark's listing, which stays in the JVM.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = partial(_hadoop_path, spark)
        self._system = _file_system(spark, location)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether ``pattern`` is an existing path or a glob with at least one match."""
        return self.exists(pattern) or bool(
            self._system.globStatus(self._path(pattern))
        )

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or None on HDFS or an object store."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names_in(self, folder: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        target = self._path(path)
        temp_path = self._path(f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def move(self, path: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(posixpath.dirname(target)))
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Cannot move {path} to {target}.")


class ScratchFolder:
    """A randomly named folder under ``parent``, unique to the current run.

    Scratch folders are the only folders the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._path = _hadoop_path(spark, self.path)
        self._system = _file_system(spark, self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back."""
        df.write.parquet(self.path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
