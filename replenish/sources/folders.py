"""Directory utilities for any file system Spark supports: local, HDFS or an object store."""

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_temp_folders: ContextVar[list["Folder"]] = ContextVar("temporary_tables")


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a job's output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path
        self._system = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        path = self._path_of(self.path)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def is_finished(self, name: str = ".") -> bool:
        """Check for a ``_SUCCESS`` marker in this directory, or in its subdirectory ``name``."""
        return self._system.exists(self._path_of(f"{self.path}/{name}/_SUCCESS"))

    def read_text(self, name: str) -> str:
        """Read the file ``name`` into a string. Intended for small files."""
        with closing(self._system.open(self._path_of(f"{self.path}/{name}"))) as file:
            return bytes(file.readAllBytes()).decode()

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of ``uris`` is under this directory."""
        base_uri = urlsplit(
            self._system.makeQualified(self._path_of(self.path)).toUri().toString()
        )
        return any(
            uri.netloc == base_uri.netloc and uri.path.startswith(f"{base_uri.path}/")
            for uri in map(urlsplit, uris)
        )

    def claim(self, value: str, label: str = "settings") -> None:
        """Create a ``label`` marker file for the hash of ``value``; raise on a conflicting one."""
        marker = f"_{label}-{hashlib.sha256(value.encode()).hexdigest()[:16]}"
        if any(
            name.startswith(f"_{label}-") and name != marker for name in self.names()
        ):
            raise ValueError(
                f"{self.path} holds a run with other {label}; use a new folder"
            )
        self._system.createNewFile(self._path_of(f"{self.path}/{marker}"))

    def create(self) -> "Folder":
        self._system.mkdirs(self._path_of(self.path))
        return self

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move the entry ``name`` into ``target``."""
        source = f"{self.path}/{name}"
        destination = f"{target.path}/{name}"
        if not self._system.rename(self._path_of(source), self._path_of(destination)):
            raise OSError(f"could not move {source} to {destination}")


def get_writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` for ``is_finished``, even if disabled globally."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def check_safe_to_overwrite(path: str, source: DataFrame) -> None:
    """Raise if ``path`` contains non-Spark output or if ``source`` reads from it."""
    folder = Folder(source.sparkSession, path)
    if not folder.is_finished():
        names = folder.names()
        if not names:
            return
        unexpected = [
            name for name in names if not name.startswith(("part-", "_temporary"))
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} holds {unexpected[0]}, which is not earlier output"
            )
    if folder.holds_any(source.inputFiles()):
        raise FileExistsError(
            f"{path} is the job's own input; choose another output folder"
        )


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite."""
    check_safe_to_overwrite(path, df)
    return get_writer_with_success_marker(df).mode("overwrite")


def write_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    get_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_session(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="replenish-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _temp_folders.get([]).append(Folder(spark, path))
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block when it exits."""
    created: list[Folder] = []
    token = _temp_folders.set(created)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created:
            folder._system.delete(folder._path_of(folder.path), True)
