"""Helpers for the cluster's shared file system, and scratch space for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.operators.frames import empty_df
from meterflow.session import is_local

# Used for Parquet files of readings, which are much larger with Spark's default codec.
COMPRESSION_CODEC = "zstd"

# File name prefixes of Spark part files and commit markers.
_OUTPUT_FILE_PREFIXES = ("part-", ".part-", "_", "._")


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a new file or folder, and rename it to `path` on success."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job meanwhile")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the path contains anything other than previous Spark output.

    This guards against overwrite mode deleting unrelated data at a mistyped path.
    """
    if unexpected := [
        name
        for name in list_entries(spark, path)
        if not name.startswith(_OUTPUT_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )


def replace_parquet(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet, overwriting any previous output."""
    check_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from a Parquet folder, returning no rows if it is missing."""
    if not list_entries(spark, path):
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def write_and_list_unchanged(
    spark: SparkSession, paths: Iterable[str], write_fn: Callable[[], None]
) -> list[str]:
    """Call `write_fn` and return the folders in `paths` that it did not write to.

    Every write generates new file names, so an unchanged listing means nothing was written.
    """
    entries_before = {path: list_entries(spark, path) for path in paths}
    write_fn()
    return [
        path
        for path, names in entries_before.items()
        if list_entries(spark, path) == names
    ]


class ScratchFolder:
    """A uniquely named temporary folder, created under the checkpoint directory by default.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._path = f"{parent or _checkpoint_root(spark)}/{prefix}-{uuid4().hex}"
        make_folder(spark, self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    @property
    def path(self) -> str:
        """The path of the scratch folder."""
        return self._path

    def __truediv__(self, name: str) -> str:
        return f"{self._path}/{name}"

    def save(
        self,
        df: DataFrame,
        compression: str | None = None,
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Write `df` here as Parquet and read it back. `rows_per_file` optionally caps each file.

        This truncates the lineage in a way that survives executor loss, and gives the planner
        accurate size statistics.
        """
        path = self / uuid4().hex
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**write_options).parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the scratch folder and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Save `df` to a scratch folder for reuse. The folder is kept, as lazy results depend on it."""
    return ScratchFolder(df.sparkSession, prefix).save(df)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
