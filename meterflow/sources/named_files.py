"""Write files with custom names directly from Spark tasks.

Spark's writers generate their own file names and can only separate outputs by folder, which a single
process then commits sequentially. These helpers write directly to one folder, which must be on a
file system accessible to pyarrow and every executor. A file gets its final name only once it is
complete, and a retried task writes the same bytes, so writes tolerate executor loss.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.frames import spread
from meterflow.sources.folders import make_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_texts(
    df: DataFrame,
    folder: str,
    name: Column,
    text: Column,
    order: Column | str | None = None,
) -> None:
    """Write one file per `name`, concatenating the `text` of its rows sorted by `order`.

    Rows are streamed, so a file need not fit in memory. Files with the same name are overwritten.
    """
    folder = make_folder(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for file_name, file_chunks in groupby(chunks, key=itemgetter(0)):
            if "/" in file_name:
                raise ValueError(f"{file_name!r} is no name for a file")
            with writing(f"{folder}/{file_name}") as file:
                file.writelines(chunk.encode() for _, chunk in file_chunks)
        yield from ()

    sort_key = F.struct(F.lit(0) if order is None else order).alias("place")
    chunks_df = df.select(name.alias("name"), text.alias("text"), sort_key)
    sorted_df = (
        spread(chunks_df, "name").sortWithinPartitions("name", "place").drop("place")
    )
    sorted_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    fs, path = _resolve_uri(uri)
    return fs.get_file_info(path).type != FileType.NotFound


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a staging file that Spark's readers ignore, and rename it to `uri` on success."""
    fs, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    staging_path = f"{folder}/_draft-{uuid4().hex}"
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=2**16
    ) as file:
        yield file
    fs.move(staging_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri({"file": rest, "s3a": f"s3:{rest}"}.get(scheme, uri))
