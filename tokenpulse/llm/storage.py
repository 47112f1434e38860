"""Files that tasks write themselves, committed so that lost or repeated tasks leave no trace.

A task writes under a temporary name and moves the finished file to its final name, which
depends only on the data. The tasks' rows, written by Spark as a manifest, say which files
count; readers open no others. The folder must be reachable from every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tokenpulse.session import run_folder
from tokenpulse.sources.lake import qualified


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder, as a URI."""
    uri = qualified(spark, run_folder(spark, name))
    return uri if "://" in uri else uri.replace(":/", ":///", 1)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's URI (local or mounted, S3, GCS or HDFS)."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def finished_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is complete."""
    system, folder = open_folder(uri)
    system.create_dir(folder, recursive=True)
    temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, f"{folder}/{name}")


def read_file(uri: str, name: str) -> pa.NativeFile:
    """Open a finished file for random access."""
    system, folder = open_folder(uri)
    return system.open_input_file(f"{folder}/{name}")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """A table written to a new shared folder and read again: computed once, safe from lost executors."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
