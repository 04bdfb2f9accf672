"""Files that tasks write to and read from the shared scratch folder.

A task names each file afresh, and only the rows of tasks that succeed tell of files, so what a
lost or repeated task left behind is never read. Local paths, file://, hdfs://, s3:// and gs://
folders work.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

#: Most tasks that read a set of files.
MOST_READERS = 10_000


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write a new file under the folder and return its address."""
    system, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(content)
    return f"{folder}/{name}"


def open_file(address: str):
    """A seekable file."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def dealt_to_readers(files: DataFrame, column: str) -> DataFrame:
    """Rows that name files, spread over tasks by file. The rows are tiny while their files are not,
    so the number of tasks is given, or adaptive execution would merge them into one."""
    return files.repartition(max(1, min(MOST_READERS, files.count())), column)
