"""Unpack exports that were delivered as table rows rather than as files."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fleetbeat.plans.tasks import self_contained

# Characters that make Hadoop skip a file or misparse its path, plus the escape character itself.
_UNSAFE_FILENAME_PATTERN = r"\A[_.]|_\Z|[:%]"


def unpack_exports(files: DataFrame, folder: str) -> str:
    """Write each (`file_name`, `file_bytes`) row to a file on the executors and return the folder.

    File contents are unchanged. Names that Spark could not otherwise read are percent-encoded,
    so read the folder with `encoded_names=True`.
    """
    file_system, path = FileSystem.from_uri(_to_arrow_uri(folder))
    file_system.create_dir(path)
    write_fn = partial(_write_files, file_system, path)
    files.select("file_name", "file_bytes").mapInArrow(
        write_fn, "file_name string"
    ).count()
    return folder


def _to_arrow_uri(folder: str) -> str:
    """Convert a Hadoop path to an Arrow file system URI."""
    if folder.startswith("/"):
        folder = f"file:{folder}"
    return quote(folder.replace("s3a://", "s3://", 1), safe="/:@")


@self_contained
def _write_files(
    file_system: FileSystem, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["file_bytes"], strict=True
        ):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"not a plain file name: {name!r}")
            # Stage and then rename, so a retried task never exposes a partially written file.
            staging_path = f"{folder}/_staged-{uuid.uuid4().hex}"
            with file_system.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            encoded = re.sub(
                _UNSAFE_FILENAME_PATTERN, lambda match: f"%{ord(match[0]):02X}", name
            )
            file_system.move(staging_path, f"{folder}/{encoded}")
        yield batch.select(["file_name"])
