"""Read and write individual objects from Python workers, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.session import ship_module_to_executors
from skytally.storage.files import Folder

ship_module_to_executors(__name__)

_OBJECT_STORES = ("s3", "gcs")
_JSON_HEADERS = {"Content-Type": "application/json"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI such as `s3a://bucket/key` to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", uri
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, base_path.rstrip("/") + path


def put_documents(documents: DataFrame, root: str) -> None:
    """Write each row's JSON `document` to its `stored_key`, a path relative to `root`.

    Spark's writers generate their own file names, so tasks write the objects directly. Keys must be
    unique so that task retries are idempotent.
    """
    root_uri = Folder(documents.sparkSession, root).address()

    def write_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), created_dirs = resolve_filesystem(root_uri), set()
        for batch in batches:
            for row in batch.to_pylist():
                directory, name = posixpath.split(f"{path}/{row['stored_key']}")
                if directory not in created_dirs:
                    filesystem.create_dir(directory)
                    created_dirs.add(directory)
                _put_object(filesystem, directory, name, row["document"].encode())
            yield batch.select(["stored_key"])

    written_keys = documents.select("stored_key", "document").mapInArrow(
        write_objects, "stored_key string"
    )
    written_keys.write.format("noop").mode("append").save()


def read_stored_document(spark: SparkSession, root: str) -> Column:
    """Read the object at each row's `stored_key` with a UDF, since Spark's readers skip names such as `_a.json`."""
    root_uri = Folder(spark, root).address()

    def read_objects(keys: pa.Array) -> pa.Array:
        filesystem, path = resolve_filesystem(root_uri)
        return pa.array(
            [_get_object(filesystem, f"{path}/{key}") for key in keys.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(read_objects, "string")("stored_key")


def _get_object(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _put_object(
    filesystem: fs.FileSystem, directory: str, name: str, content: bytes
) -> None:
    """Write an object atomically: directly on object stores, otherwise by renaming a temporary file."""
    write_name = (
        name if filesystem.type_name in _OBJECT_STORES else f".{uuid.uuid4().hex}.draft"
    )
    with filesystem.open_output_stream(
        f"{directory}/{write_name}", compression=None, metadata=_JSON_HEADERS
    ) as out:
        out.write(content)
    if write_name != name:
        filesystem.move(f"{directory}/{write_name}", f"{directory}/{name}")
