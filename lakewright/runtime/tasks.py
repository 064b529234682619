"""Utilities for Python tasks on executors: library distribution, shared storage access and worker memory cleanup.

Tasks access files through Arrow, which supports mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import lakewright
from lakewright.runtime import filesystem
from lakewright.runtime.workspace import get_checkpoint_folder

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors as a zip file, so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(lakewright.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        name = f"lakewright-{uuid.uuid4().hex}"
        folder = filesystem.qualify_path(
            spark, f"{get_checkpoint_folder(spark)}/{name}"
        )
        filesystem.create_folder(spark, folder, temporary=True)
        filesystem.write_bytes(spark, f"{folder}/{name}.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder}/{name}.zip")
        _shipped_app_ids.add(sc.applicationId)


def returning_memory(task: ArrowTask) -> ArrowTask:
    """Wrap a ``mapInArrow`` function to release unused memory to the OS when it finishes.

    Python workers are reused across tasks, and both the Arrow and C library allocators retain freed memory.
    An idle worker would otherwise hold the peak allocation of both, on top of whatever its executor needs next.
    """

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    arrow_fs, path = resolve_arrow_path(uri)
    return arrow_fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to shared storage via a temporary file and rename, so a failed task leaves no partial file at ``uri``."""
    arrow_fs, path = resolve_arrow_path(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    arrow_fs, root = _get_filesystem("s3" if scheme == "s3a" else scheme, authority)
    return arrow_fs, f"{root.rstrip('/')}/{path}"


@lru_cache(maxsize=16)
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
