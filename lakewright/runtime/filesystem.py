"""File system helpers built on the session's Hadoop FileSystem API, so they support any path Spark can read."""

from pyspark.sql import SparkSession

# A delimiter that cannot appear in a path.
_SEPARATOR = "\0\0"

# Folders created by this run. Only these may be deleted.
_own_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, so the catalog doesn't resolve it relative to a database location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under ``folder`` (empty if it doesn't exist), fetching them from the JVM in one call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString(_SEPARATOR)
    )
    return [path.rpartition("/")[2] for path in joined.split(_SEPARATOR) if path]


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def ensure_empty_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder if needed and return its qualified path. Raise ``FileExistsError`` if it isn't empty."""
    if list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    ensure_folder(spark, path)
    return qualify_path(spark, path)


def create_folder(spark: SparkSession, path: str, *, temporary: bool = False) -> None:
    """Create a new folder owned by this run. If ``temporary``, it is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _own_folders.add(path)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this run created it with :func:`create_folder`. Return whether this run owned it."""
    if path not in _own_folders:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(path)
    return True


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
