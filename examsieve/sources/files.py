"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession


def child(folder: str, name: str) -> str:
    """Return the path of ``name`` directly under ``folder``, percent-encoding unsafe characters."""
    escaped = quote(name, safe="") or "%"
    if escaped[0] in "._":
        # Spark skips these names as hidden files, and ".." would allow path traversal.
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return f"{str(folder).rstrip('/')}/{escaped}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its scheme and host so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def validate_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but Spark part and hidden files."""
    for name in list_names(spark, path):
        if not name.startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"{path} is not replaced, since no job wrote its {name}."
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a parameter file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A directory that this run creates at an unused path and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._target = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._target):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._target)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
