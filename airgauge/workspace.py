"""Shared storage for checkpoints, scratch tables and outputs without an explicit location.

Everything is stored under the directory configured in ``spark.checkpoint.dir``, so intermediate
results survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SPARK_OUTPUT = ("part-*", "_*", ".*.crc", ".spark-staging-*")

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the application's shared checkpoint directory, setting it on first use."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="airgauge-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{_SCOPE.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    folder = create_scratch_folder(spark, "scope")
    reset_token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(reset_token)
        file_system, path = _get_file_system_and_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder in ``parent`` that Spark readers ignore, and delete it on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.exists(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def stamp(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return the size and modification time of a file or folder, or None if it is missing."""
    file_system, path = _get_file_system_and_path(spark, location)
    if not file_system.exists(path):
        return None
    status = file_system.getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names directly in ``folder`` that match a glob; empty if it is missing."""
    return sorted(
        status.getPath().getName()
        for status in _list_matching_statuses(spark, folder, pattern)
    )


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the matching :func:`entries` without fetching their names."""
    return len(_list_matching_statuses(spark, folder, pattern))


def list_folders_containing(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the sorted names of the subfolders of ``folder`` that contain an entry ``name``."""
    file_system, path = _get_file_system_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/*/{name}"
    )
    statuses = file_system.globStatus(path) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's partition directory name for a column value."""
    escape = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    )
    return f"{column}={escape(value)}"


def check_replaceable(spark: SparkSession, folder: str, *own_patterns: str) -> None:
    """Raise unless every entry in ``folder`` is Spark output or matches one of the glob patterns.

    This prevents an overwrite from deleting unrelated files stored in the same folder.
    """
    patterns = ",".join([*_SPARK_OUTPUT, *own_patterns])
    entry_count = count_entries(spark, folder)
    if entry_count and count_entries(spark, folder, f"{{{patterns}}}") < entry_count:
        raise FileExistsError(f"{folder} holds files that are no output of this job.")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents unless they exist."""
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of an existing ``location``, resolving mount points."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.resolvePath(path).toUri().toASCIIString()


def storage_uri(spark: SparkSession, location: str) -> str:
    """Return the :func:`full_uri` with its scheme normalized for :mod:`pyarrow.fs`."""
    return re.sub(r"\As3[an]:", "s3:", full_uri(spark, location))


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a small marker file, returning an empty string if it is missing."""
    file_system, path = _get_file_system_and_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small marker file with ``text``."""
    file_system, path = _get_file_system_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(text.encode()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    file_system, source_path = _get_file_system_and_path(spark, source)
    _, target_path = _get_file_system_and_path(spark, target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def _list_matching_statuses(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    file_system, path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return file_system.listStatus(
        path, _get_hadoop_fs_class(spark, "GlobFilter")(pattern)
    )


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_file_system_and_path(spark: SparkSession, location: str):
    path = _get_hadoop_fs_class(spark, "Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
