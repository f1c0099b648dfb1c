"""Directory and small-file utilities for Spark's configured file system (HDFS, S3, local)."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark ignores files with these name prefixes.
_HIDDEN = ("_", ".")
# Matches the name prefixes of Spark's part files and partition directories.
_OUTPUT_NAME = re.compile(r"part-\d+-|\w+=")


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme and working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search `folder` recursively and return the path of any non-hidden file, or None."""
    fs, hadoop_path = _locate(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(_HIDDEN):
            path = status.getPath().toString()
            if data_file := path if status.isFile() else find_data_file(spark, path):
                return data_file
    return None


def safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but Spark output.

    Overwrite mode clears the whole directory, so a mistyped path could otherwise cause data loss.
    """
    for name in list_names(frame.sparkSession, path):
        if not _OUTPUT_NAME.match(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not output of an earlier run"
            )
    return frame.write.mode("overwrite")


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(f"{path} is a folder")
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # On HDFS, renaming over an existing file requires FileContext with the OVERWRITE option.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, hadoop_path, options)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="evenmeans-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory under the shared root."""
    path = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


@contextmanager
def scratch_folder(
    spark: SparkSession, prefix: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a temporary directory for intermediate files and delete it on exit."""
    path = make_unique_folder(spark, prefix)
    failed = True
    try:
        yield path
        failed = False
    finally:
        if not (failed and keep_on_error):
            fs, hadoop_path = _locate(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager checkpoint that survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()
