"""Helpers for accessing the cluster's shared file system and materializing intermediate results on it."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the file system scheme Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories matching a glob pattern, sorted by path."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last entry of `list_matching_names`, if any, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or directory in epoch seconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


class OwnedPaths:
    """Tracks the files and directories created by this run and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory and return its path."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        self._made.add(path)
        return path

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file with the module-level `create_text` and track its path."""
        create_text(self._spark, path, text)
        self._made.add(path)

    def remove(self, path: str) -> None:
        """Recursively delete a tracked path or a direct child of a tracked directory."""
        if not self._made.intersection([path, path.rpartition("/")[0]]):
            raise PermissionError(f"{path} was not made by this run")
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
        self._made.discard(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`. That new folder is removed when the application ends."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet directory and read it back, so it is computed only once.

    Use this for expensive results that are read several times. Unlike cached blocks, the files
    survive executor loss, and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
