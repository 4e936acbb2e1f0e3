"""File and directory metadata helpers for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already created {path}")


def require_safe_overwrite(spark: SparkSession, output: str) -> None:
    """Raise if ``output`` exists and is neither an empty directory nor previous Spark output."""
    fs, hadoop_path = resolve_path(spark, output)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0:
        if not fs.globStatus(
            hadoop_path.suffix("/{_SUCCESS,_temporary,part-*,metadata/part-*}")
        ):
            raise FileExistsError(
                f"{output} exists and is not the output of an earlier job"
            )


def require_no_input_overlap(
    spark: SparkSession, output: str, *input_paths: str
) -> None:
    """Raise if overwriting the output directory would delete an input."""
    output_prefix = resolve_path(spark, output)[1].toString().rstrip("/") + "/"
    for path in input_paths:
        if (resolve_path(spark, path)[1].toString() + "/").startswith(output_prefix):
            raise ValueError(f"the output folder {output} holds the input {path}")
