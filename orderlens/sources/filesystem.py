"""File system operations that DataFrame readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return zstd writer options for ID-heavy data, which Snappy (the default) compresses poorly.

    A codec configured on the session is not overridden.
    """
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a ``success_marker_writer`` configured with ``parquet_compression_options``."""
    return success_marker_writer(df).options(
        **parquet_compression_options(df.sparkSession)
    )


def list_completed_writes(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def plain_path(uri: str) -> str:
    """Decode a URI from ``DataFrame.inputFiles`` into a path that readers accept."""
    return unquote(uri)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text``, or return None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_parquet_columns(df: DataFrame) -> list[str] | None:
    """Read the column names from the first input file's Parquet footer, without a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    hadoop = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _get_filesystem_and_path(spark, plain_path(files[0]))
    input_file = hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(hadoop.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


class ManagedFolder:
    """A folder created by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
