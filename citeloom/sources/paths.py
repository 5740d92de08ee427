"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration. For metadata, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, using a single listing call."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            temp_file.remove()
            raise FileExistsError(str(self))

    def create_temporary_folder(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the path. Use only on paths that the caller created in this run."""
        self._file_system.delete(self._path, True)


def listed_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file as ``path``, including empty files that the scan skips."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")
