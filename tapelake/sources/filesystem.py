"""Directory listings and small metadata files on any file system configured for Spark.

Delete and overwrite operations are deliberately omitted: the lake's storage is append-only.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the URI of each input file as ``path``, including empty files that the scan skips."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


class Folder:
    """A directory accessed with the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._system.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path, or the entry ``name`` under it, is a file."""
        return self._system.isFile(self._at(name))

    def require_all_names_visible(self) -> None:
        """Raise if the JVM would silently skip non-ASCII file names in a local directory."""
        encoding = self._jvm.System.getProperty("sun.jnu.encoding")
        if self._system.getUri().getScheme() == "file" and encoding != "UTF-8":
            raise ValueError(
                f"Java reads file names in {self.path} as {encoding} and would miss some. "
                "Start Spark with LC_ALL=C.UTF-8."
            )

    def list(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern, in ascending order."""
        matches = self._system.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or ``None``."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(staging_name, name)

    def reveal(self, staging_name: str, name: str) -> None:
        """Rename a hidden staging file or directory to ``name``, which must not already exist."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} was written by another run.")
        if not self._system.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"Could not publish {self.path}/{name}.")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
