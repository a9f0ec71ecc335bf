"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet from a literal path. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


class Folder:
    """A folder that may not exist yet. Methods take names relative to it.

    PySpark has no public API to list or rename files, so this class uses the JVM gateway. No other class does.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(str(path))
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly under this folder."""
        if not self._fs.exists(self._root):
            return []
        # Fetch the listing as one string to keep the number of JVM calls constant. Names cannot contain NUL.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(posixpath.basename(path) for path in listing.split("\0") if path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    def make_temporary(self) -> None:
        """Create the folder, which must not already exist, and register it for deletion on JVM exit."""
        if self.has(""):
            raise FileExistsError(self.path)
        self.make()
        self._fs.deleteOnExit(self._root)

    def move_in(self, source: str, name: str) -> None:
        """Rename the file or folder at `source` to `name`, which must not already exist."""
        self.make(posixpath.dirname(name))
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._to_path(source), target
        ):
            raise OSError(f"Could not move {source} to {self.path}/{name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small new file."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging path under this folder, hidden from Spark's listings and deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}/rows"
        finally:
            self._fs.delete(self._child(name), True)
