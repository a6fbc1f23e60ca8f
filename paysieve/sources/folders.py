"""File operations for tables and topics on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in the directory or ``subdir``; empty if it doesn't exist."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._entry(subdir))
        # Fetch all paths as a single string, since every JVM call is a Py4J round trip.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of the entry names that start with ``prefix``."""
        return [
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        ]

    def modified_at(self, name: str) -> float:
        """Return the modification time in epoch seconds."""
        return self._files.getFileStatus(self._entry(name)).getModificationTime() / 1000

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"cannot move {name} to {self.path_of(new_name)}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete entries they named and wrote."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
