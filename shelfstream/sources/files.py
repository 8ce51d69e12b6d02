"""Folder operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A file system path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder. Meant only for scratch folders that the caller has just written."""
        self._fs.delete(self._location, True)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        statuses = self._fs.listStatus(self._location)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch one string, "{path,path}", because a Py4J call per entry is slow for long listings.
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def size(self, name: str) -> int:
        """Return the total size in bytes of an entry in the folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder, failing if ``new_name`` already exists."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")
