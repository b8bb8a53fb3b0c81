"""Output directories on the cluster's shared file system, accessed through the Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession

from tillsight.session import get_checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


class Folder:
    """Reads and writes small metadata files stored alongside a job's data."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._make_path(self._root, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._root, name)
        ):
            raise FileExistsError(
                f"{self.absolute_path}/{name} was written by another job"
            )


class VersionLog:
    """A commit log of JSON records whose ``number`` starts at 1. The latest defines an output's current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._latest: dict = {"number": 0}

    def latest(self) -> dict:
        """Return the latest record, or ``{"number": 0}`` if the log is empty."""
        version = self._latest["number"] or sum(
            name.endswith(".json") for name in self._folder.names()
        )
        while self._folder.has(self._name(version + 1)):
            version += 1
        if version != self._latest["number"]:
            self._latest = json.loads(self._folder.read_text(self._name(version)))
        return self._latest

    def publish(self, record: dict) -> None:
        """Commit a record. Fails if a concurrent writer has already committed the same version number."""
        self._folder.publish_text(self._name(record["number"]), json.dumps(record))
        self._latest = record

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
