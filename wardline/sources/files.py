"""Hadoop file system operations that the DataFrame reader and writer APIs do not provide."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from wardline.session import configured


def generate_unique_name() -> str:
    """Return a file or directory name that is unique across runs."""
    return uuid.uuid4().hex


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, including empty files. Strips empty URI authorities."""
    # Fetch the list as a single JSON string to avoid a Py4J round trip per element.
    mapper = df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    uris = json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))
    return [uri.replace(":///", ":/", 1) for uri in uris]


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to list and read many files per task, rather than the default few."""
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * cores),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return configured(spark, settings)


def list_hidden_files(
    spark: SparkSession, paths: Iterable[str], suffix: str
) -> Iterator[str]:
    """Yield URIs of files ending in ``suffix`` that Spark skips due to a leading underscore."""

    def glob_status(pattern: str) -> Sequence:
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        return (
            path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
        )

    patterns = []
    for path in paths:
        if path.endswith(suffix) and path.rpartition("/")[2].startswith("_"):
            patterns.append(path)
        while not path.endswith(suffix) and glob_status(f"{path}/*"):
            patterns.append(f"{path}/_*{suffix}")
            path += "/[^_.]*"
    for entry in chain.from_iterable(map(glob_status, patterns)):
        yield entry.getPath().toUri().toString().replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A directory on the cluster's shared storage. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.has(name):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def matching(self, pattern: str) -> set[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            entry.getPath().toString()
            for entry in self._system.globStatus(self._at(pattern))
        )
        return {"/".join(path.split("/")[-depth:]) for path in paths}

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, subdir: str, name: str, text: str) -> None:
        """Atomically create a subdirectory containing one small text file.

        Only one concurrent writer succeeds; the others get ``FileExistsError``. This renames a
        directory because a file could overwrite an existing target, while a directory nests in it.
        """
        temp_dir = f"_draft-{generate_unique_name()}"
        stream = self._system.create(self._at(f"{temp_dir}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_dir, subdir)
        if self.read_text(f"{subdir}/{name}") != text:
            raise FileExistsError(self / subdir)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise FileExistsError(self / new_name)


class RunFolder(Folder):
    """A uniquely named directory owned by the current run. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/{label}-{generate_unique_name()}"
        )

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._at(""), True)
