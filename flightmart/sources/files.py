"""File utilities for any Hadoop-compatible file system: local, HDFS or object store.

Used only for listings, headers and manifests. Table data is read and written by Spark.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._class("org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._fs = path.getFileSystem(self._conf)
        self.location: str = self._fs.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists, or the folder itself if no name is given."""
        return self._fs.exists(self._path(name))

    def entries(self, name: str = "") -> list[str]:
        """List the folder or its subfolder ``name``, excluding entries Spark treats as hidden."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def first_line(self, name: str) -> str:
        """Return the first non-blank line of a possibly compressed file, or an empty string."""
        path = self._path(name)
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        codec = codec_factory.getCodec(path)
        stream = (
            codec.createInputStream(self._fs.open(path))
            if codec
            else self._fs.open(path)
        )
        stream_reader = self._class("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._class("java.io.BufferedReader")(stream_reader)) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(" ")), "")

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._path(f".{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        created = not self.exists(name) and self._fs.rename(temp_path, self._path(name))
        if not created:
            self._fs.delete(temp_path, False)
        return created

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted on exit."""
        name = f"flightmart-{uuid4().hex}"
        try:
            yield f"{self.location}/{name}"
        finally:
            self._fs.delete(self._path(name), True)

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")

    def _class(self, name: str):
        return getattr(self._jvm, name)
