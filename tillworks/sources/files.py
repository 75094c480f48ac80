"""Small-file I/O on any file system configured for Spark: HDFS, an object store or local disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file system path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def has_content(self) -> bool:
        """Return whether the file exists and is non-empty. A file appears empty until closed."""
        return (
            self.exists() and self._file_system.getFileStatus(self._path).getLen() > 0
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to the file, overwriting any existing content."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to the file, overwriting any existing content."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(bytearray(content))

    def children(self) -> list[str]:
        """List the directory's entry names, excluding the hidden ones that Spark readers skip."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_files_into(self, target_dir: str) -> None:
        """Move this directory's files into ``target_dir``.

        Each file is renamed atomically, so an interrupted move can be resumed.
        """
        path_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system.mkdirs(path_cls(target_dir))
        for name in self.children():
            if not self._file_system.rename(
                path_cls(self._path, name), path_cls(target_dir, name)
            ):
                raise OSError(f"could not move {name} into {target_dir}")

    @classmethod
    @contextmanager
    def working_folder(cls, spark: SparkSession, parent: str) -> Iterator[str]:
        """Yield a temporary directory path under ``parent``, deleted on success, kept on error."""
        location = f"{parent}/{uuid4().hex}"
        yield location
        temp_dir = cls(spark, location)
        temp_dir._file_system.delete(temp_dir._path, True)
