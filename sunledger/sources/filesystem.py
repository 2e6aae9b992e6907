"""Small-file operations on any storage accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from py4j.java_collections import JavaArray
from pyarrow import fs
from pyspark.sql import SparkSession

_FOLDERS_PER_LISTING = 100


def get_task_filesystem(resolved_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `StoragePath.resolved`, for use inside a task."""
    scheme, _, path = resolved_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


class FileEntry(NamedTuple):
    """A file or folder with its relative `path` and its `modified` time in epoch milliseconds."""

    path: str
    is_folder: bool
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class StoragePath:
    """A path on the session's Hadoop file systems: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as file sources report it."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the `qualified` path, percent-encoded."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def resolved(self) -> str:
        """Return the physical path after resolving any mount table. The path must exist."""
        return self._fs.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden ones that Spark skips."""
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def walk(self) -> Iterator[FileEntry]:
        """Recursively list this folder, including hidden entries that Spark skips."""
        path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        folders, depth = [self.qualified()], 1
        while folders:
            current_level, folders = folders, []
            for start in range(0, len(current_level), _FOLDERS_PER_LISTING):
                batch = current_level[start : start + _FOLDERS_PER_LISTING]
                parents = self._spark.sparkContext._gateway.new_array(
                    path_class, len(batch)
                )
                parents[:] = list(map(path_class, batch))
                statuses = self._fs.listStatus(parents)
                getters = ("getPath", "isDirectory", "getModificationTime")
                for path, dir_flag, modified in zip(
                    *(self._each(statuses, name) for name in getters)
                ):
                    if is_folder := dir_flag == "true":
                        folders.append(path)
                    yield FileEntry(
                        "/".join(path.split("/")[-depth:]), is_folder, int(modified)
                    )
            depth += 1

    def _each(self, statuses: JavaArray, getter: str) -> list[str]:
        """Apply `getter` to all statuses inside the JVM, avoiding a Py4J call per status."""
        jvm, count = self._spark._jvm, len(statuses)
        lang = jvm.java.lang
        hadoop = jvm.org.apache.hadoop
        objects = self._spark.sparkContext._gateway.new_array(lang.Object, count)
        lang.System.arraycopy(statuses, 0, objects, 0, count)
        method = hadoop.fs.FileStatus._java_lang_class.getMethod(getter, None)
        getter_fn = lang.invoke.MethodHandleProxies.asInterfaceInstance(
            jvm.java.util.function.UnaryOperator._java_lang_class,
            lang.invoke.MethodHandles.publicLookup().unreflect(method),
        )
        values = jvm.java.util.ArrayList(jvm.java.util.Arrays.asList(objects))
        values.replaceAll(getter_fn)
        return hadoop.util.StringUtils.join("\0", values).split("\0")[:count]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. It must not exist yet."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: StoragePath) -> None:
        """Move this file or folder to `target`, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{self} could not become {target}")

    def set_modified(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder, deleted when its `with` block or the application exits."""

    def __init__(self, parent: StoragePath, label: str):
        super().__init__(parent._spark, f"{parent}/{label}-{uuid4().hex}")
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
