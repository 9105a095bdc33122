"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, for readers that do not know the session's default file system."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def existing(self, names: Iterable[str]) -> list[str]:
        """Return the paths of the named entries that exist, without listing the folder."""
        file_system, path = self._locate()
        return [
            f"{self.path}/{name}"
            for name in names
            if file_system.exists(path.suffix(f"/{name}"))
        ]

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the URIs, as returned by ``DataFrame.inputFiles``, is at or under this path."""
        _, path = Folder(self.spark, self.qualified())._locate()
        base_uri = urlsplit(path.toUri().toString())
        same_fs_uris = (
            uri for uri in map(urlsplit, file_uris) if uri[:2] == base_uri[:2]
        )
        return any(
            unquote(f"{uri.path}/").startswith(unquote(f"{base_uri.path}/"))
            for uri in same_fs_uris
        )

    def require(self) -> "Folder":
        """Return this folder, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no table at {self.path}. Run the job that writes it first."
            )
        return self

    def file_size(self) -> int | None:
        """Return the size in bytes of the file at this path, or None if it is a folder."""
        file_system, path = self._locate()
        status = file_system.getFileStatus(path)
        return status.getLen() if status.isFile() else None

    def partition_values(self, column: str) -> list[str]:
        """List the partition values of the ``column=value`` subfolders."""
        file_system, pattern = (self / f"{column}=*")._locate()
        return [
            entry.getPath().getName().partition("=")[2]
            for entry in file_system.globStatus(pattern) or []
        ]

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder, overwriting any existing file with that name."""
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        file_system, path = self._locate()
        _, target_path = target._locate()
        file_system.mkdirs(target_path.getParent())
        if target.exists() or not file_system.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def mark_finished(self, content: str = "") -> None:
        """Write the completion marker with optional content. Overwriting the folder removes the marker."""
        temp_name = f"{_FINISHED_MARKER}.draft"
        self.write_text(temp_name, content)
        (self / temp_name).move_to(self / _FINISHED_MARKER)

    def is_finished(self) -> bool:
        """Return whether the completion marker exists, meaning a restarted job can reuse this folder."""
        return (self / _FINISHED_MARKER).exists()

    def finishing_note(self) -> str:
        """Read the content of the completion marker."""
        file_system, path = (self / _FINISHED_MARKER)._locate()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
