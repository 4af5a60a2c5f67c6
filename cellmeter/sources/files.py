"""Read and write small metadata files through the Hadoop FileSystem API, using Spark's configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._hadoop_path(self.path)).isFile()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or ``[]`` if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subdirectory, without creating it."""
        return OwnFolder(self, f"{prefix}-{uuid4().hex[:12]}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnFolder:
    """A subdirectory owned by this process. These are the only directories the library deletes."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self.name = name
        self.path = f"{parent.path}/{name}"

    def remove(self) -> None:
        self._parent._files.delete(self._parent._at(self.name), True)
