"""File utilities built on the Hadoop FileSystem API, so that they work on any path that Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system available to the cluster. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> str:
        """Create the folder if it does not exist, and return its fully qualified URI."""
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return file_system.makeQualified(path).toString()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises `FileExistsError` if it already exists."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")

    def new_child(self, label: str) -> "OwnFolder":
        """Return a uniquely named subfolder prefixed with `label`."""
        return OwnFolder(self, label)

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A uniquely named folder owned by the current run. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._locate()
        file_system.delete(path, True)
