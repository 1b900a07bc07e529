"""Hadoop file system helpers and temporary directories on shared storage."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_METADATA_FILE = "_note.json"


class Folder:
    """A path or URI accessible to all executors. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path))

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of ``<column>=<integer>`` subdirectories, ascending."""
        prefix = f"{column}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def write_once(self, df: DataFrame, metadata: object = None) -> bool:
        """Write ``df`` as Parquet unless this path exists, and return whether it was written.

        The table is written to a hidden staging path and then renamed, so readers never see partial
        output and a failed write is safe to retry. ``metadata`` is a small JSON-serializable value
        stored with the table.
        """
        if self.exists():
            return False
        with self.staging() as staging:
            df.write.parquet(staging.path)
            if metadata is not None:
                (staging / _METADATA_FILE).write_text(json.dumps(metadata))
        return True

    def note(self) -> object:
        """Return the metadata that :meth:`write_once` stored with this table."""
        return json.loads((self / _METADATA_FILE).read_text())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write ``content`` to a new file at this path."""
        with self.staging() as staging:
            with closing(self._file_system.create(staging._location, False)) as stream:
                stream.write(content)

    def remove(self) -> None:
        """Recursively delete a directory that this run created and no longer needs."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = (self / f"{prefix}-{uuid4().hex}").create()
        self._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a hidden sibling staging path and rename it to this path on success."""
        staging = self.parent / f"_staging-{uuid4().hex}"
        try:
            yield staging
            staging.move_to(self)
        except BaseException:
            staging.remove()
            raise


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where that is unset, it is a folder in the warehouse, which executors must share as well.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = posixpath.join(
            spark.conf.get("spark.sql.warehouse.dir"), "tillstream-work"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    return shared_folder(spark).temporary_child(prefix)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Folder]:
    """Yield a scratch directory deleted after the block, for repeated work in long-running jobs."""
    scratch_dir = work_folder(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. ``path`` defaults to a temporary directory."""
    path = path or (work_folder(df.sparkSession, "table") / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, scratch_dir: Folder | None = None) -> DataFrame:
    """Materialize an intermediate result in ``scratch_dir`` or a new temporary directory.

    Unlike caching, this survives executor loss and truncates the lineage.
    """
    return write_table(df, (scratch_dir / uuid4().hex).path if scratch_dir else None)
