"""A date-partitioned event archive with small-file compaction."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.sources.files import Folder

TARGET_FILE_BYTES = 128 << 20

_ARCHIVE_PATH_PATTERN = r"/(event_date=[^/]+)/deliveries=(\d+)-(\d+)r(\d+)/[^/]+\z"


class EventArchive:
    """An archive of events with the given ``schema``, partitioned by date and delivery range.

    Folders are named ``event_date=<date>/deliveries=<first>-<last>r<revision>``. Each is committed
    by an atomic rename and supersedes same-date folders within its delivery range. As a result,
    :meth:`read` never duplicates or misses rows, and interrupted operations are safe to retry.
    Superseded folders written by this instance are deleted. Those from earlier runs are only
    ignored, and :meth:`superseded` lists them for the archive's owner.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self._folder = folder.create()
        self._columns = schema
        self._written: set[str] = set()

    def append(self, delivery_id: int, events: DataFrame) -> None:
        """Append events that have an ``event_date``. Delivery IDs must be increasing."""
        delivery_range = F.lit(f"{delivery_id}-{delivery_id}r0")
        self._install(
            events.hint("rebalance", "event_date").withColumn(
                "deliveries", delivery_range
            )
        )

    def read(self) -> DataFrame:
        return self._rows(
            [row.folder for row in self._folders().where("is_current").collect()]
        )

    def superseded(self) -> list[str]:
        return sorted(
            row.folder for row in self._folders().where("NOT is_current").collect()
        )

    def file_counts(self) -> DataFrame:
        """Return the number of current ``files`` and their total ``bytes`` per event date."""
        by_date = self._folders().where("is_current").groupBy("event_date")
        return by_date.agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite only the date partitions that have more files than their size requires."""
        delivery_range = F.format_string(
            "%d-%dr%d", F.min("first"), F.max("last"), F.max("revision") + 1
        )
        date_stats = (
            self._folders()
            .where("is_current")
            .groupBy("date_folder")
            .agg(
                delivery_range.alias("deliveries"),
                F.ceil(F.sum("bytes") / target_bytes).alias("needed"),
                F.sum("files").alias("files"),
                F.collect_list("folder").alias("folders"),
            )
        )
        dates_to_compact = (
            date_stats.where(F.col("files") > F.col("needed")).drop("files").toArrow()
        )
        input_folders = [
            name for names in dates_to_compact["folders"].to_pylist() for name in names
        ]
        if not input_folders:
            return
        compaction_plan = self._folder.spark.createDataFrame(
            dates_to_compact.drop_columns("folders")
        )
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
            "place"
        )
        events = self._rows(
            input_folders,
            _extract_path_part("_metadata.file_path", 1).alias("date_folder"),
            row_hash,
        )
        repartitioned = events.join(compaction_plan, "date_folder").repartition(
            sum(dates_to_compact["needed"].to_pylist()),
            "date_folder",
            F.pmod("place", "needed"),
        )
        self._install(repartitioned)
        for name in self._written.intersection(self.superseded()):
            (self._folder / name).remove()
            self._written.remove(name)

    def _install(self, df: DataFrame) -> None:
        """Write to a hidden staging folder, then commit each partition that does not exist yet."""
        staging = self._folder / f"_staging-{uuid4().hex}"
        try:
            writer = df.select(*self._columns.names, "deliveries").write
            writer.partitionBy("event_date", "deliveries").parquet(staging.path)
            for date_folder in (
                name for name in staging.names() if name.startswith("event_date=")
            ):
                (self._folder / date_folder).create()
                for name in (
                    f"{date_folder}/{range_folder}"
                    for range_folder in (staging / date_folder).names()
                ):
                    if not (target := self._folder / name).exists():
                        (staging / name).move_to(target)
                        self._written.add(name)
        finally:
            staging.remove()

    def _rows(self, folders: list[str], *extra_columns: Column) -> DataFrame:
        reader = self._folder.spark.read.schema(self._columns).option(
            "basePath", self._folder.path
        )
        df = reader.parquet(*(f"{self._folder.path}/{name}" for name in folders))
        return df.select(*self._columns.names, *extra_columns)

    def _folders(self) -> DataFrame:
        """List each ``folder`` with its file statistics, delivery range and ``is_current`` flag."""
        reader = self._folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        parent_path = F.regexp_replace("path", r"/[^/]+\z", "")
        folders = (
            reader.load(self._folder.path)
            .groupBy(
                F.substring_index(parent_path, "/", -2).alias("folder"),
                _extract_path_part("path", 1).alias("date_folder"),
                _extract_path_part("path", 2).cast("long").alias("first"),
                _extract_path_part("path", 3).cast("long").alias("last"),
                _extract_path_part("path", 4).cast("long").alias("revision"),
            )
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )
        precedence_window = Window.partitionBy("date_folder").orderBy(
            "first", F.desc("last"), F.desc("revision")
        )
        max_covered_delivery = F.max("last").over(
            precedence_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return folders.withColumns(
            {
                "is_current": F.coalesce(
                    F.col("last") > max_covered_delivery, F.lit(True)
                ),
                "event_date": F.substring_index("date_folder", "=", -1).try_cast(
                    "date"
                ),
            }
        )


def _extract_path_part(path_column: str, group_index: int) -> Column:
    return F.regexp_extract(path_column, _ARCHIVE_PATH_PATTERN, group_index)
