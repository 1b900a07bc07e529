"""CLI settings, in increasing order of precedence: defaults, a TOML file, then flags."""

import json
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillstream.sources.files import Folder
from tillstream.sources.topics import (
    MAX_VALUE_BYTES,
    START_OFFSETS,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)


def _flag(default: object, description: str, arg_type: Callable = str) -> Any:
    return field(
        default=default, metadata={"description": description, "kind": arg_type}
    )


@dataclass(frozen=True)
class Settings:
    """Each field is a key in the settings file. Fields with a description are also CLI flags."""

    topic: str = _flag("purchasing_events", "name of the Kafka topic")
    bootstrap_servers: str = _flag(
        "localhost:9092", "Kafka brokers, as host:port,host:port"
    )
    topic_folder: str | None = _flag(
        None, "use this folder as the topic instead of Kafka"
    )
    partitions: int = _flag(8, "number of partitions of a topic folder", int)
    acks: str = _flag(
        "1", "acknowledgements that a send to Kafka waits for: 0, 1 or all"
    )
    retries: int = _flag(3, "how often a failed send is tried again", int)
    max_value_bytes: int = _flag(
        MAX_VALUE_BYTES, "largest payload that the topic takes", int
    )
    start: str = _flag(
        "latest",
        'where a new job begins: latest, earliest or offsets such as {"0": 12, "1": 40}',
    )
    trigger: str = _flag("10 seconds", "time between micro-batches")
    batch_limit: int | None = _flag(
        None,
        "most Kafka records, or files of a folder, in one micro-batch; the rest waits",
        int,
    )
    fail_on_data_loss: bool = _flag(
        False, "stop when Kafka has expired unread offsets", bool
    )
    zone: str = _flag("UTC", "time zone of dates and printed times")
    log_level: str = _flag("INFO", "least severe level that is logged")
    log_json: bool = _flag(False, "log one JSON object per line", bool)

    kafka: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None = None, **overrides: object) -> "Settings":
        """Load settings from ``path``, if given. Overrides that are not None take precedence."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        unknown_keys = values.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(**values)

    def open_topic(self, spark: SparkSession) -> Topic:
        if self.topic_folder:
            return FolderTopic(
                Folder(spark, self.topic_folder),
                partitions=self.partitions,
                retries=self.retries,
                max_value_bytes=self.max_value_bytes,
                max_files_per_batch=self.batch_limit,
            )
        return KafkaTopic(
            spark,
            self.bootstrap_servers,
            self.topic,
            acks=self.acks,
            retries=self.retries,
            max_value_bytes=self.max_value_bytes,
            fail_on_data_loss=self.fail_on_data_loss,
            max_records_per_batch=self.batch_limit,
            client_options=self.kafka,
        )

    def start_position(self, spark: SparkSession) -> StartPosition:
        if not self.start.lstrip().startswith("{"):
            return self.start
        offsets = [
            (int(partition), offset)
            for partition, offset in json.loads(self.start).items()
        ]
        return spark.createDataFrame(offsets, START_OFFSETS)
