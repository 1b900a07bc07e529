"""SparkSession helpers. The library accepts any session; the CLI creates its own."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_CONF_LOCK = RLock()


def open_session(
    app_name: str, options: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. Unset options, such as the master, come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing each expression's Python call site makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(options or {})}).getOrCreate()


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Temporarily apply ``options``, preserving user-set values unless ``override`` is true.

    A streaming query copies the session config at startup, so this allows per-job configuration.
    """
    with _CONF_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in options}
        for name, value in options.items():
            if override or original_conf[name] is None:
                spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
