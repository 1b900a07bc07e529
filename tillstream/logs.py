"""Command-line logging. Logs go to stderr so that stdout is reserved for reports."""

import json
import logging
from datetime import UTC, datetime


def fields(**values: object) -> dict[str, object]:
    """Build a log call's ``extra`` argument so each value becomes a top-level JSON log field."""
    return {"fields": values}


class JsonFormatter(logging.Formatter):
    """Format each record as a single-line JSON object for log collectors."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(),
            "level": record.levelname.lower(),
            "logger": record.name,
            "message": record.getMessage(),
            **getattr(record, "fields", {}),
        }
        if record.exc_info:
            entry["error"] = self.formatException(record.exc_info)
        return json.dumps(entry)


def configure_logging(level: str = "INFO", as_json: bool = False) -> None:
    text_formatter = logging.Formatter(
        "%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    handler = logging.StreamHandler()
    handler.setFormatter(JsonFormatter() if as_json else text_formatter)
    logger = logging.getLogger(__package__)
    logger.handlers = [handler]
    logger.setLevel(level.upper())
