"""Deployment settings loaded from environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from tickloom.schemas import DEFAULT_SYMBOLS, PRICE_TOPIC

TABLE_FORMATS = ("parquet", "delta")


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _resolve_storage_root(bucket: str) -> str:
    """Convert a bare bucket name to an S3A URI. For a URI or path, only strip trailing slashes."""
    return bucket.rstrip("/") if "/" in bucket else f"s3a://{bucket}"


# Maps each environment variable to its Settings field and parser.
_ENV_VARIABLES = {
    "SOURCE_BUCKET": ("root", _resolve_storage_root),
    "DELTA_TABLE_NAME": ("table_name", str),
    "TABLE_FORMAT": ("table_format", str.lower),
    "TABLE_NAMESPACE": ("namespace", str),
    "EXTRA_FIELDS": ("extra_fields", _parse_names),
    "KAFKA_SERVERS": ("brokers", _parse_names),
    "PRICE_TOPIC": ("topic", str),
    "SYMBOLS": ("symbols", lambda text: None if text == "*" else _parse_names(text)),
    "FRAMES_PATH": ("frames_path", str),
    "INSTRUMENTS_PATH": ("instruments_path", str),
    "TRIGGER_INTERVAL": ("interval", str),
    "MAX_MESSAGES_PER_BATCH": ("messages_per_batch", int),
    "MAX_FILES_PER_BATCH": ("files_per_batch", int),
    "KEEP_REVISIONS": ("keep_revisions", int),
    "SPARK_PACKAGES": ("packages", _parse_names),
    "METASTORE_URI": ("metastore_uri", str),
    "MINIO_ENDPOINT": ("storage_endpoint", str),
    "MINIO_ACCESS_KEY": ("storage_access_key", str),
    "MINIO_SECRET_KEY": ("storage_secret_key", str),
}


@dataclass(frozen=True)
class Settings:
    """Deployment settings. All data is stored under ``root``, including a file-based topic if ``brokers`` is empty."""

    root: str
    table_name: str = "prices"
    table_format: str = "parquet"
    namespace: str = "market"
    extra_fields: tuple[str, ...] = ()
    brokers: tuple[str, ...] = ()
    topic: str = PRICE_TOPIC
    symbols: tuple[str, ...] | None = DEFAULT_SYMBOLS
    frames_path: str | None = None
    instruments_path: str | None = None
    interval: str = "10 seconds"
    messages_per_batch: int | None = 50_000_000
    files_per_batch: int | None = None
    keep_revisions: int = 1
    packages: tuple[str, ...] = ()
    metastore_uri: str | None = None
    storage_endpoint: str | None = None
    storage_access_key: str | None = field(default=None, repr=False)
    storage_secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"The table format must be one of {TABLE_FORMATS}, not {self.table_format!r}"
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        values = {
            name: parse(environment[key])
            for key, (name, parse) in _ENV_VARIABLES.items()
            if environment.get(key)
        }
        if "root" not in values:
            raise ValueError("Set SOURCE_BUCKET to a bucket name, a URI or a path")
        return cls(**values)
