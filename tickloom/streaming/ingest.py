"""Ingestion job that writes one table row per valid message and quarantines the rest."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tickloom.operators.messages import (
    decode_messages,
    valid_records,
    rejected_messages,
    prune_valid_payloads,
)
from tickloom.operators.rows import spread
from tickloom.sources.delta import DeltaTable
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.sources.topics import MESSAGES_PER_TASK
from tickloom.streaming.runner import BatchJob

log = logging.getLogger(__name__)


class BadMessageError(ValueError):
    """Raised in strict mode when a message cannot be decoded."""


def fields_only(records: DataFrame) -> DataFrame:
    """Drop the envelope columns, leaving the payload fields. This is the trade table's default layout."""
    return records.drop("partition", "offset", "sent_at")


@dataclass(frozen=True)
class Ingest(BatchJob):
    """Appends valid messages to ``table``, reading and parsing each message once.

    Without a ``quarantine`` the job runs in strict mode: an invalid message fails its batch before any row is written,
    and fails it again after a restart. ``extra_fields`` lists additional payload keys to keep as columns, and
    ``shape`` transforms the decoded records into the table's rows.
    """

    table: Table | DeltaTable
    quarantine: Table | None
    extra_fields: Sequence[str] = ()
    shape: Callable[[DataFrame], DataFrame] = fields_only

    def process(self, messages: DataFrame, label: str) -> None:
        with cached(
            prune_valid_payloads(decode_messages(spread(messages), self.extra_fields))
        ) as batch:
            error = when(
                col("reason").isNotNull(),
                struct("topic", "partition", "offset", "reason"),
            )
            total, error_count, first_error = batch.agg(
                count("*"), count(error), F.min(error)
            ).first()
            if first_error and self.quarantine is None:
                raise BadMessageError("Bad message {}:{}:{}: {}".format(*first_error))
            # Even a small batch is parsed by many tasks, so coalesce to avoid writing a small file per task.
            coalesced = batch.coalesce(total // MESSAGES_PER_TASK + 1)
            if first_error:
                self.quarantine.append(rejected_messages(coalesced), label)
            self.table.append(self.shape(valid_records(coalesced)), label)
        log.info(
            "Batch %s: %d rows to %s, %d to quarantine",
            label,
            total - error_count,
            self.table.path,
            error_count,
        )
