"""Row delivery to a user callback, such as a pager, without duplicate notifications on batch replay."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from galewatch.sources.log import BatchLog
from galewatch.streaming.job import get_query_id

NotifyCallback = Callable[[Row, str], None]

_RECEIPT_SCHEMA = "token string, error string"
_STABLE_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class DeliveryError(RuntimeError):
    """Raised when the row handler fails. Rows already delivered are recorded and are not sent again."""


class RowNotifier:
    """A batch handler that calls ``notify(row, token)`` on the executors and stores a receipt for each call.

    A replayed batch skips rows that were delivered successfully. If ``notify`` raises, its task stops sending,
    the receipts so far are stored, and the batch fails. A successful call is repeated only if the job crashes
    before its receipt is stored. The token is then unchanged, so the receiver can use it as an idempotency key.

    The token is a hash of the ``identity`` columns. If none are given, it hashes the query id, the batch id and
    the whole row, which suits jobs that re-emit rows in every batch. Tokens must be unique within a batch.
    """

    def __init__(
        self, folder: str, notify: NotifyCallback, identity: Sequence[str] = ()
    ):
        self.notify = notify
        self.identity = list(identity)
        # Only the latest batch is ever replayed, so compaction drops older receipts.
        self.receipts = BatchLog(
            folder, "receipts", _RECEIPT_SCHEMA, combine=lambda rows: rows.limit(0)
        )

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark, notify = rows.sparkSession, self.notify

        def notify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            error = None
            for batch in batches:
                tokens, errors = [], []
                for record in batch.to_pylist():
                    if error:
                        break
                    try:
                        notify(Row(**record["row"]), record["token"])
                    except Exception as exc:
                        error = repr(exc)
                    tokens.append(record["token"])
                    errors.append(error)
                yield pa.record_batch(
                    {
                        "token": pa.array(tokens, pa.string()),
                        "error": pa.array(errors, pa.string()),
                    }
                )

        delivered_df = (
            self.receipts.read_batch(spark, batch_id)
            .filter(F.col("error").isNull())
            .select("token", "error")
        )
        payloads_df = rows.select(
            self._token(rows, batch_id).alias("token"), F.struct("*").alias("row")
        )
        receipts_df = payloads_df.join(delivered_df, "token", "left_anti").mapInArrow(
            notify_partition, _RECEIPT_SCHEMA
        )
        self.receipts.write_batch(receipts_df.union(delivered_df), batch_id)
        if (
            failure := self.receipts.read_batch(spark, batch_id)
            .filter(F.col("error").isNotNull())
            .first()
        ):
            raise DeliveryError(
                f"the row handler failed in batch {batch_id}: {failure.error}"
            )

    def _token(self, rows: DataFrame, batch_id: int) -> Column:
        delivery_id = F.lit(f"{get_query_id(rows.sparkSession)}-{batch_id}").alias(
            "delivery"
        )
        identity = (
            F.struct(*self.identity)
            if self.identity
            else F.struct(delivery_id, F.struct("*").alias("row"))
        )
        return F.sha2(F.to_json(identity, _STABLE_JSON_OPTIONS), 256)
