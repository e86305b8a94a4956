"""Hourly counts of a topic's traffic."""

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators.messages import DELAY_MICROSECONDS, IS_VALID
from labelloop.sources.keyed_table import KeyedTable
from labelloop.streaming.consumer import TopicJob

LATE_AFTER_SECONDS = 600

_COUNT_COLUMNS = ("n_deliveries", "n_messages", "n_invalid", "n_late")
# date_trunc would convert through the session time zone and shift hours around DST transitions.
_HOUR_START = (
    "make_timestamp_ntz(year(moment), month(moment), day(moment), hour(moment), 0, 0)"
)


class TrafficMonitor(TopicJob):
    """Counts deliveries and distinct, invalid and late messages by the hour they were sent.

    A watermark would drop the late messages being counted, so seen ids are stored in a table
    instead, and each batch increments the counts of every hour it affects, however old.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, late_after: int = LATE_AFTER_SECONDS
    ):
        super().__init__(spark, base_dir)
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._hours = KeyedTable(
            spark,
            f"{base_dir}/hours",
            f"hour_start timestamp_ntz, {counts_schema}",
            ["hour_start"],
            totals=_COUNT_COLUMNS,
        )
        self._seen = KeyedTable(
            spark,
            f"{base_dir}/seen",
            "message_id bigint, hour_start timestamp_ntz, is_invalid boolean, is_late boolean, "
            "n_deliveries bigint",
            ["message_id"],
            totals=["n_deliveries"],
        )
        self._late_after = late_after

    def read(self) -> DataFrame:
        return self._hours.read()

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        if self._hours.has(batch_name):
            return
        deliveries = prepared.selectExpr(
            "*", "coalesce(sent_at, arrived_at) AS moment"
        ).selectExpr(
            "message_id",
            f"{_HOUR_START} AS hour_start",
            f"NOT {IS_VALID} AS is_invalid",
            f"coalesce({DELAY_MICROSECONDS} > {self._late_after * 1_000_000}, false) AS is_late",
            "1L AS n_deliveries",
        )
        self._seen.upsert(batch_name, deliveries)
        new_message_counts = self._seen.changes(batch_name).selectExpr(
            "new.hour_start",
            "0L AS n_deliveries",
            "1L AS n_messages",
            "bigint(new.is_invalid) AS n_invalid",
            "bigint(new.is_late) AS n_late",
        )
        delivery_counts = deliveries.selectExpr(
            "hour_start",
            "n_deliveries",
            "0L AS n_messages",
            "0L AS n_invalid",
            "0L AS n_late",
        )
        self._hours.upsert(batch_name, delivery_counts.unionByName(new_message_counts))
