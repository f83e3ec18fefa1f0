"""Route the live feed into the nine stored event feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetvitals.operators.feeds import ALL_FEEDS, select_feeds
from fleetvitals.operators.ingestion import FEED_COLUMNS
from fleetvitals.storage.tables import DatedTable
from fleetvitals.streaming.job import TableJob

_EVENT_COLUMNS = ("event_ts", "sql_instance", "feed", "event_data")


class FeedStream(TableJob):
    """Writes each event with a timestamp and payload to its feed exactly once, however late it is.

    Duplicates can arrive days later, so deduplication state cannot be bounded by a watermark.
    Instead, each micro-batch is deduplicated against the stored partitions for its event dates.
    A single feed can be read from ``folder/feeds/feed=<name>``.
    """

    feeds = ALL_FEEDS

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            select_feeds(stream)
            .filter("event_data <> ''")
            .select("feed", *FEED_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        table.append(table.missing(batch_df, first_by=["file_name"]))

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> DatedTable:
        schema = {"feed": "string", **FEED_COLUMNS}
        return DatedTable(
            self.spark,
            f"{self.folder}/feeds",
            schema,
            _EVENT_COLUMNS,
            "event_ts",
            ["feed"],
        )


def describe_feeds(events: DataFrame) -> DataFrame:
    """Return the event count and time range for each feed and server."""
    return events.groupBy("feed", "sql_instance").agg(
        count("*").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
