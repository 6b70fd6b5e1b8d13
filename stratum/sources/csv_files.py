"""Reading landed CSV files by path with a feed's registered raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.feeds import Feed, get_feed


def read_feed_csv(spark: SparkSession, path: str, feed: str | Feed, **options) -> DataFrame:
    """Rows of the CSV file(s) at ``path``, fields bound by position to the feed's raw columns.

    Unknown feed names raise :class:`stratum.feeds.InvalidFeed`. With no
    options Spark's defaults apply, as for landed lines: comma-separated, a
    header line is data, short rows are padded with NULL, long rows are cut,
    blank lines are skipped and empty fields are NULL. ``options`` pass
    through to the reader (``header``, ``sep``, ``encoding``, ...).
    """
    f = feed if isinstance(feed, Feed) else get_feed(feed)
    return spark.read.schema(f.raw_schema).options(**options).csv(path)
