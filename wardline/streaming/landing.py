"""Landing zone for the raw feed data that the streaming jobs consume."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.schema import QUALITY, SNAPSHOT_DATE, Feed, Table
from wardline.sources.files import Folder, generate_unique_name
from wardline.streaming.runner import EVERY_FILE


class Landing:
    """The landing directory for one feed. Each delivery is a subdirectory of Parquet part files.

    Rows use the feed's raw schema and may include their file's ``received_at``. Quality rows must
    also include the file's snapshot date.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark, self.feed = spark, feed
        self.folder = Folder(spark, path)

    def deliver(self, df: DataFrame) -> None:
        """Publish the rows of one or more complete source files as a single delivery.

        Tasks write to a hidden directory that is then renamed atomically, so a stream never sees a
        partial file, regardless of its size. Directory names sort in delivery order.
        """
        name = f"delivery-{time.time_ns()}-{generate_unique_name()}"
        df.withColumn("delivery", lit(name)).write.parquet(
            self.folder / f"_hidden/{name}"
        )
        self.folder.rename(f"_hidden/{name}", name)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of delivered rows, tagged with their ``delivery`` name."""
        columns = {
            **self.feed.raw.columns,
            "delivery": "string",
            "received_at": "timestamp_ntz",
        }
        if self.feed is QUALITY:
            columns[SNAPSHOT_DATE] = "date"
        self.folder.make()
        reader = self.spark.readStream.schema(Table("landing", columns).ddl)
        return reader.options(**EVERY_FILE).parquet(self.folder.path)
