"""The stored bar table: the latest fetch of every ticker and date.

"Latest fetch wins" gives the same table in any order and when repeated, so
fetches of any age can be applied at any time. The table is kept by calendar
period. News is first set aside beside the merged bars of its period, and merged
into them once there is as much of it as of those: what is written then follows the
news and not the length of the history. Reads take the latest of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.schemas import BAR_TABLE
from barwise.sources import vendor
from barwise.sources.storage import PartedTable

BAR_COLUMNS = BAR_TABLE.names


class BarTable:
    """Bars keyed by ticker and date under ``root``; one writer at a time.

    ``period`` is "year", "quarter" or "month" and must stay the same for as long as the
    table exists. Shorter periods rewrite less for each change but make more
    files, which pays from some hundred thousand tickers on.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "year"):
        self.spark, self.root, self.period = spark, root.rstrip("/"), period
        self.stored = PartedTable(spark, self.root, BAR_TABLE, "period date", in_order=True)
        self.aside = PartedTable(spark, f"{self.root}/news", BAR_TABLE, "period date")

    def versions(self) -> DataFrame:
        """Every stored fetch, with its period: the merged bars and the news, which may replace some of them."""
        return self.stored.read().unionByName(self.aside.read())

    def read(self) -> DataFrame:
        """The table as it stands."""
        if self.aside.read().isEmpty():
            return self.stored.read().select(*BAR_COLUMNS)
        # By ticker, bars stay in the order in which they are stored and take far less to shuffle.
        return vendor.merge_bar_fetches(self.versions().repartition("ticker"))

    def upsert(self, fetches: DataFrame) -> None:
        """Apply ``fetches``. Periods in which none of them is news are not rewritten."""
        self.stored.recover()
        self.aside.recover()
        bars, known = vendor.merge_bar_fetches(fetches), self.versions().select("ticker", "date", "fetched_at")
        same = [bars[c] == known[c] for c in ("ticker", "date")]
        news = bars.join(known, [*same, known["fetched_at"] >= bars["fetched_at"]], "left_anti")
        news = news.select("*", F.trunc("date", self.period).alias("period"))
        if known.isEmpty():
            self.stored.add(news)
        else:
            self.aside.add(news)
            self._merge(self._due())

    def _due(self) -> list:
        """Periods with at least as much news as merged bars. The calendar bounds this list."""
        merged, aside = (t.read().select("period", F.lit(n).alias("n")) for t, n in ((self.stored, -1), (self.aside, 1)))
        sizes = merged.unionByName(aside).groupBy("period").agg(F.sum("n").alias("more"), F.max("n").alias("news"))
        return [r["period"] for r in sizes.where("news = 1 and more >= 0").select("period").collect()]

    def _merge(self, periods: list) -> None:
        if periods:
            # As a list, it keeps other periods from being read.
            key = ("period", "ticker", "date")
            versions = self.versions().where(F.col("period").isin(periods)).repartitionByRange(*key)
            # Ranges of the key hold all versions of a bar, so nothing is shuffled again to merge and store them.
            self.stored.rewrite(vendor.latest_fetches(versions, key).sortWithinPartitions(*key), periods)
            # If a run ends here, the news is merged once more, which changes nothing.
            self.aside.rewrite(self.spark.createDataFrame([], self.aside.schema), periods)
