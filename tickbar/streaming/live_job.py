"""A bar job on a topic that lands in pieces, with exact late trades and alerts.

Messages arrive in numbered landings. A landing's trades are late when their window ended
a ``delay`` before the greatest trade time of all earlier landings; they go to a table of
their own and never count. All others are merged into their bars, landing by landing, and
a bar alerts in the landing that takes its swing over the threshold, once.

Below the job's root folder:

    trades/attempt=<a>/landing=<n>/   decoded trades of a micro-batch
    late/attempt=<a>/                 those of them that came too late
    bars/attempt=<a>/landing=<n>/     bars that a landing changed, with their running values
    finished/                         per finished micro-batch: its landings and position in each partition

A restart goes on behind the stored positions, so a message that is
handed out again changes nothing. Only bars whose window can still change are read to
merge a landing, so the cost of a micro-batch doesn't grow with the life of the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import topic as tp
from ..operators.bar_store import parse_duration
from ..operators.bars import flatten_window, tumbling_window, with_anomaly_flag, with_price_swing
from ..sources.attempts import AttemptLog

TRADES = "partition int, offset bigint, symbol string, price double, quantity double, trade_timestamp timestamp, trade_ms bigint, landing bigint"
RUNNING = "trades bigint, price_sum double, price_count bigint, total_volume double, high_price double, low_price double, alerted boolean"
_RUNNING_STRUCT = RUNNING.replace(", ", ",").replace(" ", ":")
BARS = (
    f"window_start timestamp, window_end timestamp, symbol string, running struct<{_RUNNING_STRUCT}>, price_swing_pct double, "
    "is_anomaly boolean, asset_name string, category string, raised boolean, landing bigint"
)


@dataclass
class LiveBars:
    """The tables of one job, and where it stands."""

    spark: SparkSession
    root: str
    registry: DataFrame
    topic: str
    metadata: DataFrame | None = None  # asset descriptions with the landing from which each holds
    window: str = "1 minute"
    delay: str = "1 minute"

    def __post_init__(self):
        self.window_ms, self.delay_ms = (int(parse_duration(x).total_seconds() * 1000) for x in (self.window, self.delay))
        self.log = AttemptLog(self.spark, self.root)

    def begin_after(self, positions: dict[int, int]) -> None:
        """Leave out all messages up to these offsets. A job that has begun keeps its own position."""
        if not self.log.done:
            self.log.finish(self.log.begin(), {"empty": True, "positions": positions, "landings": {}})

    def landings(self) -> dict[int, int]:
        """Greatest trade time (ms) of each landing taken up so far."""
        found: dict[int, int] = {}
        for _, notes in self.log.done:
            for landing, ms in notes["landings"].items():
                found[int(landing)] = max(ms, found.get(int(landing), ms))
        return found

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of messages; for ``foreachBatch``. Without a ``landing`` column it is one landing."""
        if "landing" not in batch.columns:
            batch = batch.withColumn("landing", F.lit(batch_id).cast("bigint"))
        reached = {int(p): offset for _, notes in self.log.done for p, offset in notes["positions"].items()}
        if reached:
            known = F.create_map(*(F.lit(x) for item in reached.items() for x in item))
            batch = batch.where(F.col("offset") > F.coalesce(F.try_element_at(known, "partition"), F.lit(-1)))
        ends = end_positions(batch)
        if not ends:
            return
        attempt = self.log.begin()
        folder = self.log.path("trades", attempt)
        decoded = tp.decode_versions(batch, self.registry, self.topic, keep=("partition", "offset", "landing"))
        tp.typed_trades(decoded).select(*names_of(TRADES)).write.partitionBy("landing").parquet(folder)
        trades = self.log.read("trades", TRADES, [folder])
        times = {r.landing: r.ms for r in trades.groupBy("landing").agg(F.max("trade_ms").alias("ms")).collect()}

        before = self.landings()
        late, written = F.lit(False), []
        for landing in sorted(times):
            earlier = [ms for n, ms in [*before.items(), *times.items()] if n < landing]
            closed = max(earlier) - self.delay_ms if earlier else None
            own = trades.where(F.col("landing") == landing)
            if closed is not None:
                too_late = self.window_end("trade_timestamp") <= F.timestamp_millis(F.lit(closed))
                late = late | ((F.col("landing") == landing) & too_late)
                own = own.where(~too_late)
            self.merge(own, landing, closed, attempt, written)
            written.append(f"{self.log.path('bars', attempt)}/landing={landing}")
        trades.where(late).write.parquet(self.log.path("late", attempt))
        self.log.finish(attempt, {"empty": not times, "positions": ends, "landings": times})

    def window_end(self, time: str):
        return F.window(time, self.window)["end"]

    def merge(self, trades: DataFrame, landing: int, closed: int | None, attempt: str, written: list[str]) -> None:
        """Write the bars that a landing's trades change, with running values over all counted trades."""
        open_from = float("-inf") if closed is None else closed - self.window_ms
        recent = [self.log.path("bars", a) for a, notes in self.log.done if notes["landings"] and max(notes["landings"].values()) >= open_from]
        stored = self.log.read("bars", BARS, recent + written)
        if closed is not None:
            stored = stored.where(F.col("window_end") > F.timestamp_millis(F.lit(closed)))
        window = tumbling_window("trade_timestamp", self.window)
        new = flatten_window(trades.select(window.alias("window"), "symbol", "price", "quantity", F.lit(1).alias("one")))
        both = new.unionByName(stored.select("window_start", "window_end", "symbol", "running", "landing"), allowMissingColumns=True)
        bars = both.groupBy("window_start", "window_end", "symbol").agg(
            F.max_by("running", "landing").alias("old"), F.count("one").alias("trades"), F.sum("price").alias("price_sum"), F.count("price").alias("price_count"),
            F.sum("quantity").alias("total_volume"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        ).where("trades > 0")
        total = lambda c: F.coalesce(F.col(c) + F.col(f"old.{c}"), c, f"old.{c}").alias(c)
        bars = bars.select(
            "window_start", "window_end", "symbol", *map(total, ("trades", "price_sum", "price_count", "total_volume")),
            F.greatest("high_price", "old.high_price").alias("high_price"), F.least("low_price", "old.low_price").alias("low_price"),
            F.coalesce("old.alerted", F.lit(False)).alias("alerted"),
        )
        bars = with_anomaly_flag(with_price_swing(bars)).withColumns({"raised": F.col("is_anomaly") & ~F.col("alerted"), "alerted": F.col("is_anomaly") | F.col("alerted")})
        running = F.struct(*names_of(RUNNING)).alias("running")
        described = self.describe(bars, landing)
        described.select("window_start", "window_end", "symbol", running, "price_swing_pct", "is_anomaly", "asset_name", "category", "raised").write.parquet(
            f"{self.log.path('bars', attempt)}/landing={landing}"
        )

    def describe(self, bars: DataFrame, landing: int) -> DataFrame:
        """Bars with the asset descriptions that hold at a landing, read anew for each."""
        if self.metadata is None:
            return bars.withColumns({c: F.lit(None).cast("string") for c in ("asset_name", "category")})
        newest = F.max_by(F.struct("asset_name", "category"), "landing").alias("asset")
        assets = self.metadata.where(F.col("landing") <= landing).groupBy("symbol").agg(newest)
        return bars.join(assets, "symbol", "left").select(*bars.columns, "asset.asset_name", "asset.category")

    def bars(self) -> DataFrame:
        """The current bars: of each, the row of the last landing that changed it."""
        rows = self.log.read("bars", BARS)
        newest = F.max_by(F.struct(*(c for c in rows.columns if c not in ("window_start", "symbol"))), "landing").alias("bar")
        bars = rows.groupBy("window_start", "symbol").agg(newest).select("window_start", "symbol", "bar.*", "bar.running.*")
        average = F.try_divide("price_sum", "price_count").alias("average_price")
        return bars.select(
            "window_start", "window_end", "symbol", "trades", average, "total_volume", "high_price", "low_price",
            "price_swing_pct", "is_anomaly", "asset_name", "category", F.col("landing").alias("last_landing"),
        )

    def alerts(self) -> DataFrame:
        """Each alert as it was handed out, with the values and the description of its landing."""
        return self.log.read("bars", BARS).where("raised").select(
            "window_start", "symbol", F.col("landing").alias("raised_in"), "price_swing_pct", "running.high_price", "running.low_price", "asset_name", "category"
        )

    def late_trades(self) -> DataFrame:
        """Trades that came too late for their bar, with their partition and offset."""
        return self.log.read("late", TRADES)

    def all_trades(self) -> DataFrame:
        return self.log.read("trades", TRADES)


def names_of(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def end_positions(messages: DataFrame) -> dict[int, int]:
    """The last offset of each partition of a topic read in batch."""
    return dict(map(tuple, messages.groupBy("partition").agg(F.max("offset")).collect()))


def follow(messages: DataFrame, job: LiveBars, trigger: dict | None = None) -> StreamingQuery:
    """Start the job on a stream of messages; offsets are kept below the job's root."""
    writer = messages.writeStream.foreachBatch(job.take).option("checkpointLocation", f"{job.root}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
