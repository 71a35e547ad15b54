"""Jobs that serve the stored bars: scans, ranges, series, panels, summaries and reports.

Each job takes a session and the folder holding the tables (``bar_store.parquet``,
``asset_metadata.parquet``) and returns a DataFrame. The ``*_SQL`` constants state what
a job returns as DuckDB SQL over the same tables registered as views; tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import bar_store as bs
from ..operators import panels
from ..operators import series as sr
from ..operators import summaries as sm
from ..operators.bars import bars_sql, enrich_bars, resolve_metadata
from ..session import read_table

# Default dashboard range: the working morning of the stored trading day (UTC).
RANGE_START = "2024-06-03 09:00:00"
RANGE_END = "2024-06-03 12:00:00"
# Default "now" of the trailing-range panels (UTC); an argument, never the clock.
PANEL_NOW = "2024-06-03 15:00:00"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_store")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bs.current_bars(_store(spark, tables_dir))


CURRENT_BARS_SQL = """
SELECT window_start, window_end, symbol, average_price, total_volume, high_price, low_price,
       price_swing_pct, is_anomaly, asset_name, category
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, symbol ORDER BY batch_id DESC) AS rn
      FROM bar_store) WHERE rn = 1
"""

_CUR = f"WITH cur AS ({CURRENT_BARS_SQL})"


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bars: for each (window_start, symbol) the whole row of its highest batch id."""
    return _current(spark, tables_dir)


IN_TIME_RANGE_SQL = f"""{_CUR}
SELECT * FROM cur
WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
"""


def in_time_range(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Current bars whose window starts within ``[start, end]``."""
    return bs.current_bars_in_range(_store(spark, tables_dir), start, end)


IN_LAST_SQL = f"""{_CUR}
SELECT * FROM cur
WHERE window_start BETWEEN TIMESTAMPTZ '{PANEL_NOW}+00' - INTERVAL 3 HOUR AND TIMESTAMPTZ '{PANEL_NOW}+00'
"""


def in_last(spark: SparkSession, tables_dir: str, now: str = PANEL_NOW, duration: str = "3 hours") -> DataFrame:
    """Current bars of a trailing range ending at ``now`` (an argument, never the clock)."""
    return bs.current_bars_in_last(_store(spark, tables_dir), now, duration)


PRICE_SERIES_SQL = f"{_CUR} SELECT window_start AS time, average_price AS value, symbol AS metric FROM cur"
VOLUME_SERIES_SQL = f"{_CUR} SELECT window_start AS time, total_volume AS value, symbol AS metric FROM cur"
SWING_SERIES_SQL = f"{_CUR} SELECT window_start AS time, price_swing_pct AS value, symbol AS metric FROM cur"


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price of every current bar as a dashboard series."""
    return sr.price_series(_current(spark, tables_dir))


def volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume of every current bar as a dashboard series."""
    return sr.volume_series(_current(spark, tables_dir))


def swing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swing percent of every current bar as a dashboard series."""
    return sr.swing_series(_current(spark, tables_dir))


MERGE_SERIES_SQL = f"""{_CUR}
SELECT window_start AS time, average_price AS value, symbol AS metric, 'average_price' AS measure FROM cur
UNION ALL SELECT window_start, total_volume, symbol, 'total_volume' FROM cur
UNION ALL SELECT window_start, price_swing_pct, symbol, 'price_swing_pct' FROM cur
"""


def merge_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, volume and swing series of current bars in one long table tagged by measure."""
    return sr.measures_long(_current(spark, tables_dir))


SORT_SERIES_SQL = f"{PRICE_SERIES_SQL} ORDER BY time, metric"


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price series ordered by time, then symbol, as panels draw it."""
    return sr.sort_series(sr.price_series(_current(spark, tables_dir)))


RENAME_SERIES_SQL = f"""{_CUR}
SELECT window_start AS time, 'value ' || symbol AS label,
       regexp_replace('value ' || symbol, '^.*value (.*)$', '\\1', 's') AS label_out,
       average_price AS value
FROM cur
"""


def rename_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel labels 'value SYMBOL' rewritten to the bare symbol."""
    labelled = sr.series_label(sr.price_series(_current(spark, tables_dir)))
    return sr.rename_series(labelled).select("time", "label", "label_out", "value")


LOG_SCALE_SERIES_SQL = f"""{_CUR}
SELECT window_start AS time, symbol AS metric, average_price AS value,
       CASE WHEN isnan(average_price) THEN average_price
            WHEN average_price > 0 THEN log10(average_price) END AS log_value
FROM cur
"""


def log_scale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-10 logarithm of each current bar's average price."""
    s = sr.log_scale(sr.price_series(_current(spark, tables_dir)))
    return s.select("time", "metric", "value", "log_value")


THRESHOLD_BAND_SQL = f"""{_CUR}
SELECT window_start AS time, symbol AS metric, price_swing_pct AS value,
       CASE WHEN price_swing_pct IS NULL THEN NULL
            WHEN price_swing_pct >= 1.5 THEN 'red' ELSE 'green' END AS band
FROM cur
"""


def threshold_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour band of each swing point: green below 1.5 percent, red from 1.5 up."""
    s = sr.threshold_band(sr.swing_series(_current(spark, tables_dir)))
    return s.select("time", "metric", "value", "band")


RANK_AT_TIME_SQL = f"""{_CUR}
SELECT window_start AS time, symbol AS metric, average_price AS value,
       CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY average_price DESC NULLS LAST, symbol ASC) AS INTEGER) AS rank
FROM cur
"""


def rank_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each window start, symbols ranked by descending average price."""
    return sr.rank_at_time(sr.price_series(_current(spark, tables_dir)))


def default_split_symbols(spark: SparkSession, tables_dir: str) -> list[str]:
    """Dimension symbols that have at least one bar, in byte order.

    Bounded by the size of the asset dimension; collected so the pivot's columns
    are fixed before the job runs.
    """
    meta = read_table(spark, tables_dir, "asset_metadata").select("symbol").where(F.col("symbol").isNotNull()).distinct()
    keys = _store(spark, tables_dir).select("symbol").distinct()
    rows = meta.join(keys, "symbol", "left_semi").orderBy("symbol").collect()
    return [r["symbol"] for r in rows]


def split_series(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """The price series pivoted to one column per listed symbol, one row per time."""
    if symbols is None:
        symbols = default_split_symbols(spark, tables_dir)
    return sr.split_series(sr.price_series(_current(spark, tables_dir)), symbols)


BRIDGE_GAPS_SQL = f"""{_CUR},
pts AS (SELECT window_start AS t, average_price AS v, symbol AS m FROM cur WHERE average_price IS NOT NULL),
nxt AS (SELECT m, t, v, lead(t) OVER (PARTITION BY m ORDER BY t) AS t2,
               lead(v) OVER (PARTITION BY m ORDER BY t) AS v2 FROM pts)
SELECT t AS time, m AS metric, v AS value, false AS interpolated FROM nxt
UNION ALL
SELECT g.tk AS time, m AS metric,
       v + (v2 - v) * (epoch_us(g.tk) - epoch_us(t)) / (epoch_us(t2) - epoch_us(t)) AS value,
       true AS interpolated
FROM nxt, LATERAL (SELECT unnest(generate_series(t + INTERVAL 1 MINUTE, t2 - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS tk) g
WHERE t2 IS NOT NULL AND t2 > t + INTERVAL 1 MINUTE
"""


def bridge_gaps(spark: SparkSession, tables_dir: str, step: str = "1 minute") -> DataFrame:
    """The price series with missing minutes between observed points filled linearly."""
    return sr.bridge_gaps(sr.price_series(_current(spark, tables_dir)), step)


ALERT_FEED_SQL = f"""{_CUR}
SELECT window_start AS time, symbol AS metric, average_price AS value FROM cur
WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
ORDER BY time DESC, metric ASC
"""


def alert_feed(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END,
               only_anomalies: bool = False) -> DataFrame:
    """Average price of every current bar in a range, newest first; optionally flagged bars only."""
    bars = bs.current_bars_in_range(_store(spark, tables_dir), start, end)
    return sm.alert_feed(bars, start, end, only_anomalies)


PRICE_SUMMARY_SQL = f"""{_CUR}
SELECT symbol, arg_max_null(average_price, window_start) AS last_value,
       max(average_price) AS max_value, min(average_price) AS min_value
FROM cur WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
GROUP BY symbol
"""


def price_summary(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per symbol over a range: last, highest and lowest average price."""
    return sm.price_summary(bs.current_bars_in_range(_store(spark, tables_dir), start, end))


VOLUME_SUMMARY_SQL = f"""{_CUR}
SELECT symbol, sum(total_volume) AS total_volume
FROM cur WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
GROUP BY symbol
"""


def volume_summary(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per symbol over a range: total traded volume."""
    return sm.volume_summary(bs.current_bars_in_range(_store(spark, tables_dir), start, end))


SWING_SUMMARY_SQL = f"""{_CUR}
SELECT symbol, max(price_swing_pct) AS max_swing
FROM cur WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
GROUP BY symbol
"""


def swing_summary(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per symbol over a range: largest swing percent."""
    return sm.swing_summary(bs.current_bars_in_range(_store(spark, tables_dir), start, end))


BAR_COUNT_SQL = "SELECT count(*) AS bars FROM (SELECT DISTINCT window_start, symbol FROM bar_store)"


def bar_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bars currently stored (distinct keys)."""
    return sm.current_key_count(_store(spark, tables_dir))


ANOMALY_COUNT_SQL = f"{_CUR} SELECT count(*) FILTER (WHERE is_anomaly) AS anomalies FROM cur"


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current bars flagged as anomalies."""
    return sm.anomaly_count(_current(spark, tables_dir))


ANOMALY_LIST_SQL = f"""{_CUR}
SELECT window_start, symbol, price_swing_pct, high_price, low_price FROM cur WHERE is_anomaly
"""


def anomaly_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current flagged bar with window start, symbol, swing, high and low."""
    return sm.anomaly_list(_current(spark, tables_dir))


LATEST_BARS_SQL = f"""{_CUR}
SELECT window_start, symbol, average_price, total_volume, price_swing_pct, is_anomaly
FROM cur ORDER BY window_start DESC, symbol ASC LIMIT 20
"""


def latest_bars(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent current bars with six report columns, newest first."""
    return sm.latest_bars(_current(spark, tables_dir), n)


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars as fixed-format report text."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return sm.format_report(_current(spark, tables_dir), tz)


def _utc_wall_clock(col: str, session_time_zone: str):
    """A timestamp shifted so that formatting it in the session time zone prints UTC."""
    if session_time_zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.col(col)
    return F.to_utc_timestamp(F.col(col), session_time_zone)


def terminal_report(spark: SparkSession, tables_dir: str, sample: int = 20) -> DataFrame:
    """The terminal check of stored bars as one text table.

    ``section`` is ``total`` (one line with the number of bars), ``latest`` (the
    ``sample`` newest bars with six columns) or ``anomaly`` (every flagged bar with
    swing, high and low); ``line`` is the printed text and ``position`` orders lines
    within a section.
    """
    store = _store(spark, tables_dir)
    current = bs.current_bars(store)
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    total = sm.current_key_count(store).select(
        F.lit("total").alias("section"), F.lit(0).alias("position"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("string").alias("symbol"),
        F.format_string("%d bars total", F.col("bars")).alias("line"),
    )
    latest = sm.format_report(sm.latest_bars(current, sample), tz).select(
        F.lit("latest").alias("section"),
        F.row_number().over(Window.orderBy(F.col("window_start").desc(), F.col("symbol"))).alias("position"),
        "window_start", "symbol",
        F.concat_ws(" ", "window_text", "symbol", "price_text", "volume_text", "swing_text", "flag_text").alias("line"),
    )
    flagged = sm.anomaly_list(current)
    anomalies = flagged.select(
        F.lit("anomaly").alias("section"), F.lit(0).alias("position"), "window_start", "symbol",
        F.concat_ws(" ", F.col("symbol"), F.date_format(_utc_wall_clock("window_start", tz), "yyyy-MM-dd HH:mm:ss"),
                    F.concat(F.lit("swing="), F.coalesce(F.format_string("%.3f%%", "price_swing_pct"), F.lit("NULL"))),
                    F.concat(F.lit("high="), F.coalesce(F.col("high_price").cast("string"), F.lit("NULL"))),
                    F.concat(F.lit("low="), F.coalesce(F.col("low_price").cast("string"), F.lit("NULL")))).alias("line"),
    )
    return total.unionByName(latest).unionByName(anomalies)


CATEGORY_VOLUME_SQL = f"""{_CUR},
meta AS (SELECT symbol, CASE WHEN count(*) = 1 THEN any_value(category) END AS category
         FROM (SELECT DISTINCT symbol, asset_name, category FROM asset_metadata WHERE symbol IS NOT NULL)
         GROUP BY symbol)
SELECT time_bucket(INTERVAL 1 HOUR, cur.window_start) AS hour, meta.category,
       sum(total_volume) AS total_volume, count(*) AS bars, count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM cur LEFT JOIN meta ON cur.symbol = meta.symbol
GROUP BY ALL
"""


def category_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, bars and flagged bars per asset category (from the dimension)."""
    enriched = enrich_bars(_current(spark, tables_dir), read_table(spark, tables_dir, "asset_metadata"))
    return sm.category_volume(enriched)


# Over all bars of a category; of equally wide ones the first by time and symbol is named.
WIDEST_BARS = """
SELECT category, count(*) AS bars, count_if(is_anomaly) AS anomalies,
       min_by(symbol, struct(NOT isnan(price_swing_pct), -price_swing_pct, window_start, symbol)) FILTER (WHERE price_swing_pct IS NOT NULL) AS symbol,
       min_by(window_start, struct(NOT isnan(price_swing_pct), -price_swing_pct, window_start, symbol)) FILTER (WHERE price_swing_pct IS NOT NULL) AS window_start,
       max(price_swing_pct) AS price_swing_pct
FROM current_bars LEFT JOIN asset_metadata USING (symbol)
GROUP BY category
"""


def widest_bars_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset category: bars, flagged bars, and the bar with the widest price swing, by SQL over both tables."""
    bars = _current(spark, tables_dir).drop("asset_name", "category")
    dim = resolve_metadata(read_table(spark, tables_dir, "asset_metadata")).select("symbol", "category")
    return bars_sql(spark, bars, dim, WIDEST_BARS)


# Assets without a description, or with several that disagree, are left out.
MOST_VOLATILE_BARS = """
WITH described AS (
  SELECT symbol, first(asset_name) AS asset_name, first(category) AS category
  FROM (SELECT DISTINCT symbol, asset_name, category FROM asset_metadata) GROUP BY symbol HAVING count(*) = 1),
ranked AS (
  SELECT timestamp_seconds(floor(unix_seconds(b.window_start) / 3600) * 3600) AS hour, d.category, b.symbol, d.asset_name,
         b.window_start, b.price_swing_pct
  FROM current_bars b JOIN described d ON b.symbol = d.symbol WHERE b.price_swing_pct IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY hour, category ORDER BY price_swing_pct DESC, window_start, symbol) AS place FROM ranked)
SELECT hour, category, symbol, asset_name, window_start, price_swing_pct FROM placed WHERE place = 1
"""

BARS_SQL_REPORT_SQL = f"""{_CUR},
described AS (SELECT symbol, any_value(asset_name) AS asset_name, any_value(category) AS category
              FROM (SELECT DISTINCT symbol, asset_name, category FROM asset_metadata) GROUP BY symbol HAVING count(*) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, cur.window_start) AS hour, d.category, cur.symbol, d.asset_name, cur.window_start, price_swing_pct
FROM cur JOIN described d ON cur.symbol = d.symbol WHERE price_swing_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hour, d.category ORDER BY price_swing_pct DESC, cur.window_start, cur.symbol) = 1
"""


def bars_sql_report(spark: SparkSession, tables_dir: str, query: str = MOST_VOLATILE_BARS) -> DataFrame:
    """SQL over the current bars and the asset dimension, named ``current_bars`` and
    ``asset_metadata``; by default, the most volatile bar per hour and category."""
    return bars_sql(spark, _current(spark, tables_dir), read_table(spark, tables_dir, "asset_metadata"), query)


ENRICH_BARS_SQL = f"""{_CUR},
meta AS (SELECT symbol, CASE WHEN count(*) = 1 THEN any_value(asset_name) END AS asset_name,
                CASE WHEN count(*) = 1 THEN any_value(category) END AS category
         FROM (SELECT DISTINCT symbol, asset_name, category FROM asset_metadata WHERE symbol IS NOT NULL)
         GROUP BY symbol)
SELECT c.window_start, c.window_end, c.symbol, c.average_price, c.total_volume, c.high_price, c.low_price,
       c.price_swing_pct, c.is_anomaly, m.asset_name, m.category
FROM cur c LEFT JOIN meta m ON c.symbol = m.symbol
"""


def enrich_current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with asset name and category re-attached from the dimension."""
    return enrich_bars(_current(spark, tables_dir), read_table(spark, tables_dir, "asset_metadata"))


SYMBOL_DAY_SUMMARY_SQL = f"""{_CUR}
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, symbol, count(*) AS bars,
       count(*) FILTER (WHERE is_anomaly) AS anomalies, sum(total_volume) AS total_volume,
       max(high_price) AS day_high, min(low_price) AS day_low, max(price_swing_pct) AS max_swing,
       arg_min_null(average_price, window_start) AS first_average, arg_max_null(average_price, window_start) AS last_average
FROM cur GROUP BY ALL
"""


def symbol_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily digest per symbol: bars, anomalies, volume, price range, largest swing, first and last average."""
    return sm.symbol_day_summary(_current(spark, tables_dir))


ANOMALY_RATE_BY_CATEGORY_SQL = f"""{_CUR},
g AS (SELECT category, count(*) AS bars, count(*) FILTER (WHERE is_anomaly) AS anomalies,
             count(DISTINCT symbol) AS symbols FROM cur GROUP BY category)
SELECT category, bars, anomalies, anomalies::DOUBLE / bars AS rate, symbols,
       CAST(row_number() OVER (ORDER BY anomalies::DOUBLE / bars DESC, bars DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""


def anomaly_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current bars flagged per stored category, ranked."""
    return sm.anomaly_rate_by_category(_current(spark, tables_dir))


BAR_REVISION_REPORT_SQL = """
WITH per_batch AS (SELECT window_start, symbol, batch_id, max(total_volume) AS v
                   FROM bar_store GROUP BY ALL),
k AS (SELECT window_start, symbol, count(*) AS versions, max(batch_id) AS current_batch,
             arg_max_null(v, batch_id) AS current_volume, max(v) AS peak_volume
      FROM per_batch GROUP BY window_start, symbol)
SELECT * FROM k WHERE versions > 1 AND (current_volume IS NULL OR current_volume < peak_volume)
"""


def bar_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose current version is smaller than an earlier one (a restart overwrote them)."""
    return bs.bar_revision_report(_store(spark, tables_dir))


REPLAYED_BATCHES_SQL = """
WITH exact AS (SELECT batch_id, window_start, symbol, count(*) AS copies FROM bar_store GROUP BY ALL),
keys AS (SELECT batch_id, window_start, symbol, sum(copies) AS rows, count(*) AS variants
         FROM exact GROUP BY batch_id, window_start, symbol)
SELECT batch_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS keys, max(variants) = 1 AS consistent
FROM keys GROUP BY batch_id HAVING max(rows) > 1
"""


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches written more than once, and whether their copies agree."""
    return bs.replayed_batches(_store(spark, tables_dir))


def price_panel(spark: SparkSession, tables_dir: str, now: str = PANEL_NOW) -> DataFrame:
    """The price panel: 30 minutes of bridged price lines with last/max/min per symbol."""
    return panels.price_panel(_store(spark, tables_dir), now)


def volume_panel(spark: SparkSession, tables_dir: str, now: str = PANEL_NOW) -> DataFrame:
    """The volume panel: 30 minutes of volume per bar with each symbol's total."""
    return panels.volume_panel(_store(spark, tables_dir), now)


def swing_panel(spark: SparkSession, tables_dir: str, now: str = PANEL_NOW) -> DataFrame:
    """The swing panel: 30 minutes of bridged swing lines with bands and each symbol's maximum."""
    return panels.swing_panel(_store(spark, tables_dir), now)


def log_price_panel(spark: SparkSession, tables_dir: str, now: str = PANEL_NOW) -> DataFrame:
    """The log-scale price dashboard: 3 hours of bridged positive prices with their base-10 logarithm."""
    return panels.log_price_panel(_store(spark, tables_dir), now)


VOLUME_PANEL_SQL = f"""{_CUR},
r AS (SELECT window_start AS time, symbol AS metric, total_volume AS value FROM cur
      WHERE window_start BETWEEN TIMESTAMPTZ '{PANEL_NOW}+00' - INTERVAL 30 MINUTE AND TIMESTAMPTZ '{PANEL_NOW}+00')
SELECT time, metric, value, sum(value) OVER (PARTITION BY metric) AS symbol_total FROM r ORDER BY time, metric
"""


def _bridged_sql(value_expr: str, point_filter: str, span: str) -> str:
    """DuckDB SQL of bridged points of current bars in ``[now - span, now]``."""
    return f"""{_CUR},
r AS (SELECT * FROM cur WHERE window_start BETWEEN TIMESTAMPTZ '{PANEL_NOW}+00' - INTERVAL {span}
                                              AND TIMESTAMPTZ '{PANEL_NOW}+00'),
pts AS (SELECT window_start AS t, {value_expr} AS v, symbol AS m FROM r WHERE {point_filter}),
nxt AS (SELECT m, t, v, lead(t) OVER (PARTITION BY m ORDER BY t) AS t2,
               lead(v) OVER (PARTITION BY m ORDER BY t) AS v2 FROM pts),
lines AS (
  SELECT t AS time, m AS metric, v AS value, false AS interpolated FROM nxt
  UNION ALL
  SELECT g.tk, m, v + (v2 - v) * (epoch_us(g.tk) - epoch_us(t)) / (epoch_us(t2) - epoch_us(t)), true
  FROM nxt, LATERAL (SELECT unnest(generate_series(t + INTERVAL 1 MINUTE, t2 - INTERVAL 1 MICROSECOND,
                                                   INTERVAL 1 MINUTE)) AS tk) g
  WHERE t2 IS NOT NULL AND t2 > t + INTERVAL 1 MINUTE)"""


PRICE_PANEL_SQL = _bridged_sql("average_price", "average_price IS NOT NULL", "30 MINUTE") + """,
legend AS (SELECT symbol AS metric, arg_max_null(average_price, window_start) AS last_value,
                  max(average_price) AS max_value, min(average_price) AS min_value FROM r GROUP BY symbol)
SELECT l.time, l.metric, l.value, l.interpolated, g.last_value, g.max_value, g.min_value
FROM lines l LEFT JOIN legend g ON l.metric = g.metric ORDER BY l.time, l.metric
"""

SWING_PANEL_SQL = _bridged_sql("price_swing_pct", "price_swing_pct IS NOT NULL AND NOT isnan(price_swing_pct)",
                               "30 MINUTE") + """,
maxima AS (SELECT symbol AS metric, max(price_swing_pct) AS max_swing FROM r GROUP BY symbol)
SELECT l.time, l.metric, l.value, l.interpolated,
       CASE WHEN l.value >= 1.5 THEN 'red' WHEN l.value < 1.5 THEN 'green' END AS band, x.max_swing
FROM lines l LEFT JOIN maxima x ON l.metric = x.metric ORDER BY l.time, l.metric
"""

LOG_PRICE_PANEL_SQL = _bridged_sql("average_price", "average_price > 0", "3 HOUR") + """
SELECT time, metric, value, CASE WHEN isnan(value) THEN value WHEN value > 0 THEN log10(value) END AS log_value,
       interpolated
FROM lines ORDER BY time, metric
"""


BAR_GAP_REPORT_SQL = f"""{_CUR},
nxt AS (SELECT symbol, window_start AS t, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS t2
        FROM cur WHERE average_price IS NOT NULL)
SELECT symbol AS metric, t AS last_seen, t2 AS next_seen, t + INTERVAL 1 MINUTE AS first_missing,
       t + (CAST(ceil((epoch_us(t2) - epoch_us(t)) / 60000000.0) AS BIGINT) - 1) * INTERVAL 1 MINUTE AS last_missing,
       CAST(ceil((epoch_us(t2) - epoch_us(t)) / 60000000.0) AS BIGINT) - 1 AS missing_steps
FROM nxt WHERE t2 IS NOT NULL AND t2 > t + INTERVAL 1 MINUTE
"""


def bar_gap_report(spark: SparkSession, tables_dir: str, step: str = "1 minute") -> DataFrame:
    """Feed gaps per symbol: runs of minutes without a current bar (with a price)
    between two bars that have one, with their first and last missing minute."""
    return sr.feed_gaps(sr.price_series(_current(spark, tables_dir)), step)
