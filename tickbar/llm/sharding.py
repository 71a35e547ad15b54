"""Shards of near-equal size, with equal texts together.

A size-weighted sample of text hashes gives splitters at quantiles. Records are dealt to the
ranges between them, and each range is summed exactly. A text whose copies fill a range is
a range of its own: it is put whole into a shard with room for it, and divided only where
none has. All other records fill the shards in the order of their hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sampled keys for each range; ranges differ by about a quarter of their size then.
SAMPLES = 16
#: Parts of a range that holds more than twice its share.
PARTS = 16

ADDED = ("size", "shard", "slot")


def place_ranges(sums: pd.DataFrame, whole: np.ndarray, shards: int) -> pd.DataFrame:
    """Where each part of a range goes: the fixed ``shard``, or the bytes that ``fill`` shards before it.

    ``sums`` has ``range``, ``part`` and ``bytes``. The ranges in ``whole`` hold one text each; the
    largest come first, and each goes to the emptiest shard if it fits. ``room`` of the
    shards, what is left for the other records, is in the frame's attributes.
    """
    share = sums["bytes"].sum() / shards
    held, fixed = np.zeros(shards), {}
    own = sums[sums["range"].isin(whole)].groupby("range")["bytes"].sum().sort_values(ascending=False, kind="stable")
    for k, size in own.items():
        to = int(held.argmin())
        if held[to] + size <= share:
            held[to] += size
            fixed[k] = to
    placed = sums.assign(shard=sums["range"].map(fixed).fillna(-1).astype(int), whole=~sums["range"].isin(whole))
    filling = placed["bytes"].where(placed["shard"] < 0, 0)
    placed["fill"] = filling.cumsum() - filling
    placed.attrs["room"] = np.cumsum(share - held)
    return placed


def with_shards(docs: DataFrame, shards: int = 16, ident: str = "doc_id", text: str = "text", ranges: int | None = None, copies_apart: bool = False) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    ``size`` is the UTF-8 length of the text plus 1, so NULL and empty texts have 1. Equal
    texts share a shard, unless all of them together would overfill it. A shard's bytes
    differ from an equal share by less than a document or the copies of a text that fill no range.
    ``ranges`` defaults to four for each shuffle partition and 64 for each shard. Rows that
    agree in id and text are told apart by nothing and take neighbouring slots. An empty
    table has no shards. Columns of ``docs`` named like the new ones are replaced.

    With ``copies_apart``, records are dealt and ordered at random instead, by their place in
    ``docs``, so that repeats of a document meet by chance alone. ``docs`` must be read from files then.
    """
    spark = docs.sparkSession
    ranges = ranges or max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 64 * shards)
    keyed = docs.drop(*ADDED).withColumns(
        {
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
            "_major": F.xxhash64(F.monotonically_increasing_id() if copies_apart else F.col(text)),
            "_minor": F.xxhash64(F.col(ident), F.lit(1)),
        }
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    draw = F.shiftrightunsigned(F.xxhash64("_major", "_minor", F.lit(2)), 11) / float(1 << 53)
    sample = keyed.where(draw < F.col("size") * (SAMPLES * ranges / max(total, 1))).select("_major").toArrow()
    drawn = np.sort(sample.column("_major").to_numpy())
    quantiles, times = np.unique(drawn[np.arange(1, ranges) * len(drawn) // ranges] if len(drawn) else drawn, return_counts=True)
    common = quantiles[(times > 1) & (quantiles < np.iinfo(np.int64).max)]
    splitters = np.union1d(quantiles, common + 1)
    whole = np.searchsorted(splitters, common, "right")

    @F.pandas_udf("int")
    def range_of(major: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, major.to_numpy(), "right"))

    dealt = keyed.withColumn("_range", range_of("_major"))
    # the copies of a common text are divided for the work, and other ranges only between texts
    dealt = dealt.withColumn("_part", F.pmod(F.when(F.col("_range").isin(whole.tolist()), F.col("_minor")).otherwise(F.col("_major")), F.lit(PARTS)).cast("int"))
    sums = dealt.groupBy("_range", "_part").agg(F.sum("size").alias("bytes")).toPandas().rename(columns={"_range": "range", "_part": "part"})
    placed = place_ranges(sums.sort_values(["range", "part"], ignore_index=True), whole, shards)
    rows = [(int(r.range), int(r.part), k, int(r.fill), int(r.shard), bool(r.whole)) for k, r in enumerate(placed.itertuples())]
    cells = spark.createDataFrame(rows, "_range int, _part int, _cell int, _fill long, _fixed int, _whole boolean")

    # a text goes by the middle of its copies, a record of a divided text by its own
    order = Window.partitionBy("_cell").orderBy("_major", "_minor")
    upto = F.when(F.col("_whole"), F.sum("size").over(Window.partitionBy("_cell").orderBy("_major"))).otherwise(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.when(F.col("_whole"), F.sum("size").over(Window.partitionBy("_cell", "_major"))).otherwise(F.col("size"))
    middle = F.col("_fill") + upto - own / 2
    room = F.array(*map(F.lit, placed.attrs["room"][:-1].tolist())).cast("array<double>")
    filled = dealt.join(F.broadcast(cells), ["_range", "_part"]).withColumns({"_rank": F.row_number().over(order), "_middle": middle})
    filled = filled.withColumn("shard", F.when(F.col("_fixed") >= 0, F.col("_fixed")).otherwise(F.size(F.filter(room, lambda end: end <= F.col("_middle")))))

    pieces = filled.groupBy("shard", "_cell").agg(F.min("_rank").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("_rows")
    pieces = pieces.select("shard", "_cell", (before - F.col("_first")).alias("_shift"))
    return filled.join(F.broadcast(pieces), ["shard", "_cell"]).withColumn("slot", F.col("_rank") + F.col("_shift")).select(*keyed.drop("_major", "_minor").columns, "shard", "slot")


def shard_report(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document when all shards hold nearly the same bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return with_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
