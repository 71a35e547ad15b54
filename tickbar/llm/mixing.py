"""Mix sources to target weights by repeating documents.

Each source has a mean repetition rate: its target share of the text over its present share.
A document's number of copies is drawn from the Poisson distribution with that mean, by
inverting it at a uniform number that is hashed from the document. The same document thus
has the same copies in every run, without any count kept between documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.storage import saved


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... until a 53-bit uniform number can't lie above it."""
    last = math.ceil(mean + 12 * math.sqrt(mean) + 25)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, last + 1)))])
    steps = np.cumsum(np.exp(np.arange(last + 1) * math.log(mean) - mean - logs)) if mean > 0 else np.ones(1)
    return [*steps[steps < 1 - 2.0**-53].tolist(), 1.0]


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Text bytes of each source, as ``source`` and ``size``; every document counts one byte more."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights that raise small sources: each one's size to a power between 0 (equal) and 1 (as is)."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    ident: str = "doc_id",
) -> DataFrame:
    """Copies of ``docs`` in random order, so that sources hold the text shares in ``weights``.

    ``weights`` has ``source`` and ``weight``, in any unit and one row for each source; it
    defaults to ``tempered_weights``. A source without a weight, or with one of 0, is left
    out. The result holds about ``epochs`` times the text of ``docs``. New column ``copy``
    numbers a document's copies from 0 and replaces a column of that name. NULL is a source
    like any other. Rows that agree in id and text are drawn alike.
    """
    sizes = source_sizes(docs, source, text).transform(saved)  # a row for each source; the texts are read for it once
    shares = tempered_weights(sizes) if weights is None else weights
    wanted = sizes.join(shares.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named"))).where("weight > 0")
    in_all, in_weights = sizes.agg(F.sum("size")).first()[0] or 0, wanted.agg(F.sum("weight")).first()[0] or 1
    rate = F.col("weight") / F.lit(float(in_weights)) * F.lit(in_all * epochs) / F.col("size")
    rates = wanted.select(F.col("source").cast("string").alias("_source"), rate.alias("rate"))

    def steps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"_source": part["_source"], "_steps": part["rate"].map(poisson_steps)})

    rates = rates.mapInPandas(steps, "_source string, _steps array<double>")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(ident), F.col(text)), 11) / float(1 << 53)
    copies = F.size(F.filter("_steps", lambda below: below <= F.col("_uniform")))
    kept = docs.drop("copy")
    return (
        kept.withColumn("_uniform", uniform)
        .join(rates, F.col(source).cast("string").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*kept.columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(ident), F.col("copy"), F.col(text)))
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, repeated so that each source's share of the text is tempered by a square root."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
