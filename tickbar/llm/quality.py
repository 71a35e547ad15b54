"""Quality classifier from trusted good texts and unlabelled web text.

No text has to be labelled bad: the unlabelled ones are a mix of good and bad, and the
share of good ones (the class prior) says how much of their risk the good ones account for.
The non-negative form of that estimate keeps the classifier from learning the good texts by
heart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import ALPHANUMERIC, BYTES, NOT_SPACE, hash_ranges, mix, per_row, split_words, utf8, with_text_columns

#: Texts of either kind that a fit looks at, at most.
SAMPLE = 20_000

#: Kinds of bytes whose shares of a text are features.
KINDS = {
    "capital": (BYTES >= 0x41) & (BYTES <= 0x5A),
    "small": (BYTES >= 0x61) & (BYTES <= 0x7A),
    "digit": (BYTES >= 0x30) & (BYTES <= 0x39),
    "foreign": BYTES >= 0x80,
    "space": ~NOT_SPACE,
    "line": BYTES == 0x0A,
    "stop": np.isin(BYTES, np.frombuffer(b".,;:", np.uint8)),
    "call": np.isin(BYTES, np.frombuffer(b"!?", np.uint8)),
    "markup": np.isin(BYTES, np.frombuffer(b"<>{}[]|=/\\", np.uint8)),
    "sign": np.isin(BYTES, np.frombuffer(b"#$%&*@^~_+", np.uint8)),
}


class QualityModel(NamedTuple):
    """A linear model over standardized features and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one stands alone


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of byte kinds, word lengths and repetition for each whole text, one row each; all 0 without text."""
    data, offsets = utf8(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = [per_row(flags[data], offsets) / size for flags in KINDS.values()]
    words = split_words(texts, NOT_SPACE)
    n = np.diff(words.rows)
    some = np.maximum(n, 1)
    hashes = hash_ranges(words.data, words.starts, words.ends)
    row = np.repeat(np.arange(len(n)), n)
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])])[: len(hashes)]
    first = np.zeros(len(hashes), bool)
    first[np.unique(mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = True
    distinct = per_row(first, words.rows)
    long = per_row(words.ends - words.starts > 20, words.rows) / some
    length = per_row(words.ends - words.starts, words.rows) / some
    repeated = per_row(same, words.rows) / some
    letters = np.concatenate([[0], np.cumsum(ALPHANUMERIC[words.data])])
    lone = per_row(letters[words.ends] == letters[words.starts], words.rows) / some  # words of signs alone
    # roots tell small shares apart; short texts repeat less, so distinct words are held against the length too
    roots = np.sqrt([shares[-1], shares[-2], shares[-3], repeated, lone])
    return np.column_stack([*shares, *roots, np.log1p(n), np.log1p(length), long, repeated, lone, distinct / some, np.log1p(distinct)])


def expand(features: np.ndarray, model: QualityModel) -> np.ndarray:
    x = np.clip((features - model.centre) / model.scale, -5, 5)
    return np.column_stack([x, x**2, np.ones(len(x))])


def fit_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimize the non-negative unbiased risk by gradient steps with momentum (Adam).

    The risk is ``prior`` times the loss of good texts taken as good, plus the loss of
    mixed texts taken as bad less ``prior`` times that of good ones. Where the difference
    falls below 0, the step goes the other way.
    """
    every = np.concatenate([good, mixed])
    model = QualityModel(every.mean(0), every.std(0) + 1e-6, np.zeros(2 * every.shape[1] + 1))
    good, mixed = expand(good, model), expand(mixed, model)
    weights, mean, square = model.weights.copy(), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, q = sigmoid(good @ weights), sigmoid(mixed @ weights)
        bad_risk = -np.log1p(-np.minimum(q, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        bad_slope = mixed.T @ q / len(q) - prior * (good.T @ p) / len(p)
        slope = -bad_slope if bad_risk < 0 else prior * (good.T @ (p - 1)) / len(p) + bad_slope
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model._replace(weights=weights)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the mixed ones, from the features of both.

    A fit of good against mixed texts ranks them. Above any score, the share of mixed texts
    is at least the prior times that of good ones, and it comes near that where hardly any
    bad text is left. The least ratio over all scores is taken, with an allowance for
    chance that keeps scores with few texts from deciding. Texts rank others than they were fitted on.
    """
    ratios = []
    for half in (0, 1):
        model = fit_risk(good[half::2], mixed[half::2], 0.5, steps=600)
        tops, everyone = (np.sort(expand(x[1 - half :: 2], model) @ model.weights) for x in (good, mixed))
        if not len(tops) or not len(everyone):
            return 0.5
        above = 1 - np.arange(len(tops)) / len(tops)
        mixed_above = 1 - np.searchsorted(everyone, tops) / len(everyone)
        chance = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(tops)) + 1 / np.sqrt(len(everyone)))
        best = np.argmin((mixed_above + chance) / above)
        ratios.append(mixed_above[best] / above[best])
    return float(np.clip(np.mean(ratios), 0.01, 0.99))


def draw_rows(rows: DataFrame, key: str, sample: int) -> DataFrame:
    """Up to about ``sample`` rows where ``good`` is true (``as_good``) and as many of all (``as_mixed``), drawn by a hash of ``key``."""
    n_good, n = rows.agg(F.count(F.when(F.col("good"), 1)), F.count("*")).first()
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(9)), 11) / float(1 << 53)
    flags = {"as_good": F.col("good") & (draw < sample / max(n_good, 1)), "as_mixed": draw >= 1 - sample / max(n, 1)}
    return rows.withColumns(flags).where("as_good or as_mixed")


def fit_drawn(drawn: DataFrame, prior: float | None) -> QualityModel:
    """Fit on drawn rows (``text``, ``as_good``, ``as_mixed``). Without good rows every text scores as the prior."""
    features = with_text_columns(
        drawn.select("text", "as_good", "as_mixed"), "text", "features array<double>",
        lambda: lambda texts: [pa.array(list(text_features(texts)), pa.list_(pa.float64()))], keep_text=False,
    ).toPandas()
    if not features["as_good"].any():
        prior = 0.5 if prior is None else prior
        width = text_features(pa.array([""])).shape[1]
        start = np.zeros(2 * width + 1)
        start[-1] = np.log(prior / (1 - prior))
        return QualityModel(np.zeros(width), np.ones(width), start)
    values = np.array(features["features"].tolist())
    as_good, as_mixed = (features[c].to_numpy(bool) for c in ("as_good", "as_mixed"))
    good, mixed = values[as_good], values[as_mixed if as_mixed.any() else as_good]
    return fit_risk(good, mixed, estimate_prior(good, mixed) if prior is None else prior)


def fit_quality(docs: DataFrame, good: str, text: str = "text", prior: float | None = None, sample: int = SAMPLE) -> QualityModel:
    """Fit on the rows of ``docs`` where ``good`` is true, and on all rows as unlabelled text.

    ``prior`` is the share of good texts among all; by default it is estimated. Up to about
    ``sample`` rows of each kind are drawn by a hash of the text.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(good), F.lit(False)).alias("good"))
    return fit_drawn(draw_rows(rows, "text", sample), prior)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``: the probability that a text is good. NULL is scored as the empty text.

    A column of ``docs`` named ``score`` is replaced.
    """
    centre, scale, weights = model

    def start():
        own = QualityModel(centre, scale, weights)
        return lambda texts: [pa.array(1 / (1 + np.exp(-np.clip(expand(text_features(texts), own) @ weights, -30, 30))))]

    return with_text_columns(docs, text, "score double", start, keep_text)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on documents whose label (``doc_id``, ``quality``) is 1, and on all others as unlabelled text.

    One id in three is left out: those whose CRC-32, as text, leaves 1 when divided by 3.
    Rows are drawn by their ids, and only the texts of the drawn ones, a bounded number, are joined.
    """
    taught = lambda rows: rows.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    good = taught(labels).where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    ids = taught(docs).select("doc_id").distinct().join(good, "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    drawn = draw_rows(ids, "doc_id", sample).transform(saved)
    return fit_drawn(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), None)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, and whether its id was left out of the fit."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return with_quality(docs, model, keep_text=False).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
