"""Document fingerprints: the smallest shingle hashes of a text.

The ``k`` smallest of evenly spread hashes are a random sample of a text's distinct
shingles. Two fingerprints merge to that of both texts together, and give estimates of
resemblance, containment and the number of distinct shingles, exact for up to ``k`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Estimates of resemblance have a standard error of at most 0.05 then.
SIZE = 100


def smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def fingerprint(text: Column, k: int = SIZE, words: int = 5) -> Column:
    """The ``k`` smallest hashes (array of longs) of a text's distinct runs of ``words`` words, in lower case.

    A text of fewer words, but not none, has one run; NULL and texts without words have none.
    """
    hashes = F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), lambda w: F.xxhash64(w))

    def of(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(words))))
        return F.when(F.size(h) == 0, F.array().cast("array<long>")).otherwise(smallest(F.array_distinct(runs), k))

    return F.element_at(F.transform(F.array(hashes), of), 1)  # the word hashes are bound, not computed at each use


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """Fingerprint of what two fingerprints describe together."""
    return smallest(F.array_union(a, b), k)


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    reach = (F.element_at(a, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text, 0 to 1; 1 if neither has any."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a, k), F.lit(1.0)))


def spelled(a: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, ident: str, columns: list[str], ranges: int, derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next_*`` columns from the row of the next lower id; after the lowest comes the highest.

    The rows are dealt to ranges of ids, and each range also gets the first row of the next.
    Rows without an id come last; rows of equal id are ordered by their content. ``derived``
    names further columns, computed once for each row, that also get a ``next_*`` column.
    """
    place = F.coalesce(F.col(ident), F.lit(-(1 << 63)))
    edges = docs.agg(F.percentile_approx(place, [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] or []
    edges = F.lit(sorted(set(edges))).cast("array<long>")
    dealt = docs.withColumns({"_place": place, "_tie": F.xxhash64(*columns), "_copied": F.lit(False)})
    dealt = dealt.withColumn("_range", F.size(F.filter(edges, lambda e: e <= F.col("_place"))))
    # one row for each range
    heads = dealt.groupBy("_range").agg(F.max("_place").alias("_place"))
    taker = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    copied = dealt.drop("_range").join(F.broadcast(heads.select("_place", taker.alias("_range"))), "_place").withColumn("_copied", F.lit(True))
    in_order = Window.partitionBy("_range").orderBy("_copied", F.desc("_place"), "_tie")
    derived = derived or {}
    following = [F.lead(c).over(in_order).alias(f"next_{c}") for c in [*columns, *derived]]
    return dealt.unionByName(copied).withColumns(derived).select("*", *following).where("not _copied").drop("_place", "_tie", "_copied", "_range")


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edited text has its last half replaced by the beginning of the next document, in
    falling order of ids. ``near_edited`` and ``near_next`` are estimated resemblances to
    the edited text and to the next document.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substr("next_text", F.lit(1), half))
    pairs = with_next(docs, "doc_id", ["text"], ranges, {"own": fingerprint(F.col("text"))}).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    return pairs.withColumn("edited_own", fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        spelled(F.col("own")).alias("fingerprint"),
        spelled(F.col("edited_own")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited_own")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
    )
