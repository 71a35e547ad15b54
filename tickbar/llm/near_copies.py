"""Near copies: a Jaccard join on word shingles by parity sketches.

The shingles of a text are dealt by hash to the segments of a sketch, and each segment
holds the XOR of its shingles. A shingle that only one of two texts has changes one
segment, so differing segments never outnumber the symmetric difference of the sets.
Texts that are similar enough differ in fewer shingles than they have filled segments and
so agree in some segment, on which they are joined within bands of similar size. Pairs are
then tested with bit sketches, whose Hamming distance is a lower bound of the symmetric
difference, and at last with the sets themselves.

Short texts may have all their shingles in one segment. They are joined on single shingles
instead: of two similar sets, the parts with the least hashes have one in common.

A sketch keeps ``SEGMENTS`` segments. Texts of up to 3.5 times as many shingles have all
their segments in it. Of a longer text it is a random part, from which a pair at the
threshold is missed with a probability below one in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.bit_table import bit_table, listed
from tickbar.llm.components import component_roots
from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import NOT_SPACE, hash_ranges, mix, shingles, split_words, with_text_columns

SEGMENTS = 40
PER_SEGMENT = 3.5
#: Sets of up to so many shingles are joined on shingles, larger ones on segments.
SHORT = 40
BITS = 2048
#: All pairs are tested in buckets up to this size; larger ones go through representatives first.
SMALL_BUCKET = 16
#: Sets of a large bucket that are compared with as many others in one task.
BLOCK = 1000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words = split_words(texts, NOT_SPACE)
    hashes, begin = shingles(hash_ranges(words.data, words.starts, words.ends), words.rows, size)
    return [np.unique(hashes[a:b]) for a, b in zip(begin, begin[1:], strict=False)]


def set_id(own: np.ndarray) -> int | None:
    """A 64-bit name of a set; NULL for the empty one."""
    return int(np.bitwise_xor.reduce(mix(own + np.uint64(len(own)))).view(np.int64)) if len(own) else None


def segments(own: np.ndarray, threshold: float) -> np.ndarray:
    """Keys on which a sorted set is joined: its filled segments, under the schemes of its size band and the next.

    Two sets whose sizes allow the threshold lie in the same or neighbouring bands, and so
    share a scheme, which fixes the number of segments. A set that a short one can be similar
    to has its least shingles as keys: one more than it may lack in the other set.
    """
    needed = -(-round(100 * threshold) * len(own) // 100)
    found = [own[: len(own) - needed + 1]] if needed <= SHORT else []
    band = int(np.log(len(own)) / -np.log(threshold) + 1e-9)
    for scheme in (band, band + 1) if len(own) > SHORT else ():
        dealt = max(SEGMENTS, int(threshold**-scheme / PER_SEGMENT))
        at = (own >> np.uint64(32)) * np.uint64(dealt) >> np.uint64(32)
        inside = at < SEGMENTS
        at, values = at[inside].astype(np.int64), own[inside]  # in rising order, as the set is
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if len(first):
            found.append(mix(np.bitwise_xor.reduceat(values, first) + (at[first] + scheme * SEGMENTS).astype(np.uint64)))
    return np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)


def sketch_sets(docs: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """``docs`` without the text: ``n_shingles``, ``own`` (the set's name), ``bits`` and ``segments``."""

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, size)
            bits = [np.packbits((np.bincount((s & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1).astype(bool)).view(np.int64) for s in sets]
            keys = [segments(s, threshold) if len(s) else np.zeros(0, np.int64) for s in sets]
            longs = pa.list_(pa.int64())
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_id, sets), pa.int64()), pa.array(bits, longs), pa.array(keys, longs)]

        return compute

    return with_text_columns(docs, text, "n_shingles long, own long, bits array<long>, segments array<long>", start, keep_text=False)


def similar(n: Column, m: Column, shared: Column, threshold: float) -> Column:
    """Whether sets of ``n`` and ``m`` elements with ``shared`` common ones reach the threshold, in whole hundredths."""
    return 100 * shared >= round(100 * threshold) * (n + m - shared)


def tested(pairs: DataFrame, docs: DataFrame, sets: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """The pairs of set names (``a``, ``b``) whose sets are similar enough."""
    side = lambda k: sets.select(F.col("own").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}"))
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    n, m = F.col("n_a"), F.col("n_b")
    likely = (
        pairs.join(side("a"), "a").where("n_a > 0").join(side("b"), "b")
        .where(similar(n, m, F.least(n, m), threshold) & similar(n, m, F.floor((n + m - apart) / 2), threshold))
        .select("a", "b").transform(saved)
    )
    needed = likely.select(F.col("a").alias("own")).union(likely.select("b")).distinct().transform(saved)
    # tasks hand on only the sets that may be needed
    table = docs.sparkSession.sparkContext.broadcast(bit_table(needed, "own"))

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, size)
            names = [set_id(s) for s in sets]
            wanted = listed(table.value, np.array([k or 0 for k in names], np.int64).view(np.uint64))
            sets = [s.view(np.int64) if k else None for s, k in zip(sets, wanted, strict=True)]
            return [pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))]

        return compute

    whole = with_text_columns(docs.select(text), text, "own long, elements array<long>", start, keep_text=False)
    whole = whole.where("elements is not null").join(needed, "own", "left_semi").groupBy("own").agg(F.first("elements").alias("elements"))
    side = lambda k: whole.select(F.col("own").alias(k), F.col("elements").alias(f"set_{k}"))
    a, b = F.col("set_a"), F.col("set_b")
    shared = F.size(F.array_intersect(a, b))
    return likely.join(side("a"), "a").join(side("b"), "b").where(similar(F.size(a), F.size(b), shared, threshold)).select("a", "b")


def likely_in_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) that bit sketches allow, of each bucket's sets outside its main component with all others.

    A bucket is cut into blocks of about ``BLOCK`` sets, and a task compares one block with
    another. Only likely pairs leave it, so a passage that many texts share makes no rows.
    """
    members = members.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).withColumn("own_block", F.pmod(F.xxhash64("own"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["segment", "own", "root", "n_shingles", "bits"]
    rest = members.where("root != main").select(*columns, F.col("own_block").alias("x"), every.alias("y"))
    others = members.select(*columns, every.alias("x"), F.col("own_block").alias("y"))
    rest, others = (side.toDF(*side.columns) for side in (rest, others))  # columns of their own, as both come from one table
    per_cent = round(100 * threshold)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((2, 0), np.int64)]
        if left.num_rows and right.num_rows:
            own, root, n = ([t.column(c).to_numpy() for t in (left, right)] for c in ("own", "root", "n_shingles"))
            bits = [pc.list_flatten(t.column("bits")).to_numpy().view(np.uint64).reshape(t.num_rows, -1) for t in (left, right)]
            for k in range(0, left.num_rows, 32):
                part = slice(k, k + 32)
                apart = np.bitwise_count(bits[0][part, None] ^ bits[1][None]).sum(2, dtype=np.int64)
                both = n[0][part, None] + n[1][None]
                shared = np.minimum((both - apart) // 2, np.minimum(n[0][part, None], n[1][None]))
                at = np.nonzero((100 * shared >= per_cent * (both - shared)) & (root[0][part, None] != root[1][None]))
                found.append(np.sort([own[0][part][at[0]], own[1][at[1]]], axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return rest.groupBy("segment", "x", "y").cogroup(others.groupBy("segment", "x", "y")).applyInArrow(compare, "a long, b long")


def link_sets(docs: DataFrame, sets: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """Root of each set that is linked with another (``node``, ``root``)."""
    keys = sets.select("own", F.explode("segments").alias("segment"))
    filled = keys.groupBy("segment").agg(F.count("*").alias("members")).where("members > 1")
    shared = keys.join(filled, "segment").transform(saved)

    small = shared.where(F.col("members") <= SMALL_BUCKET).select("segment", "own")
    other = small.select("segment", F.col("own").alias("b"))
    pairs = small.join(other, "segment").where("own < b").select(F.col("own").alias("a"), "b")

    # Large buckets are not joined: each set is tested with the bucket's first member, and
    # what that leaves apart is compared in blocks.
    large = shared.where(F.col("members") > SMALL_BUCKET).groupBy("own").agg(F.collect_list("segment").alias("segments")).transform(saved)
    each = large.select("own", F.explode("segments").alias("segment"))
    first = each.groupBy("segment").agg(F.min("own").alias("a"))
    stars = each.join(first, "segment").where("own != a").select("a", F.col("own").alias("b"))
    links = tested(pairs.union(stars).distinct(), docs, sets, text, size, threshold).transform(saved)
    roots = component_roots(links)

    apart = large.join(roots, large["own"] == roots["node"], "left").select("own", F.coalesce("root", "own").alias("root"), F.explode("segments").alias("segment"))
    sizes = apart.groupBy("segment", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("segment").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("parts")).where("parts > 1")
    # a set's buckets travel as one row until its sketch is there
    buckets = apart.join(main, "segment").groupBy("own", "root").agg(F.collect_list(F.struct("segment", "main", "members")).alias("buckets"))
    members = buckets.join(sets.select("own", "n_shingles", "bits"), "own").select("own", "root", "n_shingles", "bits", F.inline("buckets")).transform(saved)
    pairs = likely_in_blocks(members, threshold)
    more = tested(pairs.distinct(), docs, sets, text, size, threshold).transform(saved)
    return roots if more.isEmpty() else component_roots(links.union(more))


def near_copy_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.75) -> DataFrame:
    """One row for each document: its id, ``n_shingles``, and ``component_id``, the least id of its group.

    Words are runs without ASCII white space, A-Z in lower case. A document's set holds its
    distinct runs of ``size`` words, or all its words as one run if they are fewer. Two
    documents are linked if their sets' intersection is at least ``threshold`` of their
    union (in whole hundredths), and a group is what links connect. A document without
    words is a group of its own. NULL ids are never the least id.
    """
    sketched = sketch_sets(docs.select(ident, text), text, size, threshold).transform(saved)
    sets = sketched.where("own is not null").groupBy("own").agg(*(F.first(c).alias(c) for c in ("n_shingles", "bits", "segments"))).transform(saved)
    roots = link_sets(docs, sets, text, size, threshold)
    members = sketched.select(ident, "n_shingles", "own").join(roots, F.col("own") == F.col("node"), "left").withColumn("root", F.coalesce("root", "own"))
    least = members.groupBy("root").agg(F.min(ident).alias("_least")).where("root is not null")
    return members.join(least, "root", "left").select(ident, "n_shingles", F.when(F.col("root").isNull(), F.col(ident)).otherwise(F.col("_least")).alias("component_id"))


def without_near_copies(docs: DataFrame, ident: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.75) -> DataFrame:
    """The document with the least id of each group of near copies, with the columns of ``docs``.

    Documents without an id or without words stay. Of rows that repeat an id and its text one stays.
    """
    groups = near_copy_groups(docs, ident, text, size, threshold).transform(saved)
    kept = docs.join(groups.where(F.col(ident) != F.col("component_id")).select(ident).distinct(), ident, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col(ident).isNotNull()).groupBy(ident).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([ident, text])


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document under links of 0.75 or more between sets of five-word shingles."""
    return near_copy_groups(spark.read.parquet(f"{tables}/documents.parquet"))
