"""Collocations: phrases whose words stand together more often than their parts explain.

Frequent phrases are found by partitioning (SON). The texts are divided into shards, and
each shard is mined completely at a support lowered by the number of shards: a phrase that
is frequent overall reaches it in some shard. What any shard finds is a candidate, and all
candidates are then counted exactly over all texts. Longer phrases are mined after the
pairs of words, as all pairs in them must be candidates too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbar.llm.bit_table import bit_table, listed
from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import BYTES, hash_ranges, mix, slices, split_words, take_ranges, utf8

#: Bytes that end a piece of text, which no phrase crosses, and those that end a word.
BREAKS = np.isin(BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
BLANKS = np.isin(BYTES, np.frombuffer(b" \t", np.uint8))

#: Fewer shards make for a higher support in each, and so for fewer candidates.
SHARDS = 3
#: Phrases that a task merges before it hands them on.
MERGED = 4 << 20
#: A candidate has two bits in the table, from the first bits of its hash and from those after these.
SECOND = np.uint64(9)

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Words of a slice of texts, and the hash of the phrase of each length that begins at each of them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # text of each word
    hashes: list[np.ndarray]  # hashes[k - 1][i]: k words from word i
    whole: list[np.ndarray]  # whether those k words lie in one piece of text


def phrases_of(part: pa.RecordBatch, longest: int) -> Phrases:
    texts = part.column("text")
    words = split_words(texts, ~(BREAKS | BLANKS))
    row = np.repeat(np.arange(part.num_rows), np.diff(words.rows))
    piece = np.cumsum(BREAKS[words.data], dtype=np.int32)[words.starts] + row
    names, at = utf8(part.column("lang"))
    own = mix(hash_ranges(words.data, words.starts, words.ends) ^ (hash_ranges(names, at[:-1], at[1:]) * _ODD)[row])
    hashes, whole = [own], [np.ones(len(own), bool)]
    for k in range(1, longest):
        n = max(len(own) - k, 0)
        hashes.append(mix(hashes[-1][:n] * _ODD + own[k : k + n]))
        whole.append(piece[:n] == piece[k : k + n])
    return Phrases(words.data, words.starts, words.ends, row, hashes, whole)


def candidates_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each phrase may be a candidate; few others pass, even where many bits are set."""
    found = listed(table, hashes)
    found[found] = listed(table, hashes[found] << SECOND)
    return found


def in_blocks(hashes: np.ndarray, bits: int, most: int) -> pa.RecordBatch:
    """Distinct hashes and how often each occurs (``most`` at most), in one row for each value of their first ``bits``.

    Of each hash only the next 32 bits are kept, so a phrase takes about five bytes.
    """
    own, n = np.unique(hashes >> np.uint64(32 - bits), return_counts=True)
    edges = np.unique(np.searchsorted(own, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32)))
    binary = lambda values: pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
    block = (own[edges[:-1]] >> np.uint64(32)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(block), binary(own.astype(np.uint32)), binary(np.minimum(n, most).astype(np.min_scalar_type(most)))], names=["block", "phrases", "n"])


def grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and how often it occurs. Very rarely a hash has two places, which share its count."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    return order[first], np.diff(first, append=len(hashes))


def frequent_somewhere(docs: DataFrame, lengths: range, support: int, shards: int, known=None) -> np.ndarray:
    """The table of all phrases of the given lengths that reach the lowered support in some shard.

    A phrase that is in it only by its hash is counted in vain, and dropped by its exact count.
    With the broadcast table ``known``, only phrases are mined whose pairs of words are all in it.
    Hashes are handed on in blocks, whose number grows with the session's shuffle partitions.
    """
    least = -(-support // shards)
    bits = min(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length(), 4), 20)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        blocks = in_blocks(np.concatenate(found), bits, least)
        return blocks.append_column("shard", pa.array(np.full(blocks.num_rows, TaskContext.get().partitionId() % shards, np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                own = phrases_of(part, lengths[-1])
                pairs = candidates_in(known.value, own.hashes[1]) if known else None
                for k in lengths:
                    taken = own.whole[k - 1]
                    for i in range(k - 1) if known else ():
                        taken = taken & pairs[i : i + len(taken)]
                    found.append(own.hashes[k - 1][taken])
                    held += len(found[-1])
                if held > MERGED:
                    yield packed(found)
                    found, held = [], 0
        if held:
            yield packed(found)

    def mine(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind).astype(np.uint64)
        each = np.sort(joined("phrases", np.uint32) << np.uint64(32) | joined("n", np.min_scalar_type(least)))
        hashes, n = each >> np.uint64(32), each & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        often = hashes[first][np.add.reduceat(n, first) >= least]
        often = (np.uint64(key[0].as_py() << 32) | often) << np.uint64(32 - bits)
        return pa.table({"phrase": np.concatenate([often, often << SECOND]).view(np.int64)})

    blocks = docs.mapInArrow(run, "block int, phrases binary, n binary, shard int")
    return bit_table(blocks.groupBy("block", "shard").applyInArrow(mine, "phrase long"), "phrase")


def frequent_phrases(docs: DataFrame, support: int = 30, longest: int = 4, shards: int = SHARDS, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs at least ``support`` times in its language.

    Columns ``lang``, ``phrase`` (words joined by a space), ``words`` (how many) and ``n``
    (occurrences, overlapping ones included). A row without a phrase holds the number of
    all words of the language in ``n``. A-Z are lower-cased; pieces end at ``. , ; : ! ?``
    and line breaks, words at spaces and tabs. NULL texts are empty, and a NULL language is
    ``und``. ``longest`` is at least 2.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    tables = [spark.sparkContext.broadcast(frequent_somewhere(docs, range(1, 3), support, shards))]
    if longest > 2:
        tables.append(spark.sparkContext.broadcast(frequent_somewhere(docs, range(3, longest + 1), support, shards, tables[0])))
    names = ["lang", "phrase", "words", "n"]

    def totals(own: Phrases, languages: pa.Array) -> pa.RecordBatch:
        total = pa.table({"lang": languages, "n": np.bincount(own.row, minlength=len(languages))}).group_by("lang").aggregate([("n", "sum")])
        return pa.RecordBatch.from_arrays([total["lang"].combine_chunks(), pa.nulls(len(total), pa.string()), pa.array(np.zeros(len(total), np.int32)), total["n_sum"].combine_chunks().cast(pa.int64())], names=names)

    def counted_in(own: Phrases, languages: pa.Array) -> Iterator[pa.RecordBatch]:
        likely = np.ones(len(own.row), bool)
        for k in range(1, longest + 1):
            # both parts of one word less must be candidates, too
            at = np.flatnonzero(own.whole[k - 1] & (likely[:-1] & likely[1:] if k > 1 else likely))
            at = at[candidates_in(tables[k > 2].value, own.hashes[k - 1][at])]
            likely = np.zeros(len(own.whole[k - 1]), bool)
            likely[at] = True
            first, n = grouped(own.hashes[k - 1][at])
            first = at[first]
            word = (first[:, None] + np.arange(k)).ravel()
            each = pa.LargeListArray.from_arrays(np.arange(len(first) + 1) * k, take_ranges(own.data, own.starts[word], own.ends[word]))
            phrase = pc.binary_join(each, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(own.row[first])), phrase, pa.array(np.full(len(n), k, np.int32)), pa.array(n)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own, languages = phrases_of(part, longest), part.column("lang")
                yield totals(own, languages)
                yield from counted_in(own, languages)

    counted = docs.mapInArrow(run, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support))


def collocations(phrases: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of each language among ``frequent_phrases``.

    A phrase of ``a`` occurrences is cut in two where that makes its ``score`` least:
    ``2000000 * a / (l + r)``, rounded down, with ``l`` and ``r`` occurrences of its parts. Phrases that
    lie in a longer one at least ``covered`` per cent as frequent are left out. Ranked by
    score, then ``a`` (both falling), then the phrase; ``n`` counts the words of the language.
    """
    phrases = phrases.transform(saved)
    known = phrases.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    own = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(own, start, length), " ")

    cut = known.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").alias("score")
    cuts = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"))
    covers = known.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    strong = weakest.join(covers, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))"))

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    first = strong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = phrases.where("words = 0").select("lang", "n")
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocation_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in each language of the documents."""
    return collocations(frequent_phrases(spark.read.parquet(f"{tables}/documents.parquet")))
