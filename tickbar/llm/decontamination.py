"""Benchmark decontamination: find test items inside training documents.

The benchmark's n-grams of normalized words form a hash set that every task holds. Windows
of a document that are in the set are compared word for word, and the hit stretches, or
whole documents, can then be removed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import ALPHANUMERIC, Words, hash_ranges, shingles, split_words, utf8, with_text_columns

#: Benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
PART_BYTES = 16 << 20

HITS = "array<struct<first:int, last:int, start:int, end:int>>"


class Ngrams(NamedTuple):
    """Distinct n-grams of a benchmark, sorted by hash; ``words`` holds the items' words."""

    hashes: np.ndarray
    first: np.ndarray  # word at which each n-gram begins
    length: np.ndarray
    rows: np.ndarray  # n-gram ``k`` occurs in the items ``item[rows[k]:rows[k + 1]]``
    item: np.ndarray  # places in ``items``, -1 for an item without an id
    items: np.ndarray  # distinct item ids as text, sorted
    words: Words


def spell(words: Words, first: int, length: int) -> bytes:
    """Consecutive words, joined by spaces."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first : first + length], words.ends[first : first + length], strict=True))


def index_ngrams(items: pa.Table, size: int) -> Ngrams:
    """All runs of ``size`` words of the items (``item``, ``text``); a shorter item is one n-gram."""
    words = split_words(items.column("text"), ALPHANUMERIC)
    hashes, begin = shingles(hash_ranges(words.data, words.starts, words.ends), words.rows, size)
    item = np.repeat(np.arange(items.num_rows), np.diff(begin))
    first = np.arange(len(hashes)) + (words.rows[:-1] - begin[:-1])[item]
    length = np.minimum(np.diff(words.rows)[item], size)
    order = np.argsort(hashes, kind="stable")
    hashes, first, length, item = hashes[order], first[order], length[order], item[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    for k in np.flatnonzero(~new).tolist():  # equal hashes of different words stay apart
        new[k] = spell(words, first[k - 1], length[k - 1]) != spell(words, first[k], length[k])
    own = np.flatnonzero(new)
    ids = items.column("item").to_pylist()
    names = sorted({i for i in ids if i is not None})
    place = {name: k for k, name in enumerate(names)}
    of_row = np.array([place.get(i, -1) for i in ids], np.int64)
    return Ngrams(hashes[own], first[own], length[own], np.append(own, len(hashes)), of_row[item], np.array(names, object), words)


def find_ngrams(words: Words, ngrams: Ngrams) -> dict[int, list[tuple[int, int, int]]]:
    """Verified hits of each text: (first word, words, index of the n-gram), by row."""
    hashes = hash_ranges(words.data, words.starts, words.ends)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for length in np.unique(ngrams.length):
        own = np.flatnonzero(ngrams.length == length)
        keys = ngrams.hashes[own]
        # texts shorter than the n-gram give one run of all their words, which hashes differently
        runs, begin = shingles(hashes, words.rows, int(length))
        at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
        row = np.searchsorted(begin, at, "right") - 1
        first = at - begin[row] + words.rows[row]
        left, right = np.searchsorted(keys, runs[at]), np.searchsorted(keys, runs[at], "right")
        for r, f, a, b in zip(row.tolist(), first.tolist(), left.tolist(), right.tolist(), strict=True):
            text = spell(words, f, int(length))
            found.setdefault(r, []).extend((f, int(length), int(k)) for k in own[a:b] if spell(ngrams.words, int(ngrams.first[k]), int(length)) == text)
    return found


def describe_hits(texts: pa.Array, ngrams: Ngrams) -> list[pa.Array]:
    """Words of each text, its hit stretches and the items they come from."""
    words = split_words(texts, ALPHANUMERIC)
    found = find_ngrams(words, ngrams)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if found else None
    offsets = utf8(texts)[1]
    hits: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[list[str]] = [[] for _ in range(len(texts))]
    holders: dict[tuple[int, ...], list[str]] = {}  # many texts hold the same passage

    def items_with(held: tuple[int, ...]) -> list[str]:
        if held not in holders:
            of = np.unique(np.concatenate([ngrams.item[ngrams.rows[k] : ngrams.rows[k + 1]] for k in held]))
            holders[held] = ngrams.items[of[of >= 0]].tolist()
        return holders[held]

    for row, own in found.items():
        if own:
            items[row] = items_with(tuple(sorted({k for _, _, k in own})))
        base, zero = int(words.rows[row]), points[offsets[row]]
        for first, length, _ in sorted(own):
            last = first + length - 1
            if hits[row] and first - base <= hits[row][-1]["last"] + 1:
                if last - base <= hits[row][-1]["last"]:
                    continue
            else:
                hits[row].append({"first": first - base, "start": int(points[words.starts[first]] - zero)})
            hits[row][-1] |= {"last": last - base, "end": int(points[words.ends[last]] - zero)}
    range_of = pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")]))
    return [pa.array(np.diff(words.rows), pa.int64()), pa.array(hits, range_of), pa.array(items, pa.list_(pa.string()))]


def hit_finder(spark: SparkSession, ngrams: Ngrams) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    """``describe_hits`` for tasks, which read the n-grams from a broadcast of plain arrays."""
    sent = spark.sparkContext.broadcast((tuple(ngrams.words), *ngrams[:-1]))

    def start():
        words, *arrays = sent.value
        own = Ngrams(*arrays, Words(*words))
        return lambda texts: describe_hits(texts, own)

    return start


def joined_hits(hits: Column) -> Column:
    """Hit stretches of several passes as one list in which none touch."""
    kind = "array<struct<first:int,last:int,start:int,end:int>>"

    def add(done: Column, x: Column) -> Column:
        top = F.element_at(done, -1)
        both = F.struct(top["first"], F.greatest(top["last"], x["last"]).alias("last"), top["start"], F.greatest(top["end"], x["end"]).alias("end"))
        touching = (F.size(done) > 0) & (x["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1)
        return F.when(touching, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(F.concat(done, F.array(x))).cast(kind)

    return F.aggregate(F.array_sort(hits), F.array().cast(kind), add)


def mark_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    keep_text: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with what they share with the benchmark.

    New columns: ``n_words``; ``hits``, the stretches of words inside any shared n-gram
    (``first`` and ``last`` word from 0, ``start`` and ``end`` in characters, end
    exclusive); ``items``, the ids of the items found, as sorted text.

    Words are lower-cased (A-Z) runs of digits, letters and non-ASCII characters. An n-gram
    is ``size`` consecutive words of an item; an item of fewer words is one n-gram, and one
    without words is never found. NULL and empty texts have no words. An item without an id
    is searched for but not listed. Columns of ``docs`` named like the new ones are replaced.

    Each task holds the n-grams of about ``part_bytes`` of benchmark text. A larger
    benchmark is searched for in several passes over the documents, each of which is
    written to the checkpoint folder before the next begins.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + total // part_bytes
    marked = docs
    for k in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)
        find = hit_finder(docs.sparkSession, index_ngrams(own.toArrow(), size))
        added = f"n_words long, hits {HITS}, items array<string>"
        if k:
            marked = marked.withColumnsRenamed({"hits": "hits_before", "items": "items_before"})
        marked = with_text_columns(marked, text, added, find, keep_text or k < parts - 1)
        if k:
            marked = marked.withColumns(
                {"hits": joined_hits(F.concat("hits_before", "hits")), "items": F.array_sort(F.array_union("items_before", "items"))}
            ).drop("hits_before", "items_before")
        if k < parts - 1:
            marked = marked.transform(saved)
    return marked


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no n-gram with the benchmark, with the columns of ``docs``."""
    return mark_benchmark_text(docs, benchmark, **options).where(F.size("hits") == 0).select(*docs.columns)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the shared stretches cut out of their texts; other texts stay as they are."""
    marked = mark_benchmark_text(docs, benchmark, text=text, **options)
    edges = F.concat(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))), F.transform("hits", lambda h: F.struct(h["start"], h["end"])))
    piece = lambda h, k: F.substr(F.col(text), h["end"] + 1, F.coalesce(F.try_element_at(edges, k + 2)["start"], F.length(text)) - h["end"])
    return marked.withColumn(text, F.when(F.size("hits") == 0, F.col(text)).otherwise(F.concat_ws("", F.transform(edges, piece)))).select(*docs.columns)


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the items found.

    ``items_sha256`` is the digest of the items' ids, sorted as text and joined by commas.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), keep_text=False)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
