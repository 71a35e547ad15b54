"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

Words that differ by one letter have letter counts whose squared distance is 1 (a letter
more) or 2 (another letter). Matrix products of blocks of such counts give all distances of
two blocks at once. A word is only held against blocks that can have such a neighbour: the
letters are dealt to ``KINDS`` kinds, and a block holds words with the same number of letters
of each kind, of which an edit changes one by one, or two by one each way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import LETTERS, LOWER, hash_ranges, slices, take_ranges, utf8

KINDS = 5
#: Words of one block, and of its neighbours, that a task compares at a time.
BLOCK = 4096

#: First byte of U+00C0 to U+00FF in UTF-8; the second byte tells them apart.
ACCENTED = 0xC3

CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, (CRC_TABLE >> 1) ^ np.uint32(0xEDB88320), CRC_TABLE >> 1).astype(np.uint32)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF: lower-cased (A-Z only) bytes, starts, ends, and where each text's runs begin."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    inside = LETTERS[data] | (data == ACCENTED)
    inside[1:] |= data[:-1] == ACCENTED
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edge[-1] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    filled = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[filled], ends[filled]
    return data, starts, ends, np.searchsorted(starts, offsets)


def crc_of(prefixes: list[bytes], rows: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range of ``data`` behind the prefix of its row, a byte of every range at a time."""

    def step(crc: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return CRC_TABLE[(crc ^ byte) & 0xFF] ^ (crc >> np.uint32(8))

    before = np.full(len(prefixes), 0xFFFFFFFF, np.uint32)
    text, to = np.frombuffer(b"".join(prefixes), np.uint8), np.cumsum([0, *map(len, prefixes)])
    for data_, at, end, crc in ((text, to[:-1], to[1:], before), (data, starts, ends, None)):
        crc = before[rows] if crc is None else crc
        left = np.flatnonzero(at < end)
        at = at[left]
        while len(left):
            crc[left] = step(crc[left], data_[at])
            more = at + 1 < end[left]
            left, at = left[more], at[more] + 1
    return crc ^ np.uint32(0xFFFFFFFF)


def word_counts(docs: DataFrame, ident: str = "doc_id", text: str = "text", noise: int | None = None, letters: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``letters`` letters occurs in partial counts.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. With
    ``noise``, a letter is lost from about one in so many words: if the CRC-32 of
    ``<id>:<word>`` is a multiple of ``noise``, the letter at its remainder by the length.
    """

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, ends, rows = letter_runs(part.column(text))
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        hashes = hash_ranges(data, starts, ends)
        _, first, n = np.unique(hashes * np.uint64(2 * len(rows) + 1) + row.astype(np.uint64), return_index=True, return_counts=True)
        starts, ends, row, hashes = starts[first], ends[first], row[first], hashes[first]
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        length = lead[ends] - lead[starts]
        lost, changed = np.zeros(len(n), bool), []
        if noise:
            names = ["" if x is None else str(x) for x in part.column(ident).to_pylist()]
            crc = crc_of([f"{x}:".encode() for x in names], row, data, starts, ends)
            lost = crc % noise == 0
            for k in np.flatnonzero(lost):
                word = data[starts[k] : ends[k]].tobytes().decode()
                at = int(crc[k]) % len(word)
                changed.append(word[:at] + word[at + 1 :])
        kept = ~lost & (length >= letters)
        _, one, of = np.unique(hashes[kept], return_index=True, return_inverse=True)
        words = take_ranges(data, starts[kept][one], ends[kept][one])
        pairs = [(w, int(k)) for w, k in zip(changed, n[lost], strict=True) if len(w) >= letters]
        words = pa.concat_arrays([words, pa.array([w for w, _ in pairs], pa.large_string())]).cast(pa.string())
        counts = np.concatenate([np.bincount(of, n[kept], len(one)), [k for _, k in pairs]]).astype(np.int64)
        return pa.RecordBatch.from_arrays([words, pa.array(counts)], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 8 << 20):
                yield count(part)

    return docs.select(*dict.fromkeys([ident, text])).mapInArrow(run, "word string, n long")


def kinds_of(words: pa.Array) -> np.ndarray:
    """How many letters of each kind a word has, one row for each word."""
    points, row = code_points(words)
    return np.bincount(row * KINDS + points % KINDS, minlength=len(words) * KINDS).reshape(-1, KINDS)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the number of the word of each."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    return points, np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy(zero_copy_only=False))


def with_blocks(words: DataFrame) -> DataFrame:
    """A row for each block that a word is compared in: ``home`` is true in its own block.

    The other blocks are those of words with a letter less, and of those with one letter
    replaced by a letter of a later kind, so that each two blocks meet once.
    """
    unit = np.eye(KINDS, dtype=np.int64)
    moves = np.array([0 * unit[0], *-unit, *(unit[b] - unit[a] for a in range(KINDS) for b in range(a + 1, KINDS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = kinds_of(batch.column("word"))[:, None] + moves[None]
            row, move = np.nonzero((blocks >= 0).all(2))
            keys = blocks[row, move]
            names = pa.array([x.tobytes() for x in keys.astype("<i4")], pa.binary())
            for home in (True, False):  # a word is also a neighbour to the other words of its own block
                at = np.flatnonzero(move == 0) if home else np.arange(len(row))
                taken = batch.take(pa.array(row[at]))
                yield pa.RecordBatch.from_arrays([names.take(pa.array(at)), pa.array(np.full(len(at), home)), *taken.columns], names=["block", "home", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "block binary, home boolean, word string, n long")


def one_edit(points: list[np.ndarray], begin: list[np.ndarray], length: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a`` of the first side becomes word ``b`` of the second by one letter replaced or added."""
    n, extra = length[0][a], length[1][b] - length[0][a]
    same = np.ones(len(a), bool)  # as far as compared from the front
    front, back = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for common, sign in ((front, 1), (back, -1)):
        same = np.arange(len(a))
        k = 0
        while len(same := same[n[same] > k]):
            x = begin[0][a[same]] + (k if sign > 0 else n[same] - 1 - k)
            y = begin[1][b[same]] + (k if sign > 0 else n[same] + extra[same] - 1 - k)
            same = same[points[0][x] == points[1][y]]
            common[same] += 1
            k += 1
    return np.where(extra == 0, front + back == n - 1, front + back >= n)


def near_words(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each word with a near one on the other side: how many (``n_near``), and the most frequent (``form``, ``form_n``).

    Each pair of the same block occurs twice among the pairs and is counted once for each word.
    """
    sides = [pa.concat_arrays([pa.array([], pa.string()), *t.column("word").chunks]) for t in (left, right)]
    n = [t.column("n").to_numpy() for t in (left, right)]
    flat = [code_points(s) for s in sides]
    points, length = [f[0] for f in flat], [np.bincount(f[1], minlength=len(s)) for f, s in zip(flat, sides, strict=True)]
    begin = [np.cumsum(x) - x for x in length]
    used = np.unique(np.concatenate(points))
    exact = np.float32 if max(int(x.max(initial=0)) for x in length) < 1000 else np.float64
    counts = [np.bincount(f[1] * len(used) + np.searchsorted(used, f[0]), minlength=len(s) * len(used)).reshape(len(s), -1).astype(exact) for f, s in zip(flat, sides, strict=True)]
    square = [(c**2).sum(1) for c in counts]
    found = [np.zeros((2, 0), np.int64)]
    for k in range(0, len(sides[0]), 512):
        part = slice(k, k + 512)
        apart = square[0][part, None] + square[1][None] - 2 * (counts[0][part] @ counts[1].T)
        a, b = np.nonzero((apart <= 2) & (apart > 0))
        a += k
        near = one_edit(points, begin, length, a, b)
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    own = left.column("block").to_pylist()[0] if left.num_rows else b""
    # a pair within the block is found from both ends; the right side only counts words of other blocks
    foreign = (kinds_of(sides[1]).astype("<i4") != np.frombuffer(own, "<i4")).any(1) if len(own) and len(sides[1]) else np.ones(len(sides[1]), bool)
    results = []
    for side, other, x, y in ((0, 1, a, b), (1, 0, b[foreign[b]], a[foreign[b]])):
        # code-point order is byte order here
        rank = np.empty(len(sides[other]), np.int64)
        rank[pc.sort_indices(sides[other]).to_numpy()] = np.arange(len(sides[other]))
        order = np.lexsort((rank[y], -n[other][y], x))
        x, y = x[order], y[order]
        first = np.flatnonzero(np.diff(x, prepend=-1))
        near = np.diff([*first, len(x)])
        results.append(pa.table({"word": sides[side].take(pa.array(x[first])), "n_near": near.astype(np.int64), "form": sides[other].take(pa.array(y[first])), "form_n": n[other][y[first]]}))
    return pa.concat_tables(results)


def nearest_forms(words: DataFrame) -> DataFrame:
    """Words with near ones: ``word``, ``n_near``, and the most frequent near word with its count (``form``, ``form_n``).

    Blocks of more than ``BLOCK`` words are compared in parts, so a task holds a bounded number.
    """
    placed = with_blocks(words)
    sizes = placed.groupBy("block").agg(*(F.ceil(F.count(F.when(F.col("home") == side, 1)) / BLOCK).cast("int").alias(name) for side, name in ((True, "homes"), (False, "guests")))).where("homes > 0")
    placed = placed.join(sizes, "block")
    part = lambda count: F.pmod(F.xxhash64("word"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["block", "word", "n"]
    left = placed.where("home").select(*columns, part("homes").alias("x"), every("guests").alias("y"))
    right = placed.where("not home").select(*columns, every("homes").alias("x"), part("guests").alias("y"))
    near = left.groupBy("block", "x", "y").cogroup(right.toDF(*right.columns).groupBy("block", "x", "y")).applyInArrow(near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``words`` (distinct ``word`` and its count ``n``) with their forms.

    Two words are near if they differ by exactly one letter added, lost or replaced
    (``n_near`` counts them). The ``form`` of a word is its most frequent near word, of
    equal ones the first in code-point order, if it occurs at least ``ratio`` times as often; else
    NULL, as is ``form_n``, its count. ``root`` is where the forms lead in the end: the word
    itself if it has none. ``ratio`` must be at least 2. A table without words gives none.
    """
    near = nearest_forms(words)
    kept = F.col("form_n") >= ratio * F.col("n")
    words = words.join(near, "word", "left").select(
        "word", "n", F.when(kept, F.col("form")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(kept, F.col("form_n")).alias("form_n"),
    ).transform(saved)
    # each round doubles the steps that a word has gone up
    up = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        beyond = up.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        up = up.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).transform(saved)
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    return words.join(up.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_report(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents that occur at least 3 times.

    One in 97 words first loses a letter, so that there are slips to find.
    """
    counts = word_counts(spark.read.parquet(f"{tables}/documents.parquet"), noise=97)
    words = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 3").transform(saved)
    return spelling_groups(words).select("word", "form", "root", "n", "n_near", "form_n")
