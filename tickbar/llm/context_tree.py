"""Context-tree weighting: how many digits of probability a text costs, given other texts.

Every byte is eight binary decisions. Each decision is estimated (Krichevsky-Trofimov) in
the contexts of the 0, 1, ... ``DEPTH`` bytes before it, and the tree weights the estimates
by how well each has coded the training texts. All of it follows from counts of byte
strings of length ``DEPTH`` + 1, which Spark gathers from the whole corpus.

Texts are scored in blocks. A block asks for the byte strings and words that it holds, so no
task ever needs the model as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbar.llm.storage import saved
from tickbar.llm.text_arrays import LOWER, NOT_SPACE, hash_ranges, per_row, slices, utf8

DEPTH = 5
#: Text of one block, in bytes.
BLOCK_BYTES = 16 << 20
#: Text that is turned into keys at a time; a key takes eight bytes for one of text.
KEYED_BYTES = 1 << 20
#: Distinct keys that a counting task gathers before it passes them on.
GATHERED = 1 << 20
#: Strings that are weighed at a time, rounded up to whole two-byte contexts.
WEIGHED = 1 << 18

WORD = np.uint64(1 << 63)  # set in keys of words, clear in those of byte strings
END = 2**64 - 1
LOG2 = np.log(2.0)

ADDED = "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all coded bytes with the row bounds, then keys of all tokens with theirs.

    A text is coded as its lower-case words, each followed by a space, and an end mark. A
    key holds the byte's context, nearest byte first, and the byte itself.
    """
    text = lambda x: pa.scalar(x, pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = utf8(pc.binary_join_element_wise(texts, text(" " + "\n" * DEPTH), text("")))
    inside = NOT_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    after = np.concatenate([[False], inside[:-1]])
    ends = np.flatnonzero(after & ~inside)  # each word has white space behind it
    keep = inside | after
    marks = (offsets[1:, None] - np.arange(1, DEPTH + 1)).ravel()
    keep[marks] = True
    data = np.where(inside, LOWER[data], np.uint8(0x20))
    data[marks] = 0x0A
    rows = np.searchsorted(starts, offsets)
    tokens = np.insert(hash_ranges(data, starts, ends) | WORD, rows[1:], END)
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    stream = np.concatenate([np.full(DEPTH, 0x0A, np.uint8), data[keep]]).astype(np.uint64)
    keys = stream[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= stream[DEPTH - back : len(stream) - back] << np.uint64(8 * (DEPTH + 1 - back))
    scored = np.ones(len(keys), bool)  # of the end marks only the first
    scored[(kept[1:, None] - np.arange(1, DEPTH)).ravel()] = False
    return keys[scored], kept - np.arange(len(kept)) * (DEPTH - 1), tokens, rows + np.arange(len(rows))


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of byte strings and words with their counts in texts to learn from; 0 for keys of other texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) > 0]))
        return keys[order][first], np.add.reduceat(n[order], first)

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in held.pop()], ["key", "n"])

    for batch in batches:
        for part in slices(batch, "text", KEYED_BYTES):
            for learn in (True, False):
                texts = part.column("text").filter(pc.equal(pc.fill_null(part.column("learn"), False), learn))
                if len(texts):
                    strings, _, tokens, _ = coded(texts)
                    for keys in (strings, tokens):
                        keys = np.sort(keys)
                        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                        held.append((keys[first], np.diff([*first, len(keys)]) * learn))
            if sum(len(k) for k, _ in held) > GATHERED:
                held[:] = [merged()]
                if len(held[0][0]) > GATHERED // 2:
                    yield out()
    if held:
        held[:] = [merged()]
        yield out()


def log_factorials(n: np.ndarray, half: bool) -> np.ndarray:
    """log Gamma(n + 1), or log Gamma(n + 1/2) if ``half``, for whole ``n``."""
    shift = 0.5 if half else 1.0
    table = np.concatenate([[0.5 * np.log(np.pi) if half else 0.0], np.log(np.arange(256) + shift)]).cumsum()
    x = np.maximum(n, 256) + shift
    return np.where(n <= 256, table[np.minimum(n, 256).astype(np.int64)], (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3))


def log_estimate(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to decisions with these counts."""
    return log_factorials(ones, True) + log_factorials(total - ones, True) - np.log(np.pi) - log_factorials(total, False)


def weigh(ones: np.ndarray, total: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of a node, and the share of its own estimate in it.

    ``below`` is the sum over the node's longer contexts.
    """
    own = log_estimate(ones, total)
    both = np.logaddexp(own, below) - LOG2
    return both, np.exp(own - LOG2 - both)


class Top:
    """The contexts of no and of one byte: up to 256 x 255 decisions, which all others meet in."""

    def __init__(self, nodes: pa.Table | None):
        self.ones, self.total, below = np.zeros((3, 256, 256))
        if nodes is not None:
            at = nodes.column("near").to_numpy(), nodes.column("decision").to_numpy()
            for side, name in ((self.ones, "ones"), (self.total, "total"), (below, "weighted")):
                side[at] = nodes.column(name).to_numpy()
        weighted, self.share = weigh(self.ones, self.total, below)
        self.all_ones, self.all_total = self.ones.sum(0), self.total.sum(0)
        self.all_share = weigh(self.all_ones, self.all_total, weighted.sum(0))[1]


def weigh_subtrees(keys: np.ndarray, n: np.ndarray, top: Top | None) -> tuple[np.ndarray, ...]:
    """The tree below contexts of two bytes, for all strings of some of those contexts.

    Without ``top``: per context's nearest byte and decision, the sums that ``Top`` needs.
    With it: log10 of the probability of each string's last byte.
    """
    byte, context = keys & np.uint64(255), keys >> np.uint64(8)
    score, nodes = np.zeros(len(keys)), []
    for bit in range(8):
        decision = (1 << bit) | (byte >> np.uint64(8 - bit)).astype(np.int64)
        one = ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)
        guess = seen = parents = weighted = None

        def mix(estimate, share, guess=None, seen=None):
            """A node's own estimate and that of its longer context, where that has been met."""
            return estimate if guess is None else np.where(seen, share * estimate + (1 - share) * guess, estimate)

        def estimate(ones, total, one=one):
            return np.where(one == 1, ones + 0.5, total - ones + 0.5) / (total + 1)

        for depth in range(DEPTH, 1, -1):
            node = ((context >> np.uint64(8 * (DEPTH - depth))) << np.uint64(8)) | decision.astype(np.uint64)
            node, of = np.unique(node, return_inverse=True)
            ones, total = np.bincount(of, n * one, len(node)), np.bincount(of, n, len(node))
            if depth == DEPTH:
                weighted, share = log_estimate(ones, total), np.ones(len(node))
            else:
                weighted, share = weigh(ones, total, np.bincount(np.searchsorted(node, parents), weighted, len(node)))
            guess, seen = mix(estimate(ones[of], total[of]), share[of], guess, seen), total[of] > 0
            parents = (node >> np.uint64(16) << np.uint64(8)) | (node & np.uint64(255))
        if top is None:
            nodes.append((parents.astype(np.int64), ones, total, weighted))
            continue
        near = (context >> np.uint64(8 * (DEPTH - 1))).astype(np.int64)
        ones, total = top.ones[near, decision], top.total[near, decision]
        guess = mix(estimate(ones, total), top.share[near, decision], guess, seen)
        guess = mix(estimate(top.all_ones[decision], top.all_total[decision]), top.all_share[decision], guess, total > 0)
        score += np.log10(guess)
    if top is not None:
        return keys.view(np.int64), score
    node, *sums = (np.concatenate(x) for x in zip(*nodes, strict=True))
    node, of = np.unique(node, return_inverse=True)
    return node >> 8, node & 255, *(np.bincount(of, x, len(node)) for x in sums)


def whole_subtrees(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The strings and their counts in parts of about ``WEIGHED``, none of which cuts a two-byte context."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    context = keys >> np.uint64(8 * (DEPTH - 1))
    cuts = np.searchsorted(context, context[WEIGHED::WEIGHED], "right")
    for begin, end in pairwise(np.unique([0, *cuts, len(keys)])):
        yield keys[begin:end], n[begin:end]


def over_subtrees(counts: DataFrame, schema: str, top: Top | None) -> DataFrame:
    """``weigh_subtrees`` with all strings of a two-byte context in one partition."""
    names = StructType.fromDDL(schema).names
    tables = None if top is None else vars(top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy().view(np.uint64), b.column("n").to_numpy()) for b in batches]
        if sum(len(k) for k, _ in parts):
            whole = None
            if tables is not None:
                whole = Top.__new__(Top)
                vars(whole).update(tables)
            keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            for part in whole_subtrees(keys, n):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in weigh_subtrees(*part, whole)], names)

    return counts.repartition(F.shiftright("key", 8 * (DEPTH - 1))).mapInArrow(run, schema)


def score_texts(docs: DataFrame, learn: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the cost of each text under a model of the rows where ``learn`` is true.

    Texts are taken as lower-case words (A-Z; ended by ASCII white space) and an end, which
    counts as a token. New columns: ``n_tokens``; ``n_known``, those that the training texts
    hold; ``train_tokens`` in these; ``base_score``, the log10 probability under token
    counts with one added to each; ``score``, the same by context-tree weighting; and
    ``bits_per_byte`` of it. NULL and texts without words are an end alone. Columns of
    ``docs`` named like the new ones are replaced. ``learn`` is a boolean column; NULL is
    false. Without any text to learn from, every bit costs one bit.
    """
    spark = docs.sparkSession
    new = StructType.fromDDL(ADDED)
    docs = docs.drop(*new.names)
    counts = docs.select(F.col(text).alias("text"), F.col(learn).alias("learn")).mapInArrow(count_keys, "key long, n long")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n")).transform(saved)
    strings, words = counts.where("key >= 0"), counts.where("key < 0")
    n_train, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()

    nodes = over_subtrees(strings, "near long, decision long, ones double, total double, weighted double", None)
    top = Top(nodes.groupBy("near", "decision").agg(*(F.sum(c).alias(c) for c in ("ones", "total", "weighted"))).toArrow())
    values = over_subtrees(strings, "key long, value double", top).union(words.select("key", F.col("n").cast("double")))

    blocks = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64(*(c for c, kind in docs.dtypes if not kind.startswith("map"))), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for batch in table.to_batches():
            for part in slices(batch, text, KEYED_BYTES):
                strings, _, tokens, _ = coded(part.column(text))
                for keys in (strings, tokens):
                    keys = np.sort(keys)
                    found.append(keys[np.concatenate([[True], keys[1:] != keys[:-1]])])
            found = [np.unique(np.concatenate(found))]
        return pa.table({"_block": pa.repeat(table.column("_block")[0], len(found[0])), "key": found[0].view(np.int64)})

    kept = [c for c in docs.columns if c != text]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        value, index = answers.column("value").to_numpy(), pd.Index(answers.column("key").to_numpy())
        out = []
        for batch in table.to_batches():
            for part in slices(batch, text, KEYED_BYTES):
                strings, bytes_of, tokens, tokens_of = coded(part.column(text))
                digits = per_row(value[index.get_indexer(strings.view(np.int64))], bytes_of)
                n = value[index.get_indexer(tokens.view(np.int64))]
                base = per_row(np.log10((n + 1) / (n_train + n_words + 1)), tokens_of)
                size = np.diff(tokens_of)
                columns = [size, per_row(n > 0, tokens_of), np.full(len(size), n_train), base, digits, -digits / np.log10(2) / np.diff(bytes_of)]
                out.append(pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(x) for x in columns], schema.names))
        return pa.Table.from_batches(out) if out else pa.table({f.name: [] for f in schema})

    answers = dealt.groupBy("_block").applyInArrow(ask, "_block long, key long").join(values, "key")
    return dealt.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)


def likelihood_report(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document; documents in one of seven parts, by a hash of the id, teach nothing."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(docs.withColumns({"held_out": part == 2, "learn": part != 2}), "learn").drop("learn")
