"""Token counts of whole texts under a BPE model with scored pieces.

The texts are cut where no piece of the vocabulary can cross. Distinct cuts of a batch are
held as ragged arrays of symbols; in each round every sequence joins its best-ranked pair,
all sequences at once, until no pair is left, and the surviving symbols are counted.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.text_arrays import hash_ranges, per_row, utf8, with_text_columns

SPACE = "▁"
NONE = np.iinfo(np.int64).max


class Merges(NamedTuple):
    """Which symbols join. Symbols are numbers; characters outside every piece never join."""

    characters: np.ndarray  # code points with a symbol, sorted; symbol k is characters[k]
    pairs: np.ndarray  # left * symbols + right, sorted
    ranks: np.ndarray  # of each pair, 0 joins first
    joined: np.ndarray  # symbol that each pair makes
    alone: np.ndarray  # ranks whose symbol can take part in an earlier rank: join one at a time
    known: np.ndarray  # symbols that are pieces; others fall back to one token for each byte
    symbols: int


def read_merges(model: bytes) -> Merges:
    """Every way to join two symbols to a piece of the model, best score first."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in range(processor.get_piece_size()) if not special(i)}
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError("the model has pieces that cross from one word into the next")
    characters = sorted(set("".join(scores)))
    number = {s: k for k, s in enumerate([*characters, *(p for p in scores if len(p) > 1)])}
    rank = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
    found = sorted(
        (number[piece[:cut]] * len(number) + number[piece[cut:]], rank[score], number[piece])
        for piece, score in scores.items()
        for cut in range(1, len(piece))
        if piece[:cut] in number and piece[cut:] in number
    )
    pairs, ranks, joined = (np.array(x, np.int64) for x in zip(*found, strict=True))
    earliest = np.full(len(number), NONE)
    for side in (pairs // len(number), pairs % len(number)):
        np.minimum.at(earliest, side, ranks)
    alone = np.zeros(len(rank) + 1, bool)
    alone[ranks[earliest[joined] <= ranks]] = True
    known = np.array([s in scores for s in number])
    return Merges(np.array([ord(c) for c in characters]), pairs, ranks, joined, alone, known, len(number))


def count_symbols(points: np.ndarray, starts: np.ndarray, merges: Merges) -> np.ndarray:
    """Tokens of each sequence of code points; sequence ``i`` begins at ``starts[i]`` and none is empty."""
    place = np.minimum(np.searchsorted(merges.characters, points), len(merges.characters) - 1)
    symbol = np.where(merges.characters[place] == points, place, -1)
    in_utf8 = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    weight = np.where((symbol >= 0) & merges.known[symbol], 1, in_utf8)
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(points)]))
    counts = np.zeros(len(starts), np.int64)

    def look_up(at: np.ndarray) -> np.ndarray:
        """The pair that begins at each position, -1 where none can join; positions have a right neighbour."""
        left, right = symbol[at], symbol[at + 1]
        key = left * merges.symbols + right
        found = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        return np.where((merges.pairs[found] == key) & (left >= 0) & (right >= 0) & (owner[at] == owner[at + 1]), found, -1)

    pair = np.full(len(points), -1)
    pair[:-1] = look_up(np.arange(len(points) - 1))
    while len(symbol):
        rank = np.where(pair >= 0, merges.ranks[pair], NONE)
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        length = np.diff([*begin, len(owner)])
        best = np.minimum.reduceat(rank, begin)
        live = np.repeat(best < NONE, length)
        if not live.all():
            counts += np.bincount(owner[~live], weight[~live], len(counts)).astype(np.int64)
            symbol, weight, owner, pair, rank = (x[live] for x in (symbol, weight, owner, pair, rank))
            best, length = best[best < NONE], length[best < NONE]
            if not len(symbol):
                break
        join = np.flatnonzero(rank == np.repeat(best, length))
        # of overlapping pairs every other one joins, from the left
        run = np.concatenate([[True], np.diff(join) > 1])
        join = join[(join - join[np.flatnonzero(run)][np.cumsum(run) - 1]) % 2 == 0]
        new = np.concatenate([[True], owner[join][1:] != owner[join][:-1]])
        join = join[new | ~merges.alone[rank[join]]]
        symbol[join] = merges.joined[pair[join]]
        weight[join] = 1
        keep = np.ones(len(symbol), bool)
        keep[join + 1] = False
        at = join - np.arange(len(join))
        symbol, weight, owner, pair = (x[keep] for x in (symbol, weight, owner, pair))
        pair[at] = -1
        changed = np.zeros(len(symbol) + 1, bool)
        changed[at] = changed[at - 1] = True
        changed = np.flatnonzero(changed[: len(symbol) - 1])
        pair[changed] = look_up(changed)
    return counts


class Counted:
    """Token counts of word hashes met before in a task; it starts anew beyond ``most`` words."""

    def __init__(self, most: int = 1 << 20):
        self.most = most
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ``hashes``, and which of them are missing."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.counts[at], self.hashes[at] != hashes

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) <= self.most:
            hashes, counts = np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.counts = hashes[order], counts[order]


def count_tokens(texts: pa.Array, merges: Merges, counted: Counted) -> np.ndarray:
    """Tokens of each text, with the space that the model puts before a text."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(space, pc.fill_null(texts.cast(pa.large_string()), ""), nothing)
    data, offsets = utf8(pc.replace_substring(texts, SPACE, " "))
    # no piece holds a space after another character, nor a character that is in no longer piece
    space, line = data == 0x20, data == 0x0A
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    if 0x0A not in merges.characters:
        cut |= line
        cut[1:] |= line[:-1]
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    hashes, first, of = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    counts, new = counted.find(hashes)
    begin, length = starts[first[new]], (ends - starts)[first[new]]
    to = np.concatenate([[0], np.cumsum(length)])
    distinct = data[np.arange(to[-1]) + np.repeat(begin - to[:-1], length)]
    lead = (distinct & 0xC0) != 0x80
    points = np.frombuffer(distinct.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    points[points == 0x20] = ord(SPACE)
    counts[new] = count_symbols(points, np.concatenate([[0], np.cumsum(lead)])[to[:-1]], merges)
    counted.add(hashes[new], counts[new])
    # an empty text has no tokens, not even the space
    return np.where(np.diff(offsets) > 1, per_row(counts[of], np.searchsorted(starts, offsets)), 0)


def with_token_counts(docs: DataFrame, model: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8 length) and ``n_tokens`` of each whole text.

    ``model`` is the path of a SentencePiece BPE model on the driver; it is sent to the
    executors with the job. No begin, end or other special token is counted, and their
    names inside a text are ordinary text. NULL and empty texts have no bytes and no tokens.
    Columns of ``docs`` named like the new ones are replaced.
    """
    with open(model, "rb") as file:
        merges = docs.sparkSession.sparkContext.broadcast(tuple(read_merges(file.read())))

    def start():
        counted, own = Counted(), Merges(*merges.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(np.diff(utf8(texts)[1]), pa.int64()), pa.array(count_tokens(texts, own, counted), pa.int64())]

        return compute

    return with_text_columns(docs, text, "n_bytes long, n_tokens long", start, keep_text)


def token_count_report(spark: SparkSession, tables: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(docs, model, keep_text=False).withColumn("over_limit", F.col("n_tokens") > limit)
