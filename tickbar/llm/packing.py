"""Packing of tokenized documents into training sequences of one length.

Each task keeps a fixed number of open windows. A document goes into the window that it
fills best; when none has room, the fullest window is topped up with the document's
beginning and closed. What the tasks leave open is packed again by ever fewer tasks, so
that at most one window of the whole corpus stays partly filled.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tickbar.llm.text_arrays import BYTES, LETTERS, NOT_SPACE, hash_ranges, slices, take_ranges, utf8
from tickbar.session import new_run_dir

#: Open windows that each task of a later round may take over from earlier tasks, in windows of one task.
TASKS_MERGED = 32

#: ASCII punctuation.
SIGNS = (BYTES > 0x20) & (BYTES < 0x7F) & ~LETTERS & ~((BYTES >= 0x30) & (BYTES <= 0x39))


class WordIds:
    """Token ids of texts, encoding each word once for as long as a task remembers it.

    Texts are cut at white space and between ASCII letters and punctuation, which no token
    of the model may cross. A sign that begins a contraction stays with the letters after it, and
    signs of special tokens stay with both sides. Special strings become their special tokens, as is the
    tokenizer's default.
    """

    def __init__(self, model: str, most: int = 1 << 19):
        self.tokenizer, self.most = Tokenizer.from_str(model), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values()).encode()
        self.before, self.after = SIGNS & ~np.isin(BYTES, list(special)), SIGNS & ~np.isin(BYTES, list(special + b"'"))
        letters = ascii_letters if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(ascii_letters)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(letters) if self.tokenizer.pre_tokenizer else [(letters, None)]
        self.lower = letters == ascii_letters.lower()
        # words of ASCII letters then reach the model as they are, or in lower case
        self.plain = letters in (ascii_letters, ascii_letters.lower()) and [p for p, _ in pieces] == [letters]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_plain(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower() if self.lower else word)]

    def remember(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [self.encode_plain(w) if self.plain and w.isascii() and w.isalpha() else None for w in words]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = encoded.ids
        ends = self.starts[-1] + np.cumsum([*map(len, found)], dtype=np.int64)
        place = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.starts = np.concatenate([self.starts, ends])
        hashes, place = np.concatenate([self.hashes, hashes]), np.concatenate([self.place, place])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.place = hashes[order], place[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin."""
        data, offsets = utf8(texts)
        inside = NOT_SPACE[data]
        edge = np.ones(len(data) + 1, bool)
        letter = LETTERS[data]
        edge[1:-1] = (inside[1:] != inside[:-1]) | (letter[:-1] & self.before[data[1:]]) | (self.after[data[:-1]] & letter[1:])
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        filled = inside[starts] if len(starts) else np.zeros(0, bool)
        starts, ends = starts[filled], ends[filled]
        hashes, first, of = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > self.most:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            begin = first[new]
            self.remember(hashes[new], take_ranges(data, starts[begin], ends[begin]).to_pylist())
        place = self.place[np.searchsorted(self.hashes, hashes)][of]
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        to = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(to[-1]) + np.repeat(begin - to[:-1], length)]
        return ids, to[np.searchsorted(starts, offsets)]


class Windows:
    """Open windows of one task. Closed ones are handed over by ``take``."""

    def __init__(self, length: int, most: int, slack: int, first: int):
        self.length, self.most, self.slack, self.next = length, most, slack, first
        self.room: list[tuple[int, int]] = []  # free ids and number of each open window, fullest first
        self.held: dict[int, list[tuple]] = {}  # pieces of each open window
        self.closed: list[tuple] = []

    def put(self, window: int, key, start: int, total: int, ids: np.ndarray, room: int) -> None:
        """Place ids in a window that has ``room``, and close it if hardly any is left."""
        self.held.setdefault(window, []).append((key, start, total, ids, window, self.length - room))
        if room - len(ids) <= self.slack:
            self.closed += self.held.pop(window)
        else:
            insort(self.room, (room - len(ids), window))

    def add(self, key, start: int, total: int, ids: np.ndarray) -> None:
        """Place a piece of a document whose ``start`` ids before it lie elsewhere."""
        while len(ids):
            part = ids[: self.length]
            best = bisect_left(self.room, (len(part), -1))
            if best < len(self.room):
                room, window = self.room.pop(best)
            elif len(part) == self.length or len(self.room) < self.most:
                room, window = self.length, self.next
                self.next += 1
            else:
                room, window = self.room.pop(0)
                part = ids[:room]
            self.put(window, key, start, total, part, room)
            start, ids = start + len(part), ids[len(part) :]

    def finish(self) -> None:
        """Close every window: fill them up one after the other, and cut the last at powers of two."""
        rest = [piece for _, window in self.room for piece in self.held[window]]
        self.room, self.held, self.most = [], {}, 1
        left = sum(len(piece[3]) for piece in rest)
        while left:
            size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            filled = 0
            while filled < size:
                key, start, total, ids, *_ = rest.pop()
                part, after = ids[: size - filled], ids[size - filled :]
                self.closed.append((key, start, total, part, self.next, filled))
                filled += len(part)
                if len(after):
                    rest.append((key, start + len(part), total, after))
            self.next += 1
            left -= size

    def take(self) -> list[tuple]:
        closed, self.closed = self.closed, []
        return closed


def pack_pieces(pieces: DataFrame, read, schema: StructType, length: int, windows: int, slack: int, turn: int, last: bool) -> DataFrame:
    """Pack the pieces that ``read`` makes of each batch; ``open`` marks what stays in open windows."""

    kind = to_arrow_type(schema[0].dataType)

    def rows(found: list[tuple], still_open: bool) -> pa.RecordBatch:
        key, start, total, ids, window, offset = zip(*found, strict=True)
        columns = [
            pa.array(key, kind), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array(total, pa.int64()),
            pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(window, pa.int64()), pa.array(offset, pa.int64()),
            pa.array([still_open] * len(found), pa.bool_()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Windows(length, windows, slack, (turn << 56) + (TaskContext.get().partitionId() << 30))
        for found in read(batches):
            for piece in found:
                own.add(*piece)
            if closed := own.take():
                yield rows(closed, False)
        if last:
            own.finish()
        if closed := own.take():
            yield rows(closed, False)
        if left := [piece for held in own.held.values() for piece in held]:
            yield rows(left, True)

    return pieces.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int = 1, ident: str = "doc_id", text: str = "text", length: int = 2048, windows: int = 64, slack: int = 8
) -> DataFrame:
    """The token ids of all documents, packed into sequences of ``length`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver, whose tokens don't
    cross white space. Each document's ids are followed by the id ``end``, so a NULL or
    empty text has one id. One row for each piece of a document: ``ident``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens`` (all ids of the document), ``ids``
    (unsigned 32-bit little-endian), ``sequence_id`` and ``offset`` in the sequence.

    A sequence lacks at most ``slack`` ids; less than one sequence of the whole corpus is
    left at the end and is cut into sequences whose lengths are powers of two. Documents are
    cut only where they top up a window, or where they are longer than one. Repeated rows
    are packed once each; other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    fields = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
    schema = StructType([StructField(ident, docs.schema[ident].dataType), *StructType.fromDDL(fields).fields])

    def encoded(batches: Iterator[pa.RecordBatch]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = WordIds(model.value)
        for batch in batches:
            for part in slices(batch, text):
                ids, at = words.encode(part.column(text))
                keys = part.column(ident).to_pylist()
                yield ((k, 0, int(b - a) + 1, np.append(ids[a:b], np.uint32(end))) for k, a, b in zip(keys, at, at[1:], strict=False))

    def left_over(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            key, start, total, ids = (batch.column(c).to_pylist() for c in (ident, "start", "doc_tokens", "ids"))
            yield ((k, s, t, np.frombuffer(x, "<u4")) for k, s, t, x in zip(key, start, total, ids, strict=True))

    folder, packed, turn = new_run_dir(spark, "packing"), [], 0
    pieces, read, last = docs.select(ident, text), encoded, False
    while True:
        path = f"{folder}/{turn}"
        pack_pieces(pieces, read, schema, length, windows, slack, turn, last).write.partitionBy("open").option("compression", "zstd").parquet(path)
        written = spark.read.schema(schema).parquet(path)
        packed.append(written.where("not open").drop("open"))
        if last:
            break
        left = written.where("open")
        tasks = -(-(left.agg(F.sum("length")).first()[0] or 0) // (TASKS_MERGED * windows * length))
        pieces, read, last, turn = left.coalesce(max(tasks, 1)), left_over, tasks <= 1, turn + 1
    while len(packed) > 1:
        packed.append(packed.pop(0).union(packed.pop(0)))
    return packed[0]


def packing_report(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
