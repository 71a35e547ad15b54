"""Collocations, spelling variants and packed sequences against plain Python versions."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbar.llm import packing, phrases, quality, spelling

TABLES = [os.path.join(os.environ["TEST_DATA_DIR"], size) for size in ("sf0.001", "odd")]
WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented rows: NULL, empty, repeated and very long texts, a NULL id, and columns named like results."""
    rows = [
        (1, None, "en"), (2, "", None), (3, " \n\t", "en"), (4, "Harbour light, harbour light; HARBOUR light", "en"), (4, "Harbour light, harbour light; HARBOUR light", "en"),
        (None, "harbuor harbour\tharbour harbour", "en"), (5, "x" * 300_000, "en"), (6, "light light light light light", None), (7, "déjà vu " * 3000 + "日本 🙂 <|endoftext|>", "fr"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.withColumns({n: F.lit("taken") for n in ("word", "n", "phrase", "words", "start", "length", "ids", "open", "block", "home")})


def frequent(rows, support, longest=4):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            own = re.findall("[^ \t]+", piece)
            totals[lang] += len(own)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    return {lang: {p: n for p, n in found.items() if n >= support} for lang, found in counts.items()}, totals


def strongest(rows, support):
    counts, totals = frequent(rows, support)
    expected = set()
    for lang, own in counts.items():
        longer = Counter()
        for phrase, a in own.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    longer[phrase[i : i + k]] = max(longer[phrase[i : i + k]], a)
        found = []
        for phrase, a in own.items():
            if len(phrase) > 1 and not (longer[phrase] and 100 * longer[phrase] >= 80 * a):
                score, k = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return expected


@pytest.mark.parametrize("tables", TABLES)
def test_collocations_match_a_count_of_every_phrase(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    expected = strongest(docs.select("lang", "text").collect(), 30)
    assert {tuple(r) for r in phrases.collocation_report(spark, tables).collect()} == expected
    assert expected


def test_phrases_spread_thinly_over_many_shards_are_found(spark):
    rows = [(k, f"north gate {k} opens. old {k % 7} mill", "en") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(12)
    found = phrases.frequent_phrases(docs, support=30).where("words > 1").collect()
    assert {(r.phrase, r.n) for r in found} == {("north gate", 60)}


def test_few_rare_phrases_pass_a_well_filled_table():
    """A seventh of the bits is set, as by the candidates of several gigabytes of text."""
    draw = np.random.default_rng(3)
    table, known, others = np.zeros(1 << 15, np.uint64), *draw.integers(0, 1 << 64, (2, 160_000), np.uint64)
    for hashes in (known, known << phrases.SECOND):
        np.bitwise_or.at(table, hashes >> np.uint64(49), np.uint64(1) << ((hashes >> np.uint64(43)) & np.uint64(63)))
    assert phrases.candidates_in(table, known).all()
    assert phrases.candidates_in(table, others).mean() < 0.03


def test_phrases_are_handed_on_in_few_bytes():
    hashes = np.random.default_rng(4).integers(0, 1 << 64, 100_000, np.uint64)
    blocks = phrases.in_blocks(np.concatenate([hashes, hashes[:500], hashes[:500]]), 6, 10)
    assert blocks.num_rows == 64 and blocks.nbytes < 5.1 * len(hashes)
    n = np.frombuffer(b"".join(blocks["n"].to_pylist()), np.uint8)
    assert np.bincount(n).tolist() == [0, len(hashes) - 500, 0, 500]


def test_collocations_of_odd_rows(spark, odd_docs):
    expected = strongest(odd_docs.select("lang", "text").collect(), 3)
    assert {tuple(r) for r in phrases.collocations(phrases.frequent_phrases(odd_docs, support=3)).collect()} == expected
    assert phrases.collocations(phrases.frequent_phrases(odd_docs.limit(0))).count() == 0


def spelled(rows, noise, least):
    counts = Counter()
    for ident, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            crc = zlib.crc32(f"{'' if ident is None else ident}:{word}".encode())
            if noise and crc % noise == 0:
                word = word[: crc % len(word)] + word[crc % len(word) + 1 :]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= least}
    holes = defaultdict(set)
    for word in counts:
        for k in range(len(word)) if len(word) < 1000 else ():
            holes[word[:k], word[k + 1 :]].add(word)
    near = defaultdict(set)
    for (left, right), found in holes.items():
        found = found | ({left + right} & counts.keys())
        for word in found:
            near[word] |= found - {word}
    form = {}
    for word, others in near.items():
        # words that fill the same gap differ by one letter, and so does the word without it
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    expected = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return expected


@pytest.mark.parametrize("tables", TABLES)
def test_spelling_variants_match_a_search_of_every_edit(spark, tables):
    expected = spelled(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect(), 97, 3)
    rows = spelling.spelling_report(spark, tables).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected
    assert len(rows) == len(expected)


def test_spelling_of_odd_rows_and_small_blocks(spark, odd_docs, monkeypatch):
    def groups(docs):
        return spelling.spelling_groups(spelling.word_counts(docs, noise=2).groupBy("word").agg(F.sum("n").alias("n")))

    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in groups(odd_docs).collect()}
    assert found == spelled(odd_docs.select("doc_id", "text").collect(), 2, 1)
    assert groups(odd_docs.limit(0)).count() == 0
    monkeypatch.setattr(spelling, "BLOCK", 3)  # a block of more words is compared in parts
    words = ["stone", "store", "shore", "score", "scores", "scorer", "snore", "spore", "swore", "stores", "Shore", "stored", "scored"]
    rows = [(k, f"{word} " * (k + 1)) for k, word in enumerate(words)]
    counts = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("word").agg(F.sum("n").alias("n"))
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_groups(counts).collect()}
    assert found == spelled(rows, None, 1)


def check_packing(rows, texts, length):
    tokenizer = Tokenizer.from_file(WORD_MODEL)
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}
    held, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert len(part) == r.length and r.doc_tokens == len(ids[r.doc_id])
        held[r.doc_id][r.start] = part
        sequences[r.sequence_id][r.offset] = len(part)
    assert {i: [x for _, part in sorted(own.items()) for x in part] for i, own in held.items()} == ids
    padding = 0
    for own in sequences.values():
        filled = 0
        for offset, n in sorted(own.items()):
            assert offset == filled
            filled += n
        assert filled <= length
        padding += length - filled if filled & (filled - 1) else 0
    return padding / sum(map(len, ids.values()))


@pytest.mark.parametrize("tables", TABLES)
def test_packed_sequences_give_back_every_document(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").repartition(5)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert check_packing(packing.pack_documents(docs, WORD_MODEL).collect(), texts, 2048) < 0.005
    report = packing.packing_report(spark, tables)
    assert report.agg(F.sum("length")).first()[0] == packing.pack_documents(docs, WORD_MODEL).agg(F.sum("length")).first()[0]


def test_packing_of_odd_rows_over_several_rounds(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(packing, "TASKS_MERGED", 1)
    docs = odd_docs.dropDuplicates(["doc_id"]).repartition(6)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert check_packing(packing.pack_documents(docs, WORD_MODEL, length=64, windows=1, slack=0).collect(), texts, 64) == 0
    assert packing.pack_documents(odd_docs, WORD_MODEL).where("doc_id = 4 and start = 0").count() == 2
    assert packing.pack_documents(odd_docs.limit(0), WORD_MODEL).count() == 0


def test_the_share_of_good_texts_is_estimated_without_bad_labels():
    random = np.random.default_rng(5)
    for share in (0.2, 0.5, 0.85):
        good = random.normal(0, 1, (4000, 6))
        mixed = np.concatenate([random.normal(0, 1, (int(8000 * share), 6)), random.normal(2, 1, (8000 - int(8000 * share), 6))])
        assert abs(quality.estimate_prior(good, mixed[random.permutation(len(mixed))]) - share) < 0.08
