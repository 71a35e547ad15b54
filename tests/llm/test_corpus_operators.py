"""Corpus operators against plain Python versions, on the test tables and on odd rows."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickbar.llm import context_tree, decontamination, fingerprints, line_chunks, mixing, near_copies, quality, secret_ledger, sharding, token_counts

TABLES = [os.path.join(os.environ["TEST_DATA_DIR"], size) for size in ("sf0.001", "odd")]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingle_set(text, size=5):
    own = words(text)
    return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()


def texts_of(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented rows: NULL, empty, repeated and very long texts, a NULL id, and columns named like results."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two three four five six"), (4, "One two three four five six"), (None, "one TWO three four five six"), (5, "x" * 300_000), (6, "\n".join(["a b c"] * 9)), (7, "é" * 70 + " 日本 🙂")]
    names = ["score", "copy", "shard", "slot", "size", "hits", "items", "n_words", "n_tokens", "n_removed", "findings"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.when(F.col("doc_id") < 4, "s"))
    return docs.withColumns({n: F.lit("taken") for n in names}).withColumn("learn", F.col("doc_id") != 4)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "two three four"), (2, None), (3, "?!"), (None, "six"), (4, "TWO three, four")], "item_id int, text string")


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, benchmark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    fitted = quality.fit_quality(odd_docs, "learn")
    for docs, n in ((odd_docs, 9), (odd_docs.limit(0), 0)):
        results = [
            decontamination.mark_benchmark_text(docs, benchmark),
            token_counts.with_token_counts(docs, model),
            sharding.with_shards(docs, 4),
            near_copies.near_copy_groups(docs),
            line_chunks.without_repeated_passages(docs),
            secret_ledger.findings_by_row(docs, secret_ledger.scan_unseen(docs)),
            quality.with_quality(docs, fitted),
            context_tree.score_texts(docs, "learn"),
            docs.select(fingerprints.fingerprint(F.col("text"))),
        ]
        assert [r.count() for r in results] == [n] * len(results)
        assert mixing.mix_sources(docs, epochs=30.0).select("doc_id").distinct().count() == (8 if n else 0)


@pytest.mark.parametrize("tables", TABLES)
def test_benchmark_hits_match_a_search_of_every_window(spark, tables):
    pattern, size = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 10
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        own = pattern.findall(lower(r.text))
        for k in range(max(1, len(own) - size + 1)) if own else []:
            windows[tuple(own[k : k + size])].add(str(r.item_id))
    texts = texts_of(spark, tables)
    found = 0
    for r in decontamination.contamination_report(spark, tables).collect():
        own, hit, items = pattern.findall(lower(texts[r.doc_id])), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(own) - length + 1):
                if of := windows.get(tuple(own[k : k + length])):
                    hit |= set(range(k, k + length))
                    items |= of
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(items), digest, bool(hit))
        found += bool(hit)
    assert found


def test_a_benchmark_in_parts_gives_the_same_hits(spark, odd_docs, benchmark):
    whole, parts = (decontamination.mark_benchmark_text(odd_docs, benchmark, part_bytes=n).collect() for n in (1 << 20, 12))
    assert sorted(map(str, whole)) == sorted(map(str, parts))
    cut = decontamination.without_benchmark_passages(odd_docs, benchmark).where("doc_id = 4").first().text
    assert cut == "One  five "


def test_a_prompt_that_all_items_share(spark):
    """Invented items and documents that begin alike; the work must not grow with their product."""
    prompt = " ".join(f"p{k}" for k in range(60))
    seconds = []
    for n in (500, 2000):
        items = pa.table({"item": [f"i{k:04}" for k in range(n)], "text": [f"{prompt} {k}" for k in range(n)]})
        texts = pa.array([f"{prompt} d{k}" for k in range(n)])
        start = time.process_time()
        _, hits, found = decontamination.describe_hits(texts, decontamination.index_ngrams(items, 10))
        seconds.append(time.process_time() - start)
        assert set(map(len, found.to_pylist())) == {n} and hits[n - 1].as_py() == [{"first": 0, "last": 59, "start": 0, "end": len(prompt)}]
    assert seconds[1] < 10 * seconds[0]


def test_token_counts_equal_the_tokenizer(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(5)
    texts = ["", None, " ", "\n\n a", "a" * 999, "the" * 500, "<s>a</s><0x0A>", "▁▁a ▁", "ﬁ①🙂\0", " " * 50 + "b" + " " * 37]
    texts += ["".join(draw.choice("abcdeinorst  \n▁é日") for _ in range(draw.randint(1, 70))) for _ in range(1500)]
    texts += list(texts_of(spark, TABLES[0]).values())
    with open(model, "rb") as file:
        merges = token_counts.read_merges(file.read())
    counted = token_counts.Counted(most=500)  # starts anew between the parts
    got = [n for k in range(0, len(texts), 300) for n in token_counts.count_tokens(pa.array(texts[k : k + 300], pa.string()), merges, counted)]
    assert got == [len(plain.encode(t or "")) for t in texts]


@pytest.mark.parametrize("tables", TABLES)
def test_shards_are_even_and_slots_have_no_gaps(spark, tables):
    rows = sharding.shard_report(spark, tables).collect()
    texts = texts_of(spark, tables)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards[r.shard].append(r)
    held = [sum(r["size"] for r in own) for own in shards.values()]
    assert set(shards) == set(range(16))
    assert max(held) - min(held) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    of_text = defaultdict(set)
    for r in rows:
        of_text[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(own) == 1 for own in of_text.values())


def test_only_texts_that_fill_a_shard_are_divided(spark):
    """Invented texts: one with a third of all bytes, five with half a shard each, and many pairs."""
    texts = ["hot " * 10] * 4000 + [f"warm {k} " * 5 for k in range(5) for _ in range(320)] + [f"pair {k // 2} ".ljust(40) for k in range(6000)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = sharding.with_shards(docs, 16).collect()
    held, of_text = Counter(), defaultdict(set)
    for r in rows:
        held[r.shard] += r["size"]
        of_text[r.text].add(r.shard)
    assert len(rows) == len(texts) and max(held.values()) < 1.02 * min(held.values())
    assert {t for t, own in of_text.items() if len(own) > 1} == {texts[0]}


def test_repeats_of_a_document_are_kept_apart(spark, tmp_path):
    path = str(tmp_path / "mixed")
    mixing.mix_sources(spark.read.parquet(f"{TABLES[0]}/documents.parquet"), epochs=8.0).drop("copy").write.parquet(path)
    rows = sharding.with_shards(spark.read.parquet(path), 4, copies_apart=True).orderBy("shard", "slot").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == spark.read.parquet(path).count() and all(own == list(range(len(own))) for own in slots.values())
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:], strict=False)) < 0.05 * len(rows)


@pytest.mark.parametrize("tables", TABLES)
def test_near_copy_groups_match_all_pairs(spark, tables):
    sets = {i: shingle_set(t) for i, t in texts_of(spark, tables).items()}
    holders, root = defaultdict(list), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        common = Counter(j for s in own for j in holders[s])
        for s in own:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(spark.read.parquet(f"{tables}/documents.parquet")).collect()}
    assert got == {i: (len(own), find(i)) for i, own in sets.items()}


def test_chains_and_large_groups_of_near_copies(spark):
    """Invented texts: 300 light edits of one text, and a chain whose ends are unlike each other."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    edited = [[*base[:k % 200], f"e{k}", *base[k % 200 + 1 :]] for k in range(300)]
    chain = [[f"c{j}" for j in range(20 * k, 20 * k + 200)] for k in range(12)]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(edited + chain)], "doc_id long, text string")
    groups = near_copies.near_copy_groups(docs).collect()
    assert {r.component_id for r in groups} == {0, 300}
    assert [r.doc_id for r in near_copies.without_near_copies(docs).orderBy("doc_id").collect()] == [0, 300]


def test_a_part_of_a_text_joins_its_many_copies(spark):
    """Invented texts: for each of 6 texts its first 310 of 400 shingles, and 40 copies with another word at the end."""
    texts = []
    for g in range(6):
        base = [f"g{g}w{k}" for k in range(404)]
        texts += [base[:314], *([*base, f"e{k}"] for k in range(40))]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {k: k - k % 41 for k in range(len(texts))}


def test_short_texts_meet_whatever_their_hashes(spark):
    """Invented texts: the four shingles of the first lie in one segment, and the second lacks one of them."""
    docs = spark.createDataFrame([(1, "a b c m12309 d e f g"), (2, "a b c m12309 d e f")], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {1}
    draw = np.random.default_rng(5)
    for n in range(1, 60):
        whole = np.unique(draw.integers(0, 2**64, n, np.uint64))
        part = np.sort(draw.permutation(whole)[: -(-3 * n // 4)])
        assert np.intersect1d(near_copies.segments(whole, 0.75), near_copies.segments(part, 0.75)).size


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 20).alias("text"), F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["big"] == pytest.approx(1500, rel=0.1) and n["small"] == pytest.approx(3000, rel=0.1) and n[None] == pytest.approx(1500, rel=0.1)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs, weights).collect()))
    steps = mixing.poisson_steps(900.0)
    assert steps[900] == pytest.approx(0.509, abs=1e-3) and len(mixing.poisson_steps(0.0)) == 1


@pytest.mark.parametrize("tables", TABLES)
def test_fingerprints_estimate_resemblance(spark, tables):
    texts = {i: t or "" for i, t in texts_of(spark, tables).items()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    off = []
    for r in fingerprints.fingerprint_report(spark, tables).collect():
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [abs(r.near_edited - like(shingle_set(text), shingle_set(edited))), abs(r.near_next - like(shingle_set(text), shingle_set(after)))]
    assert max(off) < 0.25 and sum(off) / len(off) < 0.03


def test_merged_fingerprints(spark):
    row = spark.createDataFrame([(" ".join(f"a{k}" for k in range(2000)), " ".join(f"a{k}" for k in range(1000)))], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = row.select(fingerprints.distinct_shingles(a), fingerprints.containment(b, a), fingerprints.resemblance(a, b), fingerprints.merge(a, b) == a).first()
    assert got[0] == pytest.approx(1996, rel=0.3) and got[1] > 0.7 and got[2] == pytest.approx(0.5, abs=0.2) and got[3]


def test_repeated_passages_stay_once(spark):
    """Invented lines."""
    passage = [f"line {k} of a shared passage" for k in range(12)]
    long = " ".join(f"w{k}" for k in range(60))
    own = lambda name: [f"{name} own line {k}" for k in range(5)]
    texts = ["\n".join([*own("a"), *passage, long]), "\n".join([*own("b"), *passage, *own("c")]), "\n".join([long, *own("d")]), "alone", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.without_repeated_passages(docs).collect()}
    assert [got[k].text for k in (0, 3, 4)] == [texts[0], "alone", None]
    assert got[1].n_removed == 12 and got[1].text == "\n".join(own("b") + own("c"))
    assert got[2].text == "\n".join(own("d")) and got[2].n_removed == 1


def test_only_texts_with_spans_are_compared(spark):
    docs = spark.createDataFrame([(k if k else None, f"text {k}") for k in range(3000)], "doc_id long, text string")
    spans = docs.where("doc_id is null or doc_id % 100 = 7").select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"))
    found = {r.doc_id for r in line_chunks.texts_with_spans(docs, spans, "doc_id", "text").collect()}
    assert found >= {None, *range(7, 3000, 100)} and len(found) < 40


def test_passages_are_found_by_dataframe_operations_alone(spark, odd_docs):
    """The comparison of texts is a subquery of the removal, so every part of the plan counts."""
    plan = line_chunks.without_repeated_passages(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list(name" in plan and not re.search("InArrow|InPandas|Python", plan)


def test_short_runs_of_lines_stay(spark):
    """Invented code: both functions end in the same closing braces."""
    texts = ["def a {\n  if x {\n    one()\n  }\n}", "def b {\n  if y {\n    two()\n  }\n}"]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    got = line_chunks.without_repeated_passages(docs, least_words=12).orderBy("doc_id").collect()
    assert [r.text for r in got] == texts * 2
    whole = line_chunks.without_repeated_passages(docs, least_words=9).orderBy("doc_id").collect()
    assert [r.text for r in whole] == [*texts, "", ""]


def plain_passages(texts, least):
    """Texts without repeated runs of at least ``least`` words, by a search of every run that lacks words without its first or last line."""
    places = defaultdict(list)
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" \t\r")]
        size = [len(re.findall(r"[^ \t\r]+", lines[k])) for k in filled]
        for a in range(len(filled)):
            n = 0
            for b in range(a, len(filled)):
                n += size[b]
                if n >= least > n - max(size[a], size[b]):
                    places[tuple(lines[k] for k in filled[a : b + 1])].append((i, filled[a], filled[b]))
                if n - size[a] >= least:
                    break
    gone = defaultdict(set)
    for found in places.values():
        doc, _, last = found[0]
        for i, a, b in found[1:]:
            gone[i] |= set(range(max(a, last + 1) if i == doc else a, b + 1))
    return {i: (t and "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone[i]), len(gone[i])) for i, t in texts.items()}


@pytest.mark.parametrize("least", [1, 7, 12])
def test_passages_of_random_lines_match_a_search_of_every_run(spark, least):
    """Invented lines of one to nine words, few enough to repeat in runs, with empty ones between."""
    draw = random.Random(least)
    stock = [" ".join(f"s{k}" for _ in range(draw.randint(1, 9))) for k in range(25)] + ["", " \t"]
    passages = [[draw.choice(stock) for _ in range(draw.randint(1, 8))] for _ in range(12)]
    texts = {}
    for i in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.6 else [f"own {i} {draw.random()}"] for _ in range(6)]
        texts[i] = "\n".join(line for part in parts for line in part)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_chunks.without_repeated_passages(docs, least_words=least).collect()}
    assert got == plain_passages(texts, least)


@pytest.mark.parametrize("tables", TABLES)
def test_passages_match_a_search_of_every_run(spark, tables):
    got = {r.doc_id: (r.text, r.n_removed) for r in line_chunks.documents_without_repeated_passages(spark, tables).collect()}
    assert got == plain_passages(texts_of(spark, tables), line_chunks.LEAST_WORDS)
    assert any(n for _, n in got.values())


@pytest.mark.parametrize("tables", TABLES)
def test_secret_spans_match_plain_patterns(spark, tables):
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    texts = texts_of(spark, tables)
    for r in secret_ledger.secret_report(spark, tables).collect():
        found = sorted((m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(rules) for m in re.finditer(p, texts[r.doc_id] or "") if len(m[group]) >= least)
        spelled = ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x[1] == k for x in found) for k in range(3)]


def test_the_ledger_scans_only_what_is_new(spark):
    """Invented credentials."""
    old = spark.createDataFrame([(1, "token: abcdefgh"), (2, "token: abcdefgh"), (3, "nothing")], "doc_id int, text string")
    ledger = secret_ledger.scan_unseen(old)
    assert ledger.count() == 2
    new = old.union(spark.createDataFrame([(4, "secret=token: x password = hunter22")], old.schema))
    added = secret_ledger.scan_unseen(new, ledger)
    assert added.count() == 1
    rule = secret_ledger.Rule("assign", 2, r"abc(d)", 0, 1)
    again = secret_ledger.scan_unseen(new, ledger.union(added), rules=(*secret_ledger.RULES, rule))
    assert {tuple(r.rules) for r in again.collect()} == {("assign/2",)}
    found = secret_ledger.findings_by_row(new, ledger.union(added)).orderBy("doc_id").collect()
    assert [[(x["start"], x["end"]) for x in r.findings] for r in found] == [[(0, 15)], [(0, 15)], [], [(16, 35)]]


def test_quality_on_labels_left_out(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_report(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0


def test_text_likelihood(spark):
    tables = TABLES[1]
    own = {i: [*words(t), "\n"] for i, t in texts_of(spark, tables).items()}
    taught = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    counts = Counter(w for i, ws in own.items() if taught(i) for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    for r in context_tree.likelihood_report(spark, tables).collect():
        ws = own[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not taught(r.doc_id), len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in ws))
        assert r.score < 0


def test_likelihoods_of_all_continuations_sum_to_one(spark):
    """Over texts of one word of one letter or none, probabilities can't exceed 1 in total."""
    texts = ["", *(chr(k) for k in range(33, 127) if not 65 <= k <= 90)]
    rows = [(k, t, False) for k, t in enumerate(texts)] + [(1000 + k, "a b a", True) for k in range(50)]
    scores = context_tree.score_texts(spark.createDataFrame(rows, "doc_id int, text string, learn boolean"), "learn").where("not learn").collect()
    assert 0 < sum(10**r.score for r in scores) <= 1 + 1e-9


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    tables = TABLES[0]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == names
        docs = stage(spark, docs, tables).persist()
        assert docs.count() > 0
    assert docs.columns[: len(names)] == names and "shard" in docs.columns
