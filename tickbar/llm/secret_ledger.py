"""Secret scans that read every text once for each version of a rule.

Texts are addressed by the SHA-256 of their bytes. A ledger records which rule versions
have scanned which text and what they found. A scan reads only texts that some rule has not
seen yet, whatever number of paths or versions hold them, and findings reach all paths by
the address.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sorts by start, then by the rules' order.
FINDINGS = "array<struct<start:int, rank:int, end:int, kind:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


class Rule(NamedTuple):
    """A pattern; of its leftmost matches, which don't overlap, those count whose ``group`` is long enough."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule as ``FINDINGS``, in characters, end exclusive."""
    none = F.array().cast(FINDINGS)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.least, F.concat(done["found"], span)).otherwise(done["found"]).alias("found"))

    zero = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.rlike(text, F.lit(rule.pattern)), F.aggregate(matches, zero, add, lambda done: done["found"])).otherwise(none)


def address(text: str) -> Column:
    """Content address of a text; NULL counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries (``blob``, ``rules``, ``findings``) for all texts that a rule version has not scanned yet.

    Append them to the ledger. Each text is scanned once, however many rows hold it, and
    only by the rules that are missing for it.
    """
    blobs = docs.select(address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        todo = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
        todo = todo.where(F.size("rules") > 0).dropDuplicates(["blob"])
    found = [F.when(F.array_contains("rules", r.name), find_spans(F.col("content"), r, k)).otherwise(F.array().cast(FINDINGS)) for k, r in enumerate(rules)]
    return todo.select("blob", "rules", F.array_sort(F.concat(*found)).alias("findings"))


def findings_by_row(docs: DataFrame, ledger: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the ledger's ``findings`` for their texts, by place and then in the rules' order.

    A text that is not in the ledger has NULL findings; a scanned one without secrets has
    none. A column of ``docs`` named ``findings`` is replaced.
    """
    known = ledger.groupBy(F.col("blob").alias("_known")).agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    kept = docs.drop("findings").withColumn("_blob", address(text))
    kept = kept if keep_text else kept.drop(text)
    return kept.join(known, F.col("_blob") == F.col("_known"), "left").drop("_blob", "_known")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts, all spans as ``kind:start:end``, and a digest of the basic kinds' spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = findings_by_row(docs, scan_unseen(docs), keep_text=False)
    basic = F.filter("findings", lambda x: x["kind"] != "private_key")
    spell = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spell(basic), 256).alias("base_sha256"), spell(F.col("findings")).alias("spans"))
