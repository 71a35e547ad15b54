"""Remove passages of several lines that other documents hold as well.

Texts are cut into chunks of lines. A rolling hash over the hashes of two neighbouring lines
chooses the borders, so a passage has the same borders wherever it stands. Only documents
with a border, or a long line, that occurs again can share a passage. In these, each line
is extended by its neighbours until the run has enough words for a passage, and runs that
occur again are found by the hashes of their lines. Before anything is removed, the bytes
of all lines behind one hash are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbar.session import new_run_dir

#: Words of the shortest passage. Shorter runs, such as closing braces, repeat by nature.
LEAST_WORDS = 50

ADDED = ("n_lines", "n_removed")
DOC = ["_id", "_text_hash"]


def lines_of(docs: DataFrame, ident: str, text: str) -> DataFrame:
    """Every line with some text, by document and place (``at``), with its ``words`` and hash (``name``)."""
    lines = docs.select(F.col(ident).alias("_id"), F.xxhash64(text).alias("_text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    lines = lines.where(F.trim("line", F.lit(" \t\r")) != "")
    named = lines.select(*DOC, "at", F.regexp_count("line", F.lit("[^ \t\r]+")).alias("words"), F.xxhash64("line").alias("name"))
    return named.repartition(*DOC).dropDuplicates([*DOC, "at"])


def chunk_borders(lines: DataFrame, least: int) -> DataFrame:
    """The content (``border``) at which chunks begin, for each document.

    A border lies where the rolling hash is the least of three in a row, and beside each
    line with a third of ``least`` words. So each passage of several lines has a border
    inside that depends on nothing outside. A line of ``least`` words counts as a border.
    """
    place = Window.partitionBy(*DOC).orderBy("at")
    before, ahead = F.lag("name").over(place), place.rowsBetween(0, 2)
    rolled = lines.withColumns({"rolled": F.when(before.isNotNull(), F.xxhash64(before, "name")), "long": F.greatest("words", F.lag("words").over(place)) >= -(-least // 3)})
    lowest = rolled.withColumn("lowest", F.when(F.count("rolled").over(ahead) == 3, F.min("rolled").over(ahead)))
    cut = F.col("long") | (F.max("lowest").over(place.rowsBetween(-2, 0)) == F.col("rolled"))
    found = lowest.select(*DOC, F.array(F.when(cut, F.col("rolled")), F.when(F.col("words") >= least, F.col("name"))).alias("found"))
    return found.select(*DOC, F.explode(F.array_compact("found")).alias("border"))


def least_passages(lines: DataFrame, least: int) -> DataFrame:
    """The shortest run of at least ``least`` words that begins, and that ends, at each line.

    Columns ``start`` and ``stop`` (first and last line) and ``names`` (hashes of the lines).
    A longer passage is the union of its shortest runs.
    """
    total = F.sum("words").over(Window.partitionBy(*DOC).orderBy("at"))
    counted = lines.withColumn("upto", total).withColumn("before", F.col("upto") - F.col("words"))
    doc = Window.partitionBy(*DOC)
    frames = doc.orderBy("before").rangeBetween(0, least - 1), doc.orderBy("upto").rangeBetween(1 - least, 0)
    run = lambda w: F.struct(F.min("at").over(w).alias("start"), F.max("at").over(w).alias("stop"), F.sum("words").over(w).alias("words"), F.collect_list("name").over(w).alias("names"))
    runs = counted.select(*DOC, run(frames[0]).alias("from"), run(frames[1]).alias("to"))
    return runs.select(*DOC, F.inline(F.array_distinct(F.array("from", "to")))).where(F.col("words") >= least).drop("words")


def positions(spans: DataFrame, lines: Column, name: str) -> DataFrame:
    """All lines that the spans of a document cover, in one array."""
    return spans.groupBy(*DOC).agg(F.array_distinct(F.flatten(F.collect_set(lines))).alias(name))


def texts_with_spans(docs: DataFrame, spans: DataFrame, ident: str, text: str) -> DataFrame:
    """Id and text of the documents that have spans, and of few others, so that only these are shuffled.

    Each document with spans sets one of 2^26 bits by its hash. Their 64-bit parts are
    broadcast, at most a million rows however many documents there are.
    """
    part, bit = F.shiftrightunsigned("_doc", 44), F.col("_doc").bitwiseAND(63).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    parts = spans.select(F.xxhash64(*DOC).alias("_doc")).groupBy(part.alias("_part")).agg(F.bit_or(flag).alias("_bits"))
    texts = docs.select(ident, text, F.xxhash64(F.col(ident), F.xxhash64(text)).alias("_doc"))
    return texts.join(F.broadcast(parts), (part == F.col("_part")) & (F.getbit("_bits", bit) == 1), "left_semi").drop("_doc")


def without_repeated_passages(docs: DataFrame, ident: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every repeated passage left only where it stands first, by id and place.

    A passage is a run of whole lines with at least ``least_words`` words; it may be one line.
    Empty lines between the lines of a shortest run go with it without being compared; others stay.
    Where passages overlap, a line goes if any of them stands elsewhere before.
    New columns: ``n_lines`` of the text before, and ``n_removed`` of them. NULL stays NULL
    and has no lines; a text that is removed whole becomes empty. Rows that repeat an id and
    its text are alike and keep the same passages. Columns of ``docs`` named like the new
    ones are replaced. Different lines with the same 64-bit hash are never removed.
    """
    lines = lines_of(docs, ident, text)
    borders = chunk_borders(lines, least_words)
    again = borders.groupBy("border").count().where("count > 1")
    sharing = borders.join(again, "border", "left_semi").select(*DOC).distinct()
    same_doc = [F.col(f"lines.{c}").eqNullSafe(F.col(f"sharing.{c}")) for c in DOC]
    runs = least_passages(lines.alias("lines").join(sharing.alias("sharing"), same_doc, "left_semi"), least_words)

    place = F.struct(*DOC, "start", "stop")
    first = runs.groupBy("names").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    folder = new_run_dir(docs.sparkSession, "passages")
    runs.join(first.drop("n"), "names").write.parquet(folder)
    repeated = docs.sparkSession.read.parquet(folder)

    keyed = lambda other: F.col(ident).eqNullSafe(other["_id"]) & (F.xxhash64(text) == other["_text_hash"])
    held = positions(repeated, F.sequence("start", "stop"), "_held")
    compared = texts_with_spans(docs, repeated, ident, text).join(held, keyed(held)).select(F.split(text, "\n", -1).alias("_lines"), "_held")
    compared = compared.select(F.explode(F.transform("_held", lambda at: F.get("_lines", at))).alias("line"))
    unequal = compared.groupBy(F.xxhash64("line").alias("name")).agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    clashes = unequal.agg(F.collect_list("name")).scalar()  # hardly ever one in a billion lines

    # where a text repeats itself without a gap, the run that stands first keeps all its lines
    own = F.struct(*DOC).eqNullSafe(F.struct("first._id", "first._text_hash")) & (F.col("first.stop") >= F.col("start"))
    removed = F.sequence(F.when(own, F.col("first.stop") + 1).otherwise(F.col("start")), F.col("stop"))
    gone = positions(repeated.where(~place.eqNullSafe(F.col("first")) & ~F.arrays_overlap("names", clashes)), removed, "_gone")

    kept = docs.drop(*ADDED)
    n_lines = F.coalesce(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    return (
        kept.join(gone, keyed(gone), "left")
        .withColumns({"n_lines": n_lines, "n_removed": F.coalesce(F.size("_gone"), F.lit(0)), "_lines": F.when(F.col("_gone").isNotNull(), F.split(text, "\n", -1))})
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n")))
        .select(*kept.columns, "n_lines", "n_removed")
    )


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with passages that other documents hold before them taken out."""
    return without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
