"""Remove runs of lines that an earlier document, or the same one, already has.

Lines are compared by hash, and winnowing keeps few of the hashes.  Each line
starts a *gram*, the fewest lines from there on with ``GRAM_WORDS`` words.
Among the grams that start within the next ``RUN_WORDS - GRAM_WORDS`` words,
the one with the smallest hash is a fingerprint.  Equal runs of ``RUN_WORDS``
words have equal fingerprints, so only runs around a fingerprint that repeats
can repeat.

Such a match is extended both ways: to the fewest lines with ``RUN_WORDS`` words
that begin at its first line, and to the fewest that end at each line.  Every
line of a longer repeated run lies in one of these.  Each is looked up by its
own hash, so that it is compared with its own first occurrence, whatever stands
around that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import settle

GRAM_WORDS = 40
RUN_WORDS = 50
#: Scripts that do not put spaces between words; two of their characters count as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, place, n, hash, begin, end) of each line with a word.

    ``place`` counts all lines and ``n`` these; ``begin`` and ``end`` count the
    words of the document before the line and up to its end.
    """
    line = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.trim(F.translate("line", "\t\r\f\x0b", "    ")) != "")
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    # Characters of these scripts have three bytes in UTF-8.
    unspaced = F.when(F.octet_length("line") >= F.length("line") + 4, F.floor(F.regexp_count("line", F.lit(UNSPACED)) / 2)).otherwise(0)
    hashed = line.select("doc_id", "place", F.xxhash64("line").alias("hash"), (spaces + 1 + unspaced).cast("long").alias("words"))
    so_far = Window.partitionBy("doc_id").orderBy("place")
    numbered = hashed.withColumns({"n": F.row_number().over(so_far), "end": F.sum("words").over(so_far.rowsBetween(Window.unboundedPreceding, 0))})
    return numbered.select("doc_id", "place", "n", "hash", (F.col("end") - F.col("words")).alias("begin"), "end")


def _ahead(words: int):
    """The lines that begin within the next ``words`` words."""
    return Window.partitionBy("doc_id").orderBy("begin").rangeBetween(0, words)


def _fingerprints(lines: DataFrame) -> DataFrame:
    """(doc_id, n, at, gram): the fingerprint of a run that begins at line ``n``, and the line where the gram begins."""
    in_gram = _ahead(GRAM_WORDS - 1)
    grams = lines.select("doc_id", "n", "begin", F.xxhash64(F.collect_list("hash").over(in_gram)).alias("gram"), F.max("end").over(in_gram).alias("until"))
    grams = grams.where(F.col("until") - F.col("begin") >= GRAM_WORDS)
    least = F.min(F.struct("gram", "n")).over(_ahead(RUN_WORDS - GRAM_WORDS))
    return grams.select("doc_id", "n", least.alias("least")).select("doc_id", "n", F.col("least.n").alias("at"), "least.gram")


def _runs(lines: DataFrame, begins: DataFrame) -> DataFrame:
    """(doc_id, run, n, last): shortest runs of ``RUN_WORDS`` words, by their hash, that start at a line of ``begins``."""
    marked = begins.select("doc_id", "n", F.lit(True).alias("begins"))
    near = lines.join(begins.select("doc_id").distinct(), "doc_id").join(marked, ["doc_id", "n"], "left")
    ahead = _ahead(RUN_WORDS - 1)
    behind = Window.partitionBy("doc_id").orderBy("end").rangeBetween(1 - RUN_WORDS, 0)

    def run(over):
        edges = (F.min("n").over(over).alias("n"), F.max("n").over(over).alias("last"))
        words = F.max("end").over(over) - F.min("begin").over(over)
        return F.struct(F.xxhash64(F.collect_list("hash").over(over)).alias("run"), *edges, words.alias("words"), F.first("begins").over(over).alias("begins"))

    found = near.select("doc_id", run(ahead).alias("a"), run(behind).alias("b")).select("doc_id", F.inline(F.array("a", "b")))
    return found.where(F.col("begins") & (F.col("words") >= RUN_WORDS)).select("doc_id", "run", "n", "last").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines to remove: (doc_id, place), ``place`` from 0.

    These are all lines of runs with ``RUN_WORDS`` words or more that also begin
    earlier, by ``doc_id`` and line.  Runs may overlap, and stretch over lines
    without a word, which are neither compared nor listed.
    """
    lines = settle(_lines(documents))
    prints = settle(_fingerprints(lines))
    repeated = prints.select("doc_id", "at", "gram").distinct().groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    runs = settle(_runs(lines, settle(prints.join(repeated, "gram", "left_semi").select("doc_id", "n"))))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = runs.join(first, "run").where(F.struct("doc_id", "n") > F.col("first"))
    later = settle(later.groupBy("doc_id", "n").agg(F.max("last").alias("last")))
    reach = F.max("last").over(Window.partitionBy("doc_id").orderBy("n"))
    near = lines.select("doc_id", "n", "place").join(later.select("doc_id").distinct(), "doc_id").join(later, ["doc_id", "n"], "left")
    return near.withColumn("reach", reach).where("reach >= n").select("doc_id", "place")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with its columns, without the repeated lines in ``text``.

    ``doc_id`` is unique.  A text that loses all its lines is empty; null texts stay null.
    """
    gone = repeated_lines(documents.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    gone = settle(gone.select(F.col("doc_id").alias("__of"), F.col("places").alias("__gone")))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return documents.join(gone, F.col("doc_id") == F.col("__of"), "left").select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])
