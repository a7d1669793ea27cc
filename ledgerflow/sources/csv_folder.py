"""Loading delivered CSV files from a folder.

The rules are those of ``csv_files``, but here the lines of one file may be read
by many tasks.  Each task numbers the lines of its blocks, and a table with one
row for each block, which says how many lines lie before it, turns these into
record numbers and decides whether the file is accepted.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources import csv_files
from ledgerflow.workspace import stage


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its file, the block it begins in, and a number that grows by one within the block."""
    about = lambda field: F.col("_metadata")[field]
    return spark.read.option("lineSep", "\n").text(path).select(
        about("file_path").alias("file"),
        about("file_size").alias("size"),
        about("file_modification_time").alias("arrived_at"),
        about("file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.octet_length("value").alias("bytes"),
        csv_files.without_return(F.col("value")).alias("line"),
    )


def _name(path: str):
    """The file name in a path in which special characters are escaped."""
    last = F.element_at(F.split(F.col(path), "/"), -1)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def _same_case(text: Column) -> Column:
    """The text with A-Z in lower case and other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class CsvFolder:
    """The uncompressed CSV files below ``path``, inspected.

    ``files`` has one row for each: file_name, arrived_at (its time of change,
    null for an empty file), ``reason`` and ``bad_record`` as in
    ``csv_files.inspect_files``.  It and the table of blocks are kept below
    ``work_dir``; the lines stay where they are.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], work_dir: str):
        self.columns = list(columns)
        self._all = _lines(spark, path)
        well_quoted = F.col("line").rlike(csv_files.LINE_PATTERN)
        whole = F.size(csv_files.split_fields(F.col("line"))) == len(self.columns)
        per_block = self._all.groupBy("file", "block").agg(
            F.first("size").alias("size"),
            F.first("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("n"),
            F.min("id").alias("first"),
            F.sum(F.col("bytes") + 1).alias("bytes"),
            F.min_by(F.col("line") == csv_files.expected_header(self.columns), "id").alias("header"),
            F.min_by(_same_case(F.col("line")) == _same_case(F.lit(csv_files.expected_header(self.columns))), "id").alias("similar"),
            F.min(F.when(~well_quoted, F.col("id"))).alias("quoting"),
            F.min(F.when(~whole, F.col("id"))).alias("count"),
        )
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        # The header is line 0, so a record's number is the number of lines before it.
        self._blocks = stage(per_block.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")), f"{work_dir}/blocks")
        found = self._blocks.groupBy("file").agg(
            F.first("arrived_at").alias("arrived_at"),
            F.min_by("header", "block").alias("header"),
            # Spark leaves out a byte-order mark, which is three bytes long, and a last line may lack its end.
            (F.first("size") - F.sum("bytes") >= 2).alias("marked"),
            F.min(F.col("quoting") + F.col("shift")).alias("bad_quoting"),
            F.min(F.col("count") + F.col("shift")).alias("wrong_field_count"),
        )
        # As Spark lists them to plan the scan; it writes local paths in two ways.
        names = [(re.sub("^file:/+", "file:/", f),) for f in self._all.inputFiles()]
        listed = spark.createDataFrame(names, "file string")
        known = F.col("header").isNotNull()
        reason = (
            F.when(~known, "empty_file")
            .when(~F.col("header") | F.col("marked"), "header_mismatch")
            .when(F.col("bad_quoting").isNotNull(), "bad_quoting")
            .when(F.col("wrong_field_count").isNotNull(), "wrong_field_count")
        )
        bad = F.when(F.col("reason") == "bad_quoting", F.col("bad_quoting")).when(F.col("reason") == "wrong_field_count", F.col("wrong_field_count"))
        inspected = listed.join(found, "file", "left").withColumn("reason", reason).withColumn("bad_record", bad)
        self.files = stage(inspected.select("file", _name("file").alias("file_name"), "arrived_at", "reason", "bad_record"), f"{work_dir}/files")

    def records(self) -> DataFrame:
        """One row per record of each accepted file, as in ``csv_files.records``."""
        numbered = self._numbered(self.files.where("reason is null"))
        return numbered.select(*self._values(), "source_file", "record_number")

    def refused_records(self) -> DataFrame:
        """One row per record of each refused file: source_file, record_number, its fields, problem, record_text.

        ``problem`` is NULL for a good record, else the first of: ``header_mismatch``, where
        the file's header differs in more than a byte-order mark and the case of A-Z, and
        ``bad_quoting`` or ``wrong_field_count`` of this record.  Then the fields are
        NULL and ``record_text`` is its line.
        """
        headers = self._blocks.groupBy("file").agg(F.min_by("similar", "block").alias("similar"))
        numbered = self._numbered(self.files.where("reason is not null").join(headers, "file"), "similar")
        problem = (
            F.when(~F.col("similar"), "header_mismatch")
            .when(~F.col("line").rlike(csv_files.LINE_PATTERN), "bad_quoting")
            .when(F.size(csv_files.split_fields(F.col("line"))) != len(self.columns), "wrong_field_count")
        )
        judged = numbered.withColumn("problem", problem)
        good = F.col("problem").isNull()
        values = [F.when(good, value).alias(c) for c, value in zip(self.columns, self._values())]
        return judged.select("source_file", "record_number", *values, "problem", F.when(~good, F.col("line")).alias("record_text"))

    def _numbered(self, files: DataFrame, *keep: str) -> DataFrame:
        """The lines after the header of some ``files``, with source_file and record_number."""
        blocks = self._blocks.select("file", "block", "shift").join(files.select("file", F.col("file_name").alias("source_file"), *keep), "file")
        number = F.col("id") + F.col("shift")
        return self._all.join(blocks, ["file", "block"]).where(number > 0).select("line", "source_file", number.alias("record_number"), *keep)

    def _values(self) -> list[Column]:
        fields = csv_files.split_fields(F.col("line"))
        return [csv_files.unquote(F.get(fields, i)).alias(c) for i, c in enumerate(self.columns)]
