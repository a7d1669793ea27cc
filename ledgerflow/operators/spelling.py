"""Texts that name one thing in several spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters that Unicode counts as white space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Texts in composed form and lower case, with single spaces between words only."""
    return texts.map(lambda t: _SPACES.sub(" ", unicodedata.normalize("NFC", t).lower()).strip(" "), na_action="ignore")


def spellings(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Each distinct text of ``column`` with its rows and its most frequent spelling.

    ``known`` lists texts in a column of the same name; ``is_known`` tells
    whether a text is among them exactly.  Only distinct texts are folded.
    """
    text: Column = F.col(column)
    counts = rows.groupBy(column).agg(F.count("*").alias("rows")).withColumn("folded", folded(text))
    # Most rows first, then the first text.
    best = F.min(F.struct(F.negative("rows"), text.alias("text")))["text"]
    groups = counts.groupBy("folded").agg(best.alias("preferred"), F.count("*").alias("spellings"))
    marks = known.select(column).distinct().withColumn("is_known", F.lit(True))
    joined = counts.join(groups, "folded").join(marks, column, "left")
    return joined.select(column, "rows", "preferred", "spellings", F.coalesce("is_known", F.lit(False)).alias("is_known"))
