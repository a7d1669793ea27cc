"""Clean a text corpus in stages: toxic text, repeated lines, near duplicates, benchmark leaks, tokens.

Each stage is a function of (spark, docs, tables_dir).  All but the last return
the columns of ``documents`` with the rows and texts they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import queries
from ledgerflow.workspace import new_run_dir, read_table, stage

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("line dedup", queries.drop_repeated_lines),
    ("near dedup", queries.keep_one_of_each_group),
    ("decontamination", queries.drop_leaks),
    ("tokens", queries.tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again by the next."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
