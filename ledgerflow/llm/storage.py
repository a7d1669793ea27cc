"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.workspace import shared_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, from where any executor can read it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
