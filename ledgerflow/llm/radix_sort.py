"""Global ranks by a distributed radix sort.

Rows are sorted by the last digit of their key first.  Each pass is a stable
counting sort: rows lie in blocks of consecutive places, every block counts its
rows for each digit, and sums over these counts tell each block where its rows
with a digit begin.  So every row finds its new place from its own block and a
small table, and no task sorts more than a block.  After the pass over the
first digit, places are ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import settle

DIGIT_BITS = 11
BLOCK_BITS = 16


def _counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with the ``place`` they take when sorted by ``digit``, ties by their place so far."""
    dealt = rows.withColumns({"block": F.shiftright("place", BLOCK_BITS), "digit": digit})
    counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # 2 ** DIGIT_BITS rows at most
    begin = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    blocks = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(blocks), F.lit(0))).join(begin, "digit")
    offsets = offsets.select("block", "digit", (F.col("begin") + F.col("before")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("block", "digit").orderBy("place")) - 1
    placed = dealt.withColumn("within", within).join(offsets, ["block", "digit"])
    return placed.withColumn("place", F.col("offset") + F.col("within")).select(*rows.columns)


def _digits(rows: DataFrame, column: str, descending: bool) -> list[Column]:
    """The digits of a long column in the order wanted, last one first; those that no rows differ in are left out."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    if high - low < 1 << 63:
        value = F.lit(high) - F.col(column) if descending else F.col(column) - F.lit(low)
        bits = (high - low).bit_length()
    else:  # the distance fits no long, but the bits do once the sign counts as the highest
        value, bits = F.col(column).bitwiseXOR(F.lit(-1 << 63)), 64
        value = F.bitwise_not(value) if descending else value
    return [F.shiftrightunsigned(value, at).bitwiseAND((1 << DIGIT_BITS) - 1) for at in range(0, bits, DIGIT_BITS)]


def radix_ranks(rows: DataFrame, keys: dict[str, bool]) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 by the ``keys``.

    ``keys`` names long columns without nulls, the most important one first,
    and says for each whether it is sorted in descending order.  Rows that are
    equal in all of them have consecutive ranks in any order.
    """
    rows = settle(rows.withColumn("place", F.monotonically_increasing_id()))
    digits = [d for column, descending in reversed(keys.items()) for d in _digits(rows, column, descending)]
    for digit in digits or [F.lit(0)]:
        rows = settle(_counting_sort(rows, digit))
    return rows
