"""A filter of fixed size for 64-bit values, small enough to send to every task.

It knows all values put in and few others.  Beyond some ten million values it
lets more and more others pass, so its users check what passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import U64, mix

#: 4 MB, whatever the number of values.
FILTER_BITS = 25


def _slot(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> U64(64 - FILTER_BITS)).astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("value").to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(_slot(values))], ["slot"])


def bit_filter(values: DataFrame) -> np.ndarray:
    """A filter of the column ``value``; at most ``2**(FILTER_BITS - 3)`` bytes reach the driver as rows."""
    slots = values.select("value").mapInArrow(_slots, "slot long")
    groups = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    found = groups.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def is_set(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value passes."""
    slot = _slot(values)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
