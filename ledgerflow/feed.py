"""The retail purchase feed: its columns, validation rules and table layouts.

Everything feed-specific lives here; the operators take these lists as
parameters, so another feed is another configuration of the same code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerflow.functions.parse import AMOUNT_TYPE


@dataclass(frozen=True)
class FeedColumn:
    """One text column of the feed and how it is parsed and defaulted."""

    name: str
    kind: str  # "text", "date", "decimal" or "flag"
    required: bool
    description: str


# The seven feed columns, in the order the sender writes them.
FEED = (
    FeedColumn("transaction_id", "text", True, "Identifier of the purchase, trimmed"),
    FeedColumn("customer_id", "text", True, "Identifier of the buyer, trimmed"),
    FeedColumn("signup_date", "date", False, "Day the buyer registered; the purchase day when unknown"),
    FeedColumn("purchase_date", "date", True, "Day of the purchase"),
    FeedColumn("amount", "decimal", True, "Purchase value, always above zero"),
    FeedColumn("item_category", "text", True, "Product group of the purchase, trimmed"),
    FeedColumn("is_returned", "flag", False, "Whether the purchase was sent back; false when unknown"),
)

FEED_NAMES = [c.name for c in FEED]
OPTIONAL = [c.name for c in FEED if not c.required]
KEY = "transaction_id"

# Load metadata columns carried next to the feed columns in the raw table.
LOAD_METADATA = ["source_file", "ingested_at"]


def norm(name: str) -> Column:
    return F.col(f"{name}_norm")


def typed(name: str) -> Column:
    return F.col(f"{name}_typed")


def _missing(name: str) -> Callable[[], Column]:
    return lambda: norm(name).isNull()


def _unparseable(name: str) -> Callable[[], Column]:
    return lambda: norm(name).isNotNull() & typed(name).isNull()


# Rejection rules in output order: (reason code, violation predicate).
# A predicate that evaluates to NULL does not fire.
RULES: list[tuple[str, Callable[[], Column]]] = [
    ("transaction_id_missing", _missing("transaction_id")),
    ("customer_id_missing", _missing("customer_id")),
    ("purchase_date_missing", _missing("purchase_date")),
    ("purchase_date_unparseable", _unparseable("purchase_date")),
    ("amount_missing", _missing("amount")),
    ("amount_unparseable", _unparseable("amount")),
    ("amount_not_positive", lambda: typed("amount") <= 0),
    ("item_category_missing", _missing("item_category")),
    ("signup_date_unparseable", _unparseable("signup_date")),
    ("is_returned_unparseable", _unparseable("is_returned")),
    ("signup_date_after_purchase", lambda: typed("signup_date") > typed("purchase_date")),
]

REASON_CODES = [code for code, _ in RULES]

RAW_SCHEMA = StructType([StructField(n, StringType()) for n in FEED_NAMES])

FLAG_FIELDS = [
    StructField("signup_date_was_missing", BooleanType()),
    StructField("is_returned_was_missing", BooleanType()),
]

CLEAN_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("signup_date", DateType()),
        StructField("purchase_date", DateType()),
        StructField("amount", AMOUNT_TYPE),
        StructField("item_category", StringType()),
        StructField("is_returned", BooleanType()),
        StructField("days_to_first_purchase", LongType()),
        *FLAG_FIELDS,
    ]
)
CLEAN_NAMES = CLEAN_SCHEMA.fieldNames()

REJECTED_SCHEMA = StructType(
    [
        *RAW_SCHEMA.fields,
        *FLAG_FIELDS,
        StructField("rejection_reasons", ArrayType(StringType()), False),
    ]
)
REJECTED_NAMES = REJECTED_SCHEMA.fieldNames()

GOLD_SCHEMA = StructType([*CLEAN_SCHEMA.fields, StructField("cluster_id", LongType())])
GOLD_NAMES = GOLD_SCHEMA.fieldNames()

CLEAN_DESCRIPTIONS = {
    **{c.name: c.description for c in FEED},
    "days_to_first_purchase": "Purchase day minus signup day; 0 when signup was unknown",
    "signup_date_was_missing": "Signup day was unknown and was defaulted",
    "is_returned_was_missing": "Return flag was unknown and was defaulted",
}
REJECTED_DESCRIPTIONS = {
    **{n: "Raw text as received" for n in FEED_NAMES},
    "signup_date_was_missing": "Signup day was unknown",
    "is_returned_was_missing": "Return flag was unknown",
    "rejection_reasons": "Every rule the row broke, in rule order",
}
GOLD_DESCRIPTIONS = {**CLEAN_DESCRIPTIONS, "cluster_id": "Segment of the purchase, 1 to k"}

# Model features: one numeric and one categorical input.
NUMERIC_FEATURE = "amount"
CATEGORY_FEATURE = "item_category"
