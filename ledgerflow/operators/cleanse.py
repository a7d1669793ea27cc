"""Row validation and routing: normalise, parse, collect reasons, split.

All operators here are projections and filters over the raw table: they
never shuffle, and Catalyst fuses them with the scan and with whatever
aggregation follows into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.feed import FeedColumn
from ledgerflow.functions import parse, text

_PARSERS = {
    "date": parse.parse_date,
    "decimal": parse.parse_amount,
    "flag": parse.parse_flag,
}


def normalize(raw: DataFrame, columns: Sequence[FeedColumn] = feed.FEED) -> DataFrame:
    """Add ``<col>_norm`` (trimmed, NULL when missing) and, for optional
    columns, ``<col>_was_missing``.  Raw columns are kept unchanged."""
    exprs = []
    for c in columns:
        rule = text.normalize_required if c.required else text.normalize_optional
        exprs.append(rule(F.col(c.name)).alias(f"{c.name}_norm"))
    flags = [
        F.col(f"{c.name}_norm").isNull().alias(f"{c.name}_was_missing")
        for c in columns
        if not c.required
    ]
    return raw.select("*", *exprs).select("*", *flags)


def parse_typed(normed: DataFrame, columns: Sequence[FeedColumn] = feed.FEED) -> DataFrame:
    """Add ``<col>_typed`` for every non-text column; unparseable is NULL."""
    exprs = [
        _PARSERS[c.kind](F.col(f"{c.name}_norm")).alias(f"{c.name}_typed")
        for c in columns
        if c.kind in _PARSERS
    ]
    return normed.select("*", *exprs)


def rejection_reasons(rules: Sequence[tuple[str, Callable[[], Column]]]) -> Column:
    """Codes of the rules whose predicate is true, in rule order.

    Built by concatenating one- or zero-element arrays rather than by
    filtering NULLs out of an array, so the expression stays inside
    whole-stage code generation (higher-order functions do not).
    """
    none = F.array().cast("array<string>")
    return F.concat(
        *[F.when(F.coalesce(pred(), F.lit(False)), F.array(F.lit(code))).otherwise(none) for code, pred in rules]
    )


def validate(raw: DataFrame, columns=feed.FEED, rules=feed.RULES) -> DataFrame:
    """Raw columns plus norms, parsed values, missing flags and reasons."""
    wide = parse_typed(normalize(raw, columns), columns)
    return wide.withColumn("rejection_reasons", rejection_reasons(rules))


def normalized_view(validated: DataFrame) -> DataFrame:
    """Raw texts, their norms, the missing flags and the load metadata."""
    return validated.select(
        *feed.FEED_NAMES,
        *[f"{n}_norm" for n in feed.FEED_NAMES],
        "signup_date_was_missing",
        "is_returned_was_missing",
        *feed.LOAD_METADATA,
    )


def typed_view(validated: DataFrame) -> DataFrame:
    """Id, the four parsed values and the ingestion time."""
    return validated.select(
        "transaction_id",
        "purchase_date_typed",
        "signup_date_typed",
        "amount_typed",
        "is_returned_typed",
        "ingested_at",
    )


def validated_view(validated: DataFrame) -> DataFrame:
    """Raw texts, missing flags and reasons of every row."""
    return validated.select(*feed.REJECTED_NAMES)


def clean_columns(extra: Sequence[str] = ()) -> list[Column]:
    """Typed, defaulted clean columns computed from a validated row."""
    signup = F.coalesce(feed.typed("signup_date"), feed.typed("purchase_date"))
    return [
        feed.norm("transaction_id").alias("transaction_id"),
        feed.norm("customer_id").alias("customer_id"),
        signup.alias("signup_date"),
        feed.typed("purchase_date").alias("purchase_date"),
        feed.typed("amount").alias("amount"),
        feed.norm("item_category").alias("item_category"),
        F.coalesce(feed.typed("is_returned"), F.lit(False)).alias("is_returned"),
        F.datediff(feed.typed("purchase_date"), signup).cast("long").alias("days_to_first_purchase"),
        F.col("signup_date_was_missing"),
        F.col("is_returned_was_missing"),
        *[F.col(c) for c in extra],
    ]


def computed_once(validated: DataFrame) -> DataFrame:
    """The same rows, with every column evaluated once before any filter.

    Catalyst pushes a filter on ``rejection_reasons`` below the projections
    that compute it, inlining every trim, pattern match and cast into the
    predicate, where each is evaluated several times per row.  Passing the
    row through a one-row generator keeps the filter above the computed
    columns (about six times faster on the routing path).
    """
    return validated.select(F.inline(F.array(F.struct(*[F.col(c) for c in validated.columns]))))


def route_clean(validated: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows without a reason, as typed and defaulted clean columns."""
    return computed_once(validated).filter(F.size("rejection_reasons") == 0).select(*clean_columns(extra))


def route_rejected(validated: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows with any reason, as their untouched raw texts, flags and reasons."""
    return computed_once(validated).filter(F.size("rejection_reasons") > 0).select(*feed.REJECTED_NAMES, *extra)


def clean_of(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean rows of a raw table, computed lazily in one pass."""
    return route_clean(validate(raw), extra)


def rejected_of(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rejected rows of a raw table, computed lazily in one pass."""
    return route_rejected(validate(raw), extra)
