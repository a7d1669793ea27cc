"""Profiles and summaries of the raw, validated, clean and scored tables.

Every profile is one aggregation pass.  Groupings by customer use Spark's
map-side partial aggregation, so the hot customer that carries a large
share of the rows is reduced to one partial row per task before the
shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.functions import text
from ledgerflow.functions.time import month_text, utc_day

# Relative rank error of approximate percentiles: 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10_000


def is_clean() -> Column:
    """True for a validated row without a rejection reason."""
    return F.size("rejection_reasons") == 0


def raw_profile(raw: DataFrame, marker: str = text.MISSING_MARKER) -> DataFrame:
    """Rows, distinct raw ids and literal and SQL missing markers."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(feed.KEY).alias("distinct_transaction_ids"),
        F.count_if(F.col("signup_date") == marker).alias("signup_literal_null_rows"),
        F.count_if(F.col("is_returned") == marker).alias("returned_literal_null_rows"),
        F.count_if(F.col("signup_date").isNull()).alias("signup_sql_null_rows"),
        F.count_if(F.col("is_returned").isNull()).alias("returned_sql_null_rows"),
    )


def _sum_of(flags: Sequence[Column]) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(f.cast("int"), F.lit(0))
    return total


def hygiene_profile(raw: DataFrame, columns: Sequence[str] = feed.FEED_NAMES) -> DataFrame:
    """Blank and padded field values, and fully repeated rows."""
    per_row = raw.select(
        F.struct(*[F.col(c) for c in columns]).alias("row"),
        _sum_of([text.is_blank(F.col(c)) for c in columns]).alias("blank"),
        _sum_of([text.is_padded(F.col(c)) for c in columns]).alias("padded"),
    )
    groups = per_row.groupBy("row").agg(
        F.count(F.lit(1)).alias("n"), F.sum("blank").alias("blank"), F.sum("padded").alias("padded")
    )
    return groups.agg(
        F.coalesce(F.sum("blank"), F.lit(0)).cast("long").alias("blank_fields"),
        F.coalesce(F.sum("padded"), F.lit(0)).cast("long").alias("padded_fields"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicated_rows"),
        F.count_if(F.col("n") > 1).alias("duplicated_groups"),
    )


def tagged_counts(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """The three layers as one narrow union, for count reconciliation."""
    def part(df: DataFrame, side: str, sig: Column, ret: Column) -> DataFrame:
        return df.select(F.lit(side).alias("side"), sig.alias("sig_missing"), ret.alias("ret_missing"))

    return (
        part(raw, "raw", F.lit(False), F.lit(False))
        .unionByName(part(clean, "clean", F.col("signup_date_was_missing"), F.col("is_returned_was_missing")))
        .unionByName(part(rejected, "rejected", F.lit(False), F.lit(False)))
    )


def layer_reconciliation(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Row counts of the three layers and the clean imputations."""
    side = F.col("side")
    return tagged_counts(raw, clean, rejected).agg(
        F.count_if(side == "raw").alias("bronze_rows"),
        F.count_if(side == "clean").alias("cleaned_rows"),
        F.count_if(side == "rejected").alias("rejected_rows"),
        F.count_if((side == "clean") & F.col("sig_missing")).alias("cleaned_signup_imputations"),
        F.count_if((side == "clean") & F.col("ret_missing")).alias("cleaned_return_imputations"),
    )


def reason_histogram(rejected: DataFrame, codes: Sequence[str] = feed.REASON_CODES) -> DataFrame:
    """Rejected rows per reason; a row counts once under each of its reasons.

    The reason codes are a fixed list, so one aggregation of flag counts
    replaces exploding the arrays.
    """
    reasons = F.col("rejection_reasons")
    counts = rejected.agg(*[F.count_if(F.array_contains(reasons, c)).alias(f"n{i}") for i, c in enumerate(codes)])
    rows = F.array(*[F.struct(F.lit(c).alias("rejection_reason"), F.col(f"n{i}").alias("rejected_rows")) for i, c in enumerate(codes)])
    return (
        counts.select(F.inline(rows))
        .filter(F.col("rejected_rows") > 0)
        .orderBy(F.desc("rejected_rows"), "rejection_reason")
    )


def missingness_profile(validated: DataFrame) -> DataFrame:
    """Missing signup and return markers across raw, clean and rejected rows."""
    sig = F.col("signup_date_was_missing")
    ret = F.col("is_returned_was_missing")
    clean = is_clean()
    days = F.datediff(feed.typed("purchase_date"), F.coalesce(feed.typed("signup_date"), feed.typed("purchase_date")))
    zero = clean & (days == 0)
    aggs = []
    for name, cond in (("signup", sig), ("return", ret), ("both", sig & ret)):
        aggs += [
            F.count_if(cond).alias(f"{name}_raw"),
            F.count_if(cond & clean).alias(f"{name}_clean"),
            F.count_if(cond & ~clean).alias(f"{name}_rej"),
        ]
    aggs += [
        F.count_if(zero).alias("zero_clean"),
        F.count_if(zero & ~sig).alias("zero_observed"),
        F.count_if(zero & sig).alias("zero_imputed"),
    ]
    null = F.lit(None).cast("long")

    def row(cond: str, raw_c, clean_c, rej_c, obs, imp) -> Column:
        return F.struct(
            F.lit(cond).alias("condition"),
            raw_c.alias("raw_rows"),
            clean_c.alias("clean_rows"),
            rej_c.alias("rejected_rows"),
            obs.alias("observed_zero_gaps"),
            imp.alias("imputed_zero_gaps"),
        )

    rows = F.array(
        *[
            row(f"{n}_missing", F.col(f"{n}_raw"), F.col(f"{n}_clean"), F.col(f"{n}_rej"), null, null)
            for n in ("signup", "return", "both")
        ],
        row("zero_gap", null, F.col("zero_clean"), null, F.col("zero_observed"), F.col("zero_imputed")),
    )
    return validated.agg(*aggs).select(F.inline(rows))


def entity_profile(validated: DataFrame) -> DataFrame:
    """Distinct and repeat customers, the largest one, and conflicting attributes.

    One grouping by the normalised customer id serves both the raw and the
    clean counts.  Only categories are counted as distinct values: signup dates
    differ when the first and the last do, which takes no further rows.
    """
    clean = is_clean()
    customer = feed.norm("customer_id")
    observed_signup = F.when(clean & ~F.col("signup_date_was_missing"), feed.typed("signup_date"))
    per_customer = (
        validated.filter(customer.isNotNull())
        .groupBy(customer.alias("customer_id"))
        .agg(
            F.count_if(clean).alias("clean_rows"),
            F.min(observed_signup).alias("first_signup"),
            F.max(observed_signup).alias("last_signup"),
            F.count_distinct(F.when(clean, feed.norm("item_category"))).alias("categories"),
        )
    )
    n = F.col("clean_rows")
    return per_customer.agg(
        F.count(F.lit(1)).alias("raw_distinct_customers"),
        F.count_if(n > 0).alias("clean_distinct_customers"),
        F.count_if(n > 1).alias("repeat_customers"),
        F.coalesce(F.max(n), F.lit(0)).cast("long").alias("max_rows_per_customer"),
        F.count_if(F.col("first_signup") < F.col("last_signup")).alias("customers_multi_signup"),
        F.count_if(F.col("categories") > 1).alias("customers_multi_category"),
    )


def signup_conflicts(clean: DataFrame) -> DataFrame:
    """Customers with two or more observed signup dates."""
    return (
        clean.filter(~F.col("signup_date_was_missing"))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("signup_date").alias("signup_dates"),
            F.min("signup_date").alias("first_signup"),
            F.max("signup_date").alias("last_signup"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("signup_dates") >= 2)
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """One row per customer: count, exact spend, purchase range, returns, categories."""
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(feed.CLEAN_SCHEMA["amount"].dataType).alias("total_amount"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.count_if("is_returned").alias("returned_transactions"),
        F.count_distinct("item_category").alias("distinct_categories"),
    )


def approx_median(col: Column) -> Column:
    return F.percentile_approx(col, 0.5, PERCENTILE_ACCURACY)


def distribution_profile(clean: DataFrame) -> DataFrame:
    """Amount range and mean, date ranges and signup gaps of the clean rows."""
    observed = ~F.col("signup_date_was_missing")
    return clean.agg(
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.avg("amount").cast("double").alias("amount_mean"),
        F.min("purchase_date").alias("purchase_min"),
        F.max("purchase_date").alias("purchase_max"),
        F.min(F.when(observed, F.col("signup_date"))).alias("signup_min"),
        F.max(F.when(observed, F.col("signup_date"))).alias("signup_max"),
        F.max("days_to_first_purchase").alias("gap_max"),
        approx_median(F.when(observed, F.col("days_to_first_purchase"))).cast("long").alias("gap_median_observed"),
    )


def amount_quartiles(clean: DataFrame) -> DataFrame:
    """Approximate quartiles of amount per category and over all rows (NULL)."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    amount_type = feed.CLEAN_SCHEMA["amount"].dataType
    return (
        clean.rollup("item_category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "item_category",
            "rows",
            F.col("q")[0].cast(amount_type).alias("q1"),
            F.col("q")[1].cast(amount_type).alias("q2"),
            F.col("q")[2].cast(amount_type).alias("q3"),
        )
    )


def group_median(df: DataFrame, group: str, col: str, name: str) -> DataFrame:
    """Row count and approximate median of ``col`` per ``group``."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_median(F.col(col)).cast(df.schema[col].dataType).alias(name),
    )


def return_rate_columns() -> list[Column]:
    returned = F.col("is_returned")
    known = ~F.col("is_returned_was_missing")
    return [
        (F.count_if(returned) / F.count(F.lit(1))).alias("return_rate_after_defaulting"),
        F.try_divide(F.count_if(returned & known), F.count_if(known).cast("double")).alias("return_rate_when_known"),
    ]


def return_rates(clean: DataFrame, group: str) -> DataFrame:
    """Return rates per ``group`` after defaulting and among known flags."""
    known = ~F.col("is_returned_was_missing")
    return clean.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(known).alias("known_rows"),
        *return_rate_columns(),
    )


def category_validity(validated: DataFrame) -> DataFrame:
    """Per normalised category: raw, clean and rejected rows, clean mean amount."""
    clean = is_clean()
    return validated.groupBy(feed.norm("item_category").alias("item_category")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("rejected_rows"),
        F.avg(F.when(clean, feed.typed("amount"))).cast("double").alias("clean_mean_amount"),
    )


def daily_intake(validated: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows received, clean, rejected, and files."""
    clean = is_clean()
    return validated.groupBy(utc_day(F.col("ingested_at")).alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("rejected_rows"),
        F.count_distinct("source_file").alias("files"),
    )


def late_arrivals(clean_with_time: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Per purchase month with late rows: late rows, their largest lag, all rows."""
    lag = F.datediff(utc_day(F.col("ingested_at")), F.col("purchase_date")).cast("long")
    late = lag > max_lag_days
    return (
        clean_with_time.groupBy(month_text(F.col("purchase_date")).alias("purchase_month"))
        .agg(
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, lag)).alias("max_lag_days"),
            F.count(F.lit(1)).alias("all_rows"),
        )
        .filter(F.col("late_rows") > 0)
    )


def file_quality(validated: DataFrame, codes: Sequence[str] = feed.REASON_CODES) -> DataFrame:
    """Per source file: rows, clean and rejected rows, the most frequent reason."""
    clean = is_clean()
    reasons = F.col("rejection_reasons")
    per_file = validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("rejected_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        *[F.count_if(F.array_contains(reasons, c)).alias(f"n{i}") for i, c in enumerate(codes)],
    )
    # Most frequent first, then alphabetically first: sort by (-count, code).
    ranked = F.array_sort(
        F.array(*[F.struct((-F.col(f"n{i}")).alias("neg"), F.lit(c).alias("code")) for i, c in enumerate(codes)])
    )
    top = F.when(F.col("rejected_rows") > 0, ranked[0]["code"])
    return per_file.select(
        "source_file", "rows", "clean_rows", "rejected_rows", top.alias("top_reason"),
        "first_ingested_at", "last_ingested_at",
    )
