"""Reports over the validated and clean rows: customers, distributions,
categories, intake and late arrivals.

Each report derives the rows it needs from the raw table lazily, so it runs
as one scan plus one aggregation (two for per-customer roll-ups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cleanse, history, profile, spelling
from ledgerflow.plans.silver import raw_of, validated_of
from ledgerflow.plans.streams import silver_upsert_latest
from ledgerflow.workspace import read_table


def clean_of(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return cleanse.clean_of(raw_of(spark, tables_dir), extra)


def entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and repeat customers and conflicting attributes."""
    return profile.entity_profile(validated_of(spark, tables_dir))


def customer_signup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers reporting more than one observed signup date."""
    return profile.signup_conflicts(clean_of(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases rolled up to one row per customer."""
    return profile.customer_summary(clean_of(spark, tables_dir))


def distribution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, date and signup-gap distribution of the clean rows."""
    return profile.distribution_profile(clean_of(spark, tables_dir))


def amount_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quartiles per category and overall."""
    return profile.amount_quartiles(clean_of(spark, tables_dir))


def group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median clean amount per item category."""
    return profile.group_median(clean_of(spark, tables_dir), "item_category", "amount", "median_amount")


def return_rates_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rates per category, after defaulting and among known flags."""
    return profile.return_rates(clean_of(spark, tables_dir), "item_category")


def category_validity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised category: raw, clean and rejected rows, clean mean."""
    return profile.category_validity(validated_of(spark, tables_dir))


def daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC ingestion day: received, clean and rejected rows, files."""
    return profile.daily_intake(validated_of(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows ingested more than a week after purchase, per month."""
    return profile.late_arrivals(clean_of(spark, tables_dir, ("ingested_at",)))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, clean and rejected rows, the top reason."""
    return profile.file_quality(validated_of(spark, tables_dir))


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and returns per purchase month and category, each transaction once in its newest version."""
    return history.monthly_sales(silver_upsert_latest(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: who buys again, and for how much."""
    return history.customer_cohorts(silver_upsert_latest(spark, tables_dir))


def sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase month's sales as they stood at every month end."""
    return history.sales_revisions(raw_of(spark, tables_dir))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item categories that differ only in case, white space or Unicode form, which the model takes for different ones."""
    weights = read_table(spark, tables_dir, "model_centroids").select(F.explode("categorical_value").alias("w"))
    found = spelling.spellings(clean_of(spark, tables_dir), "item_category", weights.select(F.col("w.category").alias("item_category")))
    return found.withColumnsRenamed({"rows": "clean_rows", "preferred": "preferred_category", "is_known": "in_model"})
