"""Silver: validate every raw row once, gate the split, publish, audit.

``run_silver`` is the production job.  The other functions of
``(spark, tables_dir)`` are the reports and views of the Silver layer; they
derive the clean and rejected rows lazily from the raw table, so each runs
as one scan fused with its aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.operators import checks, cleanse, history, profile, reconcile
from ledgerflow.operators.publish import Warehouse
from ledgerflow.workspace import new_run_dir, read_table, scratch_dir, stage, warehouse_dir

SILVER = "retail_silver"
CLEAN_TABLE = "cleaned_transactions"
REJECTED_TABLE = "rejected_transactions"


def raw_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed."""
    return read_table(spark, tables_dir, "txn_raw")


def validated_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.validate(raw_of(spark, tables_dir))


# ---------------------------------------------------------------- gates


def publish_gate(raw: DataFrame, validated: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """The four pre-publication checks of a staged split, in gate order."""
    required = [c for c in feed.CLEAN_NAMES if not c.endswith("_was_missing")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    broken = (
        (F.col("amount") <= 0)
        | (F.col("signup_date") > F.col("purchase_date"))
        | ~F.col("days_to_first_purchase").eqNullSafe(
            F.datediff("purchase_date", "signup_date").cast("long")
        )
    )
    false = F.lit(False)
    tagged = (
        raw.select(F.lit("raw").alias("side"), false.alias("null_row"), false.alias("broken"))
        .unionByName(validated.select(F.lit("validated").alias("side"), false.alias("null_row"), false.alias("broken")))
        .unionByName(clean.select(F.lit("clean").alias("side"), any_null.alias("null_row"), F.coalesce(broken, false).alias("broken")))
        .unionByName(rejected.select(F.lit("rejected").alias("side"), false.alias("null_row"), false.alias("broken")))
    )
    side = F.col("side")
    counts = tagged.agg(
        F.count_if(side == "raw").alias("n_raw"),
        F.count_if(side == "validated").alias("n_val"),
        F.count_if(side == "clean").alias("n_clean"),
        F.count_if(side == "rejected").alias("n_rej"),
        F.count_if(F.col("null_row")).alias("null_rows"),
        F.count_if(F.col("broken")).alias("broken_rows"),
    )
    return checks.report_of_columns(
        counts,
        [
            ("validated_retains_raw", F.abs(F.col("n_val") - F.col("n_raw"))),
            ("split_is_complete", F.abs(F.col("n_clean") + F.col("n_rej") - F.col("n_val"))),
            ("clean_required_fields", F.col("null_rows")),
            ("clean_business_rules", F.col("broken_rows")),
        ],
    )


def assertions_report(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """The thirteen post-publication assertions over published Silver tables."""
    spark = raw.sparkSession
    schemas = checks.report_of_values(
        spark,
        [
            ("clean_schema", checks.schema_mismatch(clean.schema, feed.CLEAN_SCHEMA)),
            ("rejected_schema", checks.schema_mismatch(rejected.schema, feed.REJECTED_SCHEMA)),
        ],
    )
    gap = F.datediff("purchase_date", "signup_date").cast("long")
    days = F.col("days_to_first_purchase")
    clean_checks = checks.report(
        clean,
        [
            ("clean_not_null", checks.not_null_violations(feed.CLEAN_NAMES)),
            (
                "clean_rules",
                checks.count_where(
                    (F.col("amount") <= 0)
                    | (F.col("signup_date") > F.col("purchase_date"))
                    | ~days.eqNullSafe(gap)
                    | (days < 0)
                ),
            ),
        ],
    )
    by_id = checks.report_of_columns(
        reconcile.split_audit(raw, clean, rejected),
        [
            ("clean_unique_ids", F.col("clean_repeats")),
            ("rejected_unique_ids", F.col("rejected_repeats")),
            ("row_counts", F.abs(F.col("raw_rows") - F.col("clean_rows") - F.col("rejected_rows"))),
            ("ids_disjoint", F.col("shared_ids")),
            ("ids_lost", F.col("lost_ids")),
            ("ids_invented", F.col("invented_ids")),
            ("clean_lineage", F.col("clean_differences")),
            ("rejected_lineage", F.col("rejected_differences")),
        ],
    )
    reasons = F.col("rejection_reasons")
    populated = checks.report(
        rejected,
        [("reasons_populated", checks.count_where((F.size(reasons) <= 0) | F.exists(reasons, lambda r: r.isNull())))],
    )
    order = [
        "clean_schema", "rejected_schema", "clean_not_null", "clean_rules", "clean_unique_ids",
        "rejected_unique_ids", "row_counts", "ids_disjoint", "ids_lost", "ids_invented",
        "reasons_populated", "clean_lineage", "rejected_lineage",
    ]
    combined = checks.combine([schemas, clean_checks, by_id, populated])
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check"))
    return combined.orderBy(rank).select("check", "violations", "passed")


# ---------------------------------------------------------------- the job


@dataclass
class SilverRun:
    validated: DataFrame
    clean: DataFrame
    rejected: DataFrame
    gate: list
    audit: list
    reconciliation: list
    histogram: list


def run_silver(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    work_dir: str,
) -> SilverRun:
    """Validate once, write, gate what was written, publish rejected then clean, then audit.

    Raises ``GateFailed`` before publishing anything when a gate check
    fails; the previously published tables then stay as they were.
    ``validated`` of the result is read from ``work_dir``.
    """
    validated = stage(cleanse.validate(raw), f"{work_dir}/validated")
    gate = []
    pub_rejected, pub_clean = warehouse.publish_all(
        [
            (cleanse.route_rejected(validated), SILVER, REJECTED_TABLE, "Raw rows that failed validation, with every reason", feed.REJECTED_DESCRIPTIONS),
            (cleanse.route_clean(validated), SILVER, CLEAN_TABLE, "Validated, typed and defaulted purchases", feed.CLEAN_DESCRIPTIONS),
        ],
        lambda rejected, clean: gate.extend(checks.enforce(publish_gate(raw, validated, clean, rejected))),
    )
    audit = [tuple(r) for r in assertions_report(raw, pub_clean, pub_rejected).collect()]
    recon = [tuple(r) for r in profile.layer_reconciliation(raw, pub_clean, pub_rejected).collect()]
    hist = [tuple(r) for r in profile.reason_histogram(pub_rejected).collect()]
    return SilverRun(validated, pub_clean, pub_rejected, gate, audit, recon, hist)


def _run(spark: SparkSession, tables_dir: str, job: str) -> SilverRun:
    with scratch_dir(spark, job) as work:
        return run_silver(spark, raw_of(spark, tables_dir), Warehouse(spark, warehouse_dir(spark)), work)


# ---------------------------------------------------------------- queries


def normalized_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts beside their trimmed, missing-aware norms."""
    return cleanse.normalized_view(validated_of(spark, tables_dir))


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed dates, amounts and flags of every raw row."""
    return cleanse.typed_view(validated_of(spark, tables_dir))


def silver_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with all rejection reasons that apply, in rule order."""
    return cleanse.validated_view(validated_of(spark, tables_dir))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Silver job and return the published clean table."""
    return _run(spark, tables_dir, "silver").clean


def silver_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Silver job and return the published rejected table."""
    return _run(spark, tables_dir, "silver").rejected


def silver_publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four gate checks over a freshly staged split."""
    raw = raw_of(spark, tables_dir)
    with scratch_dir(spark, "silver-gate") as work:
        validated = stage(cleanse.validate(raw), f"{work}/validated")
        return checks.kept(publish_gate(raw, validated, cleanse.route_clean(validated), cleanse.route_rejected(validated)))


def silver_assertions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen Silver assertions over freshly published tables."""
    run = _run(spark, tables_dir, "silver")
    return spark.createDataFrame(run.audit, checks.REPORT_DDL)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, clean and rejected row counts and clean imputations."""
    v = validated_of(spark, tables_dir)
    clean = profile.is_clean()
    return v.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(clean).alias("cleaned_rows"),
        F.count_if(~clean).alias("rejected_rows"),
        F.count_if(clean & F.col("signup_date_was_missing")).alias("cleaned_signup_imputations"),
        F.count_if(clean & F.col("is_returned_was_missing")).alias("cleaned_return_imputations"),
    )


def reason_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason code, most frequent first."""
    return profile.reason_histogram(cleanse.route_rejected(validated_of(spark, tables_dir)))


def missingness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing signup and return markers across the split."""
    return profile.missingness_profile(validated_of(spark, tables_dir))


def keys_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in both the clean and the rejected output."""
    v = validated_of(spark, tables_dir)
    return reconcile.keys_in_both(cleanse.route_clean(v), cleanse.route_rejected(v))


def keys_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids lost or invented by the split, compared after normalisation."""
    raw = raw_of(spark, tables_dir)
    v = cleanse.validate(raw)
    return reconcile.keys_coverage(raw, [cleanse.route_clean(v), cleanse.route_rejected(v)])


def lineage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and columns where Silver disagrees with re-derivation from raw."""
    raw = raw_of(spark, tables_dir)
    v = stage(cleanse.validate(raw), f"{new_run_dir(spark, 'lineage')}/validated")
    return reconcile.lineage_mismatches(cleanse.route_clean(v), cleanse.route_rejected(v), raw)


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids received more than once, with distinct versions."""
    return reconcile.duplicate_keys(raw_of(spark, tables_dir))


def resent_keyed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields changed between an id's first and last received version."""
    return reconcile.resent_changes(raw_of(spark, tables_dir))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received version of each transaction with the time span it held."""
    return history.version_history(raw_of(spark, tables_dir))


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of a self-join on the normalised id, without running it."""
    return reconcile.join_fanout(raw_of(spark, tables_dir), reconcile.normalized_key())
