"""Reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import feed
from ledgerflow.operators import cleanse, profile
from ledgerflow.plans import gold, reports


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        ("T1", "A", "2024-12-30", "2025-01-02", "10", "Books", True, 3, False, False),
        ("T2", "A", "2025-01-05", "2025-01-05", "20", "Books", False, 0, True, False),
        ("T3", "B", "2025-01-01", "2025-02-10", "30", "Books", False, 40, False, True),
        ("T4", "A", "2025-03-01", "2025-03-01", "5.5", "Toys", True, 0, False, False),
        ("T5", "C", "2025-01-09", "2025-01-31", "40", "Books", False, 22, False, False),
    ]
    typed = [(t, c, day(s), day(p), Decimal(a), k, *rest) for t, c, s, p, a, k, *rest in rows]
    return spark.createDataFrame(typed, feed.CLEAN_SCHEMA)


def values(df, key=0):
    return {r[key]: tuple(float(x) if isinstance(x, Decimal) else x for i, x in enumerate(r) if i != key) for r in df.collect()}


def test_medians_and_quartiles(clean):
    assert values(profile.group_median(clean, "item_category", "amount", "m")) == {"Books": (4, 20.0), "Toys": (1, 5.5)}
    assert values(profile.amount_quartiles(clean)) == {"Books": (4, 10.0, 20.0, 30.0), "Toys": (1, 5.5, 5.5, 5.5), None: (5, 10.0, 20.0, 30.0)}


def test_distribution_of_amounts_and_days(clean):
    row = profile.distribution_profile(clean).first()
    assert (float(row["amount_min"]), float(row["amount_max"]), row["amount_mean"]) == (5.5, 40.0, pytest.approx(21.1))
    assert tuple(row)[3:] == (day("2025-01-02"), day("2025-03-01"), day("2024-12-30"), day("2025-03-01"), 40, 3)


def test_profile_of_each_segment(clean):
    segments = clean.selectExpr("*", "cast(if(amount < 25, 1, 2) as bigint) as cluster_id")
    assert values(gold.cluster_profile_of(segments)) == {
        1: (3, 1, 11.83, 10.0, pytest.approx(2 / 3), pytest.approx(2 / 3)),
        2: (2, 2, 35.0, 30.0, 0.0, 0.0),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_revision_and_cohorts_add_up_to_all_sales(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    monthly = {r["purchase_month"]: (r["transactions"], r["sales_amount"], r["returned_amount"]) for r in reports.monthly_sales_report(spark, tables).where("item_category is null").collect()}
    revisions = reports.sales_revisions(spark, tables).collect()
    last = max(r["as_of_month"] for r in revisions)
    assert {r["purchase_month"]: (r["transactions"], r["sales_amount"], r["returned_amount"]) for r in revisions if r["as_of_month"] == last} == monthly
    cohorts = reports.customer_cohorts(spark, tables).collect()
    assert sum(r["sales_amount"] for r in cohorts) == sum(sales for _, sales, _ in monthly.values())
    assert all(r["retention"] == 1 for r in cohorts if r["months_since"] == 0)
    assert cleanse.clean_of(reports.raw_of(spark, tables)).select("customer_id").distinct().count() >= sum(r["cohort_customers"] for r in cohorts if r["months_since"] == 0)


def test_customer_profile_groups_each_row_once(spark):
    rows = [
        ("T1", "A", "2025-01-01", "2025-01-05", "10", "Books", "TRUE"),
        ("T2", " A ", "2025-01-02", "2025-01-05", "10", "Books", "TRUE"),
        ("T3", "B", "2025-01-01", "2025-01-05", "10", "Books", "TRUE"),
        ("T4", "B", "NULL", "2025-01-06", "10", "Toys", "TRUE"),
        ("T5", "C", "2025-01-01", "2025-01-05", "-1", "Books", "TRUE"),
    ]
    found = profile.entity_profile(cleanse.validate(spark.createDataFrame(rows, feed.RAW_SCHEMA)))
    assert tuple(found.first()) == (3, 2, 2, 2, 1, 1)
    # An Expand step would hold several copies of every row in memory.
    assert "Expand" not in found._jdf.queryExecution().toString()
