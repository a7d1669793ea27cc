"""Row validation: golden cases, strict parsing, and split laws."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.functions import text
from ledgerflow.operators import cleanse

# A made-up purchase that passes every rule.
BASE = {
    "customer_id": "buyer-77",
    "signup_date": "2023-11-30",
    "purchase_date": "2024-02-29",
    "amount": "48.15",
    "item_category": "Garden",
    "is_returned": "false",
}

# Rows that several rules judge at once: (changes to BASE, reasons in rule order).
REJECTED = {
    "nothing known": ({c: None for c in BASE}, [
        "customer_id_missing", "purchase_date_missing", "amount_missing", "item_category_missing"]),
    "all malformed": ({"signup_date": "soon", "purchase_date": "29.02.2024", "amount": "48,15", "is_returned": "no"}, [
        "purchase_date_unparseable", "amount_unparseable", "signup_date_unparseable", "is_returned_unparseable"]),
    "late signup, free item": ({"signup_date": "2024-3-1", "amount": "0.0000000004"}, [
        "amount_not_positive", "signup_date_after_purchase"]),
    "marker in padding": ({"customer_id": "\tNULL\r\n", "amount": "NULL "}, ["customer_id_missing", "amount_missing"]),
    "marker in lower case": ({"amount": "null", "is_returned": "null"}, ["amount_unparseable", "is_returned_unparseable"]),
    "optional texts blank": ({"signup_date": "\t", "is_returned": "\n"}, ["signup_date_unparseable", "is_returned_unparseable"]),
    "signup unreadable beside unreadable purchase": ({"signup_date": "2024-02-30", "purchase_date": "2023-02-29"}, [
        "purchase_date_unparseable", "signup_date_unparseable"]),
}

# Rows that pass: (changes to BASE, some values of the clean row).
CLEAN = {
    "as it is": ({}, {"amount": Decimal("48.15"), "days_to_first_purchase": 91, "is_returned": False}),
    "padded": ({"amount": " 1e2\t", "is_returned": "\tTrUe", "signup_date": "2024-2-28 "},
               {"amount": Decimal(100), "is_returned": True, "days_to_first_purchase": 1}),
    "optional texts unknown": ({"signup_date": None, "is_returned": "NULL"}, {
        "signup_date": dt.date(2024, 2, 29), "signup_date_was_missing": True, "days_to_first_purchase": 0,
        "is_returned": False, "is_returned_was_missing": True}),
    "words that look missing": ({"item_category": "null", "customer_id": "\u00a0"}, {"item_category": "null", "customer_id": "\u00a0"}),
}


def raw_frame(spark, rows):
    data = [tuple(r.get(c) for c in feed.FEED_NAMES) + ("f.csv", dt.datetime(2026, 1, 6)) for r in rows]
    return spark.createDataFrame(data, "transaction_id string, customer_id string, signup_date string, "
                                 "purchase_date string, amount string, item_category string, is_returned string, "
                                 "source_file string, ingested_at timestamp")


def case_rows(cases):
    return [{"transaction_id": name, **BASE, **changes} for name, (changes, _) in cases.items()]


def test_rejected_rows_keep_their_texts_and_list_all_reasons(spark):
    validated = cleanse.validate(raw_frame(spark, case_rows(REJECTED | CLEAN) + [{**BASE, "transaction_id": " "}]))
    found = {r["transaction_id"]: r for r in cleanse.route_rejected(validated).collect()}
    assert found.pop(" ")["rejection_reasons"] == ["transaction_id_missing"]
    assert {name: r["rejection_reasons"] for name, r in found.items()} == {name: reasons for name, (_, reasons) in REJECTED.items()}
    for row in case_rows(REJECTED):
        assert found[row["transaction_id"]].asDict().items() >= row.items()


def test_clean_rows_are_typed_and_defaulted(spark):
    clean = cleanse.route_clean(cleanse.validate(raw_frame(spark, case_rows(REJECTED | CLEAN))))
    found = {r["transaction_id"]: r.asDict() for r in clean.collect()}
    assert set(found) == set(CLEAN)
    for name, (_, values) in CLEAN.items():
        assert found[name].items() >= values.items(), name
    assert [(f.name, f.dataType) for f in clean.schema] == [(f.name, f.dataType) for f in feed.CLEAN_SCHEMA]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-3-7", dt.date(2025, 3, 7)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2025", None),
        ("2025-03", None),
        ("2025/03/07", None),
        ("2025-03-07 10:00:00", None),
        ("2025-02-31", None),
        ("0000-01-01", None),
        ("2025-03-07T1", None),
        ("２０２５-03-07", None),
    ],
)
def test_date_parsing(spark, text, expected):
    df = raw_frame(spark, [{"transaction_id": "T", **BASE, "purchase_date": text, "signup_date": "NULL"}])
    row = cleanse.validate(df).select("purchase_date_typed").first()
    assert row[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("+3.00", Decimal("3")),
        (".5", Decimal("0.5")),
        ("5.", Decimal("5")),
        ("1e3", Decimal("1000")),
        ("1,000", None),
        ("1_000", None),
        ("NaN", None),
        ("1e29", None),
        ("١٢٣", None),
        ("$5.00", None),
        ("0.0000000004", Decimal("0")),
        ("0.0000000005", Decimal("0.000000001")),
        ("123.1234567890123456789012345678", Decimal("123.123456789")),
    ],
)
def test_amount_parsing(spark, text, expected):
    df = raw_frame(spark, [{"transaction_id": "T", **BASE, "amount": text}])
    row = cleanse.validate(df).select("amount_typed", "rejection_reasons").first()
    assert row[0] == expected
    if expected == 0:
        assert row[1] == ["amount_not_positive"]


@pytest.mark.parametrize("text", ["yes", "t", "1", "0", "null", "maybe"])
def test_flag_words_are_unparseable(spark, text):
    df = raw_frame(spark, [{"transaction_id": "T", **BASE, "is_returned": text}])
    assert cleanse.validate(df).select("rejection_reasons").first()[0] == ["is_returned_unparseable"]


def test_sql_null_optional_is_defaulted(spark):
    df = raw_frame(spark, [{"transaction_id": "T", **BASE, "signup_date": None, "is_returned": None}])
    row = cleanse.route_clean(cleanse.validate(df)).first()
    assert row["signup_date_was_missing"] and row["is_returned_was_missing"]
    assert row["signup_date"] == dt.date(2024, 2, 29)


def test_padded_id_is_trimmed(spark):
    df = raw_frame(spark, [{"transaction_id": " \tT9 ", **BASE}])
    assert cleanse.route_clean(cleanse.validate(df)).first()["transaction_id"] == "T9"


def test_no_python_and_no_shuffle_in_validation(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet")
    plan = cleanse.route_clean(cleanse.validate(raw))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# Made-up feed texts for property tests, including padding and markers.
_TEXTS = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "NULL", " NULL ", "null", "TRUE", "false", "2025-01-02", "2025-13-01",
                     "10.50", "-3", "0", "1e2", "Home", " Home\t"]),
    st.text(alphabet=" \tab1-.", max_size=6),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.fixed_dictionaries({c: _TEXTS for c in feed.FEED_NAMES}), min_size=1, max_size=12))
def test_split_is_lossless_and_disjoint(spark, rows):
    raw = raw_frame(spark, rows)
    validated = cleanse.validate(raw)
    clean = cleanse.route_clean(validated).count()
    rejected = cleanse.route_rejected(validated)
    assert clean + rejected.count() == len(rows)
    raw_texts = sorted(tuple(r.get(c) or "\0" for c in feed.FEED_NAMES) for r in rows)
    for r in rejected.collect():
        assert tuple(r[c] or "\0" for c in feed.FEED_NAMES) in raw_texts
        assert r["rejection_reasons"] and None not in r["rejection_reasons"]
    repartitioned = cleanse.route_clean(cleanse.validate(raw.repartition(3))).count()
    assert repartitioned == clean
    assert cleanse.route_clean(validated).filter(F.col("amount") <= 0).count() == 0


def test_trim_removes_spaces_tabs_and_line_ends_only(spark):
    texts = {"a b": "a b", " a": "a", "a\r\n": "a", "\t": "", "": "", None: None, "\x0b a": "\x0b a", "\x01 ": "\x01", "\u00a0a ": "\u00a0a"}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text.strip_ws(F.col("t")))
    assert dict(map(tuple, found.collect())) == texts
