"""Survivorship, the canonical-name flag and validity-date normalisation."""

# Every customer, claim and product row below is made up for the tests.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import customers, products
from claimlens.operators.conform import flag_canonical_name, normalize_validity_dates, survive_customers


def _by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_canonical_name_beats_recency(spark):
    rows = [
        (1, "Customer_1", "AT", "2019-01-01", "GOLD", 10.0),
        (1, "Alias_1", "AT", "2020-01-01", "PLATINUM", 10.0),
    ]
    assert _by_id(survive_customers(customers(spark, rows)))[1]["tier"] == "GOLD"


def test_recency_then_lifetime_value(spark):
    rows = [
        (2, "Customer_2", "AT", "2019-01-01", "GOLD", 10.0),
        (2, "Customer_2", "AT", "2020-01-01", "SILVER", 10.0),
        (3, "Customer_3", "AT", "2020-01-01", "GOLD", 10.0),
        (3, "Customer_3", "AT", "2020-01-01", "BRONZE", 110.0),
        (4, "Customer_4", "AT", None, "GOLD", 10.0),
        (4, "Customer_4", "AT", "2001-01-01", "SILVER", None),
    ]
    got = _by_id(survive_customers(customers(spark, rows)))
    assert got[2]["tier"] == "SILVER"
    assert got[3]["tier"] == "BRONZE"
    assert got[4]["tier"] == "SILVER"  # a missing registration date sorts last


def test_null_name_ranks_below_a_different_name(spark):
    rows = [
        (5, None, "AT", "2021-01-01", "GOLD", 99.0),
        (5, "Someone Else", "AT", "2001-01-01", "SILVER", 1.0),
    ]
    assert _by_id(survive_customers(customers(spark, rows)))[5]["name"] == "Someone Else"


def test_full_tie_breaks_on_text_columns_and_ignores_partitioning(spark):
    rows = [
        (6, "Customer_6", "AT", "2020-01-01", "SILVER", 5.0),
        (6, "Customer_6", "AT", "2020-01-01", "GOLD", 5.0),
        (6, "Customer_6", "AT", "2020-01-01", None, 5.0),
    ]
    base = customers(spark, rows)
    for parts in (1, 2, 3, 7):
        shuffled = base.repartition(parts, F.rand(parts))
        assert _by_id(survive_customers(shuffled))[6]["tier"] == "GOLD"


def test_null_ids_are_dropped_and_result_is_idempotent(spark):
    rows = [
        (None, "Customer_", "AT", "2020-01-01", "GOLD", 1.0),
        (7, "customer_7", "AT", "2020-01-01", "GOLD", 1.0),
        (7, "Customer_7 ", "AT", "2021-01-01", "GOLD", 1.0),
        (8, "Customer_8", "DE", None, None, None),
        (8, "Customer_8", "DE", None, None, None),
    ]
    once = survive_customers(customers(spark, rows))
    twice = survive_customers(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert sorted(r["customer_id"] for r in once.collect()) == [7, 8]
    # Case and a trailing blank make both names non-canonical, so recency decides.
    assert _by_id(once)[7]["name"] == "Customer_7 "


def test_canonical_flag_is_exact_text(spark):
    rows = [
        (1, "Customer_1", "AT", None, None, None),
        (2, "customer_2", "AT", None, None, None),
        (3, " Customer_3", "AT", None, None, None),
        (4, None, "AT", None, None, None),
        (None, "Customer_", "AT", None, None, None),
        (-5, "Customer_-5", "AT", None, None, None),
        (6, "Customer_06", "AT", None, None, None),
    ]
    flags = {r["name"]: r["is_canonical_name"] for r in flag_canonical_name(customers(spark, rows)).collect()}
    assert flags == {
        "Customer_1": True,
        "customer_2": False,
        " Customer_3": False,
        None: None,
        "Customer_": None,
        "Customer_-5": True,
        "Customer_06": False,
    }


def test_validity_dates_accept_date_text_and_reject_the_rest(spark):
    rows = [
        ("A", 1, "2021-01-01", "2021-01-31 23:59:59"),
        ("A", 2, "2021-02-01T00:00", ""),
        ("A", 3, "bad", "2021-02-30"),
        ("A", 4, None, "2021/03/01"),
    ]
    got = {
        r["version"]: (r["effective_date"], r["end_date"])
        for r in normalize_validity_dates(products(spark, rows)).collect()
    }
    assert got == {
        1: (dt.date(2021, 1, 1), dt.date(2021, 1, 31)),
        2: (dt.date(2021, 2, 1), None),
        3: (None, None),
        4: (None, None),
    }
