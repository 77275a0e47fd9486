"""Erasure of customers from a store: what goes, what stays, and what a stop on the way leaves behind."""

from __future__ import annotations

import glob

import pytest

from builders import STANDARD_PRODUCTS, claims, customers, products
from claimlens.plans import erasure
from claimlens.plans.fact import build_fact
from claimlens.sources.tables import Sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark, workdir):
    """A store with made-up customers: 7 is to be erased, 8 is not."""
    sources = Sources(
        claims(
            spark,
            [(1, 7, "2020-01-01", "AUTO", 10.0, "APPROVED", "AT"), (2, 8, "2020-01-01", "AUTO", 20.0, "PENDING", "AT")]
            + [(3, 7, "2020-01-01", "AUTO", 10.0, "APPROVED", "AT"), (4, None, None, None, None, None, None)],
        ),
        customers(
            spark,
            [(7, "Customer_7", "AT", "2015-01-01", "GOLD", 5.0), (7, "Alias_7", None, None, None, None)]
            + [(None, "Customer_7", "DE", None, None, None), (None, "Someone", "AT", "2015-01-01", "GOLD", 5.0)]
            + [(8, "Customer_8", "AT", "2016-01-01", None, 1.0), (None, None, None, None, None, None)],
        ),
        products(spark, STANDARD_PRODUCTS),
    )
    erasure.store_claims_data(spark, sources, workdir)
    return workdir, sources


def _erase(spark, store):
    return erasure.erase_customers(spark, store[0], store[1].products, spark.createDataFrame([(7,), (None,)], "customer_id long"))


def _check(spark, store):
    folder, sources = store
    found = {t: erasure.stored_table(spark, folder, t) for t in erasure.TABLES}
    assert [r[:2] for r in _rows(found["claims"])] == [(1, None), (2, 8), (3, None), (4, None)]
    assert [r[:2] for r in _rows(found["customers"])] == [(8, "Customer_8"), (None, None)]
    assert _rows(found["fact"]) == _rows(build_fact(Sources(found["claims"], found["customers"], sources.products)))
    assert {r["customer_id"] for r in found["customer_summary"].collect()} == {8, None}
    for table in erasure.TABLES:  # no other copy has any rows
        assert spark.read.parquet(f"{folder}/{table}").count() == found[table].count()


def test_erased_customers_are_nowhere_and_claims_stay(spark, store):
    assert _rows(_erase(spark, store)) == _rows(erasure.stored_table(spark, store[0], "fact"))
    _check(spark, store)
    copies = sorted(glob.glob(f"{store[0]}/fact/*"))
    _erase(spark, store)
    assert sorted(glob.glob(f"{store[0]}/fact/*")) == copies
    _check(spark, store)


@pytest.mark.parametrize("step", ["write_fact", "publish", "_empty_older_copies"])
def test_a_stopped_erasure_is_completed_by_the_next(spark, store, monkeypatch, step):
    def stop(*_args, **_kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(erasure, step, stop)
        _erase(spark, store)
    assert erasure.stored_table(spark, store[0], "fact").count() == 4
    _erase(spark, store)
    _check(spark, store)


def test_claims_of_other_customers_stay_where_they_are(spark, monkeypatch):
    joined = []
    join = erasure.skew_safe_join
    monkeypatch.setattr(erasure, "skew_safe_join", lambda left, *args: joined.append(left.count()) or join(left, *args))
    rows = [(i, i, "2020-01-01", "AUTO", 10.0, "APPROVED", "AT") for i in range(500)]
    sources = Sources(claims(spark, rows), customers(spark, []), products(spark, STANDARD_PRODUCTS))
    left = erasure.without_customers(sources, spark.createDataFrame([(7,)], "customer_id long")).claims
    assert {r["claim_id"]: r["customer_id"] for r in left.collect()} == {i: None if i == 7 else i for i in range(500)}
    assert 1 <= joined[0] < 100
