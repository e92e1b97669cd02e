"""Frequent itemsets and rules against brute-force enumeration."""

import itertools
import math

import pytest

from shopvalue.operators import basket
from shopvalue.schemas import CLEAN_COLUMNS

CLEAN_DDL = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
             "UnitPrice decimal(18,4), CustomerID string, Country string, TotalPrice decimal(28,4)")


def lines(spark):
    # made-up baskets, with a repeated code, a null code and a null invoice
    invoices = {"1": ["A", "B", "C"], "2": ["A", "B"], "3": ["A", "C", "C"], "4": ["B", "C"], "5": ["A", "B", "C", "D"],
                "6": [None, "A"], "7": ["D"]}
    rows = [(inv, code, "d", 1, None, None, "9", "UK", None) for inv, codes in invoices.items() for code in codes]
    rows.append((None, "A", "d", 1, None, None, "9", "UK", None))
    return spark.createDataFrame(rows, CLEAN_DDL), invoices


def brute(invoices, min_support):
    sets = [frozenset(c for c in codes if c is not None) for codes in invoices.values()]
    n = len(sets)
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            freq = sum(1 for s in sets if set(combo) <= s)
            if freq >= min_support * n and freq > 0:
                out[combo] = freq
    return out, n


@pytest.mark.parametrize("min_support", [0.2, 2 / 7, 0.5])
def test_itemsets_match_brute_force(spark, min_support):
    tx, invoices = lines(spark)
    got = {tuple(r.items): (r.freq, r.support) for r in basket.frequent_itemsets(tx, min_support).collect()}
    want, n = brute(invoices, min_support)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(math.isclose(s, f / n) for f, s in got.values())


def test_rules_match_brute_force(spark):
    tx, invoices = lines(spark)
    sets, n = brute(invoices, 0.2)
    rules = {(tuple(r.antecedent), r.consequent): r for r in
             basket.association_rules(basket.frequent_itemsets(tx, 0.2), n, 0.3).collect()}
    want = {}
    for s, f in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = f / sets[a]
            if conf >= 0.3:
                want[(a, c)] = (conf, f / n, conf / (sets[(c,)] / n))
    assert set(rules) == set(want)
    for k, (conf, sup, lift) in want.items():
        assert rules[k].confidence == pytest.approx(conf)
        assert rules[k].support == pytest.approx(sup)
        assert rules[k].lift == pytest.approx(lift)


def test_rules_read_the_lines_once(spark):
    tx, invoices = lines(spark)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    basket.basket_rules(tx.select("InvoiceNo", "StockCode").mapInArrow(count, "InvoiceNo string, StockCode string"), 0.2).collect()
    assert read.value == sum(map(len, invoices.values())) + 1
