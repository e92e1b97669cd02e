"""Purchase sequences against enumeration of every chain of orders."""

import datetime as dt
import random

import numpy as np
import pytest

from shopvalue.operators.sequences import MANY_ORDERS, SequenceCounter, purchase_sequences

TX = "CustomerID string, InvoiceDate timestamp_ntz, StockCode string"


def chains(orders, gap):
    """Every sequence of codes that one customer's (time, code) pairs hold."""
    found, waiting = set(), [((code,), at) for at, code in orders]
    seen = set(waiting)
    while waiting:
        sequence, at = waiting.pop()
        found.add(sequence)
        for later, code in orders:
            step = ((*sequence, code), later)
            if at < later <= at + gap and step not in seen:
                seen.add(step)
                waiting.append(step)
    return found


@pytest.mark.parametrize("min_support", [0.1, 0.25])
def test_sequences_match_enumeration(spark, min_support):
    # made-up orders: codes that recur, several codes at one time, gaps of exactly 30 days, repeated and incomplete lines
    draw, start = random.Random(3), dt.datetime(2024, 3, 1, 9)
    rows = []
    for customer in range(40):
        for _ in range(draw.randrange(1, 8)):
            at = start + dt.timedelta(days=draw.choice([0, 10, 30, 31, 45, 60, 75, 90]), seconds=draw.choice([0, 0, 1]))
            rows += [(str(customer), at, draw.choice("ABCD")) for _ in range(draw.randrange(1, 3))]
    complete = set(rows)
    rows += rows[:30] + [("0", None, "A"), ("1", start, None), ("none", None, "A")]
    held = {}
    for customer in {r[0] for r in complete}:
        for sequence in chains([r[1:] for r in complete if r[0] == customer], dt.timedelta(days=30)):
            held[sequence] = held.get(sequence, 0) + 1
    want = {s: (k, k / 40, k / held[s[:-1]]) for s, k in held.items() if len(s) > 1 and k >= min_support * 40}
    got = purchase_sequences(spark.createDataFrame(rows, TX).repartition(5), min_support).collect()
    assert {tuple(r["items"]): tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert max(map(len, want)) > 2 or min_support > 0.1  # longer ones are rarer


def test_no_lines_have_no_sequences(spark):
    assert purchase_sequences(spark.createDataFrame([], TX)).count() == 0


def test_a_customer_with_many_orders_is_only_searched_for_what_they_lack():
    # codes 0 and 1, and the sequence of both
    counter = SequenceCounter(np.array([-1, 0, -1]), np.array([0, 1, 1]), 2, gap=5)
    for time in range(MANY_ORDERS):
        counter.add("many", time, np.array([time % 2]))
    assert sum(map(len, counter.ending_in)) == 0
    counter.add("other", 0, np.array([0]))
    counter.add("other", 5, np.array([1]))
    counter.add("late", 0, np.array([0]))
    counter.add("late", 6, np.array([1]))
    assert counter.customers.tolist() == [3, 2, 3]
