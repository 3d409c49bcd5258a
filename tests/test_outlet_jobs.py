"""Shops listed twice, and outlets won and lost, on small made-up rows."""

import random

from lakeload.plans.outlet_jobs import monthly_churn, same_shop_groups

OUTLET = "outletref string, outletuniqueref string, outletaddress string, city string, edrpou string"


def shops(spark, rows):
    return {r.outletref: (r.shop, r.outlets) for r in same_shop_groups(spark.createDataFrame(rows, OUTLET)).collect()}


def test_outlets_are_joined_by_references_and_places(spark):
    rows = [
        ("b", "x", None, None, None),
        ("c ", "x", "Main St 1", "Kyiv", "123"),
        ("d", None, " main st 1", "KYIV", "123"),
        ("a", "d", "-", "Kyiv", "123"),
        ("e", "-", "-", "Kyiv", "123"),
        ("f", "", "Main St 1", "Kyiv", None),
        ("g", "B", "Main St 1", "Lviv", "123"),
        ("-", "x", "Main St 1", "Kyiv", "123"),
        (None, "x", None, None, None),
        ("b", "x", None, None, None),
    ]
    assert shops(spark, rows) == {ref: ("a", 4) for ref in "abcd"}


def test_long_chains_and_values_that_many_outlets_share(spark):
    chain = [(f"k{n:03}", f"k{n + 1:03}", None, None, None) for n in range(60)] + [("k060", None, None, None, None)]
    crowd = [(f"m{n:03}", None, "Market", "Odesa", "9") for n in range(200)]
    rows = chain + crowd
    random.Random(1).shuffle(rows)
    found = shops(spark, rows)
    assert {found[r[0]] for r in chain} == {("k000", 61)} and {found[r[0]] for r in crowd} == {("m000", 200)}


def test_no_outlets(spark):
    assert shops(spark, []) == {}


def test_churn_adds_up_over_the_turn_of_a_year(spark):
    bought = {"a": ["2024-11", "2024-12", "2025-02"], "b": ["2024-12"], "c": ["2025-02"]}
    lines = [(1, outlet, f"{month}-05T00:00:00.000Z") for outlet, months in bought.items() for month in months * 2]
    lines += [(2, "a", "2025-01-31"), (None, "a", "2025-03-01"), (1, None, "2025-03-01"), (1, "a", "soon"), (1, "a", None)]
    found = monthly_churn(spark.createDataFrame(lines, "buyerid long, outletref string, day string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "2024-11", 1, 1, 0, 0),
        (1, "2024-12", 2, 1, 0, 0),
        (1, "2025-01", 0, 0, 0, 2),
        (1, "2025-02", 2, 1, 1, 0),
        (2, "2025-01", 1, 1, 0, 0),
        (2, "2025-02", 0, 0, 0, 1),
    ]
