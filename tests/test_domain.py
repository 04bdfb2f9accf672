"""A declared domain: wording, defaults, codebooks in tables, and what never reaches a text."""

import json

from narrata.operators.domain import Amount, Coded, Domain, Text
from narrata.plans.tables import convert_table
from narrata.presets.customer import CUSTOMER
from narrata.session import scratch_path

# Made-up customers.
ROWS = [(1, "Ann", 2, -1.0, " steel works "), (2, "Bob", 9, None, "  "), (3, None, None, float("nan"), None),
        (4, "Eve", 3, 2.675, "AUTO-PARTS"), (4, "Eve", 3, 1234567.005, "{country}")]


def test_customers(spark):
    customers = spark.createDataFrame(ROWS, "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    nations = spark.createDataFrame([(2, "PERU"), (3, "b land"), (3, "a land"), (None, "nowhere"), (9, None)], "n_nationkey int, n_name string")
    path = scratch_path(spark, "customers")
    found = sorted(map(tuple, convert_table(customers, CUSTOMER, {"nation": nations}, ("c_custkey",), path).collect()))
    system = "Estimate the account balance of this customer."
    assert found == sorted([
        (1, system, "Segment: Steel Works\nCountry: PERU", "Account balance: -1.00"),
        (2, system, "Segment: Unknown\nCountry: Unknown", "Account balance: not available"),
        (3, system, "Segment: Unknown\nCountry: Unknown", "Account balance: not available"),
        (4, system, "Segment: Auto-Parts\nCountry: a land", "Account balance: 2.67"),
        (4, system, "Segment: {Country}\nCountry: a land", "Account balance: 1234567.00")])
    written = sorted(tuple(m["content"] for m in json.loads(row.value)["messages"]) for row in spark.read.text(path).collect())
    assert written == sorted(row[1:] for row in found)


def test_slots_may_share_codebooks_and_columns(spark):
    domain = Domain({"a": Coded("x", "?", "codes", "code", "name"), "b": Coded("y", "?", "codes", "code", "name"), "c": Amount("x", "-"), "d": Text("t", "none")},
                    "", "{a}/{b}", "{{{c}}} {d}")
    table = spark.createDataFrame([(1, 2, "t"), (2, 3, None)], "x int, y int, t string")
    codes = spark.createDataFrame([(1, "one"), (2, "two")], "code int, name string")
    found = convert_table(table, domain, {"codes": codes}, ("x", "t"), scratch_path(spark, "table")).collect()
    assert sorted(map(tuple, found)) == [(1, "t", "", "one/two", "{1.00} t"), (2, None, "", "two/?", "{2.00} none")]
