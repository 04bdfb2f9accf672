"""Customer preset: estimate a customer's account balance from market segment and country."""

from __future__ import annotations

from narrata.operators.domain import Amount, Coded, Domain, Text

CUSTOMER = Domain(
    slots={
        "segment": Text("c_mktsegment", "Unknown", titled=True),
        "country": Coded("c_nationkey", "Unknown", codebook="nation", code="n_nationkey", label="n_name"),
        "balance": Amount("c_acctbal", "not available"),
    },
    system="Estimate the account balance of this customer.",
    user="Segment: {segment}\nCountry: {country}",
    assistant="Account balance: {balance}",
)
