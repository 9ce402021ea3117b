"""Test customer identity resolution against brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from starloom.audits.identity import (
    customer_golden_record,
    customer_identity_clusters,
    customer_near_duplicates,
    build_identity_clusters,
)
from starloom.definitions import load_query
from tests.brute_force import edit_distance, connected_component_roots
from tests.support import to_multiset, connect_duckdb, make_df


@pytest.fixture(params=["ordinary", "odd"])
def inputs(request, spark, large, small_dir, odd_dir):
    return (spark, small_dir) if request.param == "ordinary" else (large, odd_dir)


def test_near_duplicates_are_all_pairs_within_two_edits(inputs):
    columns = "customer_key, first_name, last_name, birthdate"
    customers = (
        connect_duckdb(inputs[1])
        .sql(load_query("dim_customers"))
        .select(columns)
        .fetchall()
    )
    complete_rows = (customer for customer in customers if all(customer[1:]))
    normalized = sorted(
        (key, f"{first} {last}".lower(), birthdate)
        for key, first, last, birthdate in complete_rows
    )
    pairs = [
        (a[0], b[0], a[2], edit_distance(a[1], b[1]))
        for a, b in combinations(normalized, 2)
        if a[2] == b[2]
    ]
    assert to_multiset(customer_near_duplicates(*inputs)) == to_multiset(
        pair for pair in pairs if pair[-1] <= 2
    )


def expected_clusters(crm, erp):
    birthdates = defaultdict(set)
    groups = defaultdict(set)
    for customer_number, birthdate, *_ in erp:
        if customer_number is not None and birthdate is not None:
            birthdates[customer_number].add(birthdate)
    for key, customer_number, first, last, *_ in (
        row for row in crm if row[0] is not None
    ):
        groups[customer_number or key].add(key)
        for birthdate in birthdates[customer_number] if first and last else ():
            groups[first.lower(), last.lower(), birthdate].add(key)
    roots = connected_component_roots(groups.values())
    sizes = Counter(roots.values())
    return to_multiset((key, root, sizes[root]) for key, root in roots.items())


def compute_clusters(session, crm, erp):
    crm = make_df(
        session,
        crm,
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string",
    )
    return to_multiset(
        build_identity_clusters(crm, make_df(session, erp, "cid string, bdate date"))
    )


def test_clusters_include_all_transitively_linked_ids(inputs):
    connection = connect_duckdb(inputs[1])
    crm, erp = (
        connection.sql(load_query(name)).fetchall()
        for name in ("clean_crm_cust", "clean_erp_cust")
    )
    assert to_multiset(customer_identity_clusters(*inputs)) == expected_clusters(
        crm, erp
    )


def test_golden_record_has_latest_known_value_of_each_attribute(inputs):
    connection = connect_duckdb(inputs[1])
    accounts = defaultdict(list)
    crm, erp, customers = (
        connection.sql(load_query(name)).fetchall()
        for name in ("clean_crm_cust", "clean_erp_cust", "dim_customers")
    )
    cluster_by_key = {key: root for key, root, _ in expected_clusters(crm, erp)}
    for account in sorted(
        customers, key=lambda account: (account[-1], account[0]), reverse=True
    ):
        accounts[cluster_by_key[account[0]]].append(account[:-1])

    def merge_accounts(cluster, rows):
        known_values = (
            (value for value in column if value not in (None, "", "n/a"))
            for column in zip(*rows)
        )
        key, *values = (next(column, None) for column in known_values)
        return cluster, key, len(rows), *values

    assert to_multiset(customer_golden_record(*inputs)) == to_multiset(
        merge_accounts(*cluster) for cluster in accounts.items()
    )


def test_clusters_match_brute_force_with_skewed_customer_numbers(session):
    rng = random.Random(0)
    # The first two placeholder customer numbers share birth dates; the third shares only names with them.
    years = {"": range(1900, 1930), "A": range(1925, 1950), "B": range(1960, 1990)}
    customer_numbers = [*years] * 40 + [f"K{number}" for number in range(200)]
    crm = [
        (key, number, "Name", str(rng.randrange(120)))
        for key, number in enumerate(customer_numbers)
    ]
    erp = [
        (n, date(year, 1, 1))
        for n in customer_numbers
        for year in years.get(n, [rng.randrange(1900, 2000)])
    ]
    assert compute_clusters(session, crm, erp) == expected_clusters(crm, erp)


def test_empty_customer_number_is_not_a_match_key_but_still_joins_birthdate(spark):
    # The customers are synthetic test data.
    crm = [(1, "", "Ann", "Lee"), (2, "", "Bo", "Ek")]
    crm += [(3, "A", "ANN", "lee"), (4, "A", None, None), (5, "B", "Bo", "Ek")]
    erp = [("", date(1990, 1, 1)), ("A", date(1990, 1, 1)), ("B", date(1991, 1, 1))]
    assert compute_clusters(spark, crm, erp) == to_multiset(
        [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3), (5, 5, 1)]
    )
