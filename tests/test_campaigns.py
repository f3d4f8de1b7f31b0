"""Tests for campaign preparation, using brute-force references where SQL cannot express the expected result."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from tagloom.analytics import capacity, itemsets, lookalikes
from tagloom.feed_layout import PLACEHOLDER_ID
from tagloom.functions.matrices import list_lengths
from tagloom.operators.campaigns import split_control_group
from tagloom.plans import exports
from tagloom.queries import campaigns
from tagloom.queries.common import get_latest_customers
from tests.builders import (
    CUSTOMERS_SCHEMA,
    expected_rows,
    make_groups_df,
    normalize_tag_set,
    random_tag_lists,
    collect_rows,
)


def collect_tag_sets(df):
    return {
        row[0]: normalize_tag_set(row.tags)
        for row in df.collect()
        if row[0] is not None
    }


def assert_matches_brute_force_assignment(actual, customers, groups, capacity_percent):
    customers, groups = collect_tag_sets(customers), collect_tag_sets(groups)
    remaining_capacity = dict.fromkeys(
        groups, math.ceil(len(customers) * capacity_percent / 100)
    )
    pairs = [
        (-len(customers[c] & groups[g]), g, c)
        for c in customers
        for g in groups
        if customers[c] & groups[g]
    ]
    assignments = {}
    for neg_overlap, group, customer in sorted(pairs):
        if customer not in assignments and remaining_capacity[group]:
            assignments[customer] = group, -neg_overlap
            remaining_capacity[group] -= 1
    assert collect_rows(actual) == expected_rows(
        *((customer, *assignments.get(customer, ("", 0))) for customer in customers)
    )


def assert_exact_neighbours(actual, customers, num_neighbours=5, min_similarity=0.7):
    customers = {
        customer: customer_tags
        for customer, customer_tags in collect_tag_sets(customers).items()
        if customer_tags
    }
    actual_neighbours = defaultdict(list)
    for customer, neighbour, similarity in actual.collect():
        actual_neighbours[customer].append((neighbour, similarity))
    assert actual_neighbours.keys() <= customers.keys()
    for customer, customer_tags in customers.items():
        jaccard = {
            other: len(customer_tags & tags) / len(customer_tags | tags)
            for other, tags in customers.items()
            if other != customer
        }
        top_similarities = sorted(
            value for value in jaccard.values() if value >= min_similarity
        )[-num_neighbours:]
        assert sorted(actual_neighbours[customer]) == sorted(
            (other, jaccard[other]) for other in dict(actual_neighbours[customer])
        )
        assert (
            sorted(similarity for _, similarity in actual_neighbours[customer])
            == top_similarities
        )


@pytest.mark.parametrize("data", ["medium", "empty"])
def test_capacity_limited_assignment_matches_brute_force(request, data):
    data = request.getfixturevalue(data)
    actual = campaigns.capacity_limited_assignment(data.spark, data.folder)
    assert_matches_brute_force_assignment(
        actual, get_latest_customers(data), data.marketing_groups, 2
    )


def test_overflow_cascades_until_capacity_is_exhausted(spark, table, monkeypatch):
    monkeypatch.setattr(capacity, "_BLOCK_BITS", 3)
    customers = table(
        CUSTOMERS_SCHEMA,
        *random_tag_lists(3, 150, "c").items(),
        (None, ["T0"]),
        ("", ["T0"]),
    )
    groups = make_groups_df(spark, **random_tag_lists(4, 6, "g'"))
    assert_matches_brute_force_assignment(
        capacity.assign_with_capacity(customers, groups, 11), customers, groups, 11
    )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_lookalikes_are_exact_nearest_neighbours(request, data):
    data = request.getfixturevalue(data)
    assert_exact_neighbours(
        campaigns.similar_customers(data.spark, data.folder), get_latest_customers(data)
    )


@pytest.mark.parametrize(("neighbours", "least"), [(5, 0.7), (2, 0.5)])
def test_lookalikes_are_exact_with_oversized_buckets(table, neighbours, least):
    near_duplicates = [
        (f"n{n}", ["T0", "T1", "T2", "T3", f"own{n // 2}"]) for n in range(40)
    ]
    customers = table(
        CUSTOMERS_SCHEMA,
        *random_tag_lists(5, 500, "c", longest=14).items(),
        *near_duplicates,
    )
    actual = lookalikes.similar_customers(customers, neighbours, least, max_bucket=12)
    assert_exact_neighbours(actual, customers, neighbours, least)


def test_long_near_duplicates_use_tiled_search_instead_of_unbounded_splitting(table):
    near_duplicates = [
        (f"n{n}", [f"T{tag}" for tag in range(50) if tag not in (n % 50, n // 3)])
        for n in range(90)
    ]
    customers = table(CUSTOMERS_SCHEMA, *near_duplicates)
    assert_exact_neighbours(
        lookalikes.similar_customers(customers, max_bucket=30), customers
    )


def test_buckets_per_customer_do_not_grow_with_customer_count(spark, monkeypatch):
    original_search = lookalikes._search_buckets
    entry_counts = []

    def count_and_search(entries, *args):
        entry_counts.append(entries.selectExpr("sum(tiles - 1)").first()[0])
        return original_search(entries, *args)

    monkeypatch.setattr(lookalikes, "_search_buckets", count_and_search)
    tags_expr = (
        "transform(sequence(1, 9), n -> concat('T', pmod(xxhash64(id, n), 24))) AS tags"
    )
    for count in (30_000, 120_000):
        lookalikes.similar_customers(
            spark.range(count).selectExpr("string(id) AS cust_uuid", tags_expr)
        )
    assert entry_counts[1] <= 4.1 * entry_counts[0]


def test_lookalike_tie_breaking_is_independent_of_bucketing_and_partitioning(
    table, session
):
    rows = list(random_tag_lists(7, 400, "c", longest=14).items())
    repartitioned = session.createDataFrame(rows, CUSTOMERS_SCHEMA).repartition(5)
    expected = lookalikes.similar_customers(table(CUSTOMERS_SCHEMA, *rows))
    assert collect_rows(
        lookalikes.similar_customers(repartitioned, max_bucket=100)
    ) == collect_rows(expected)


@pytest.mark.parametrize(("shared", "least"), [(1, 0.7), (3, 0.7), (2, 0.5)])
def test_large_bucket_search_within_task_is_exact(monkeypatch, shared, least):
    for name, size in {
        "_UNSPLIT_IN_TASK": 8,
        "_BLOCK_PROFILES": 7,
        "_BLOCK_PARTNERS": 11,
    }.items():
        monkeypatch.setattr(lookalikes, name, size)
    rng = Random(8)
    tag_sets = list(
        {
            frozenset(rng.sample(range(rng.choice([9, 40])), rng.randint(0, 6)))
            for _ in range(900)
        }
    )
    remaining_tags = pa.array([sorted(tags) for tags in tag_sets])
    actual = defaultdict(list)
    for profile, neighbour, similarity in zip(
        *lookalikes._nearest_profiles(
            remaining_tags, list_lengths(remaining_tags) + shared, shared, least, 6
        )
    ):
        if profile != neighbour:
            actual[profile].append((-similarity, neighbour))
    for profile, profile_tags in enumerate(tag_sets):
        expected = [
            (
                -(shared + len(profile_tags & tags))
                / (shared + len(profile_tags | tags)),
                neighbour,
            )
            for neighbour, tags in enumerate(tag_sets)
        ]
        assert (
            sorted(actual[profile])[:5]
            == sorted(pair for pair in expected if -pair[0] >= least)[1:6]
        )


def test_frequent_itemsets_are_exact_across_multiple_candidate_passes(table):
    tag_lists = random_tag_lists(6, 300, "c")
    transactions = [sorted(normalize_tag_set(tags)) for tags in tag_lists.values()]
    support_counts = Counter(
        subset
        for tags in transactions
        for size in range(1, 8)
        for subset in combinations(tags, size)
    )
    actual = collect_rows(
        itemsets.frequent_tag_sets(
            table(CUSTOMERS_SCHEMA, *tag_lists.items()), 3, 1, candidates_per_pass=12
        ).sets
    )
    assert len(actual) > 30
    assert actual == expected_rows(
        *(item for item in support_counts.items() if item[1] >= 9)
    )


def test_itemset_candidates_are_counted_without_collecting_to_driver(
    spark, monkeypatch
):
    customers = spark.range(0, 50_000, 1, 2).selectExpr(
        "slice(array('A', 'B', 'C'), 1, 2 + int(id % 2)) AS tags"
    )
    with monkeypatch.context() as patch:
        for method_name in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patch.setattr(
                type(customers),
                method_name,
                lambda *_: pytest.fail("Rows were fetched from Spark."),
            )
        actual = itemsets.frequent_tag_sets(customers, candidates_per_pass=2).sets
    support_counts = {"".join(row.tags): row.holders for row in actual.collect()}
    assert support_counts == dict.fromkeys(["A", "B", "AB"], 50_000) | dict.fromkeys(
        ["C", "AC", "BC", "ABC"], 25_000
    )


def test_control_split_holds_out_ten_percent_per_group_regardless_of_order_or_partitioning(
    spark,
):
    sizes = {"large": 5003, "ten": 10, "nine": 9}
    members = spark.range(sum(sizes.values())).selectExpr(
        "format_string('%05d', id) AS cust_uuid",
        "IF(id < 5003, 'large', IF(id < 5013, 'ten', 'nine')) AS group_uuid",
    )
    split = collect_rows(split_control_group(members))
    controls = [
        (customer, group) for customer, group, _, arm in split if arm == "control"
    ]

    assert Counter((group, size) for _, group, size, _ in split) == {
        item: item[1] for item in sizes.items()
    }
    assert Counter(group for _, group in controls) == {"large": 500, "ten": 1}
    assert 200 < sum(customer < "02500" for customer, _ in controls) < 300
    assert collect_rows(split_control_group(members.repartition(7))) == split
    assert collect_rows(split_control_group(members, seed="next campaign")) != split


def test_control_split_includes_only_matched_customers_with_ids(awkward):
    group_tags = frozenset().union(*collect_tag_sets(awkward.marketing_groups).values())
    matched = [
        (customer,)
        for customer, tags in collect_tag_sets(get_latest_customers(awkward)).items()
        if tags & group_tags
    ]
    assert collect_rows(
        campaigns.control_group_split(awkward.spark, awkward.folder), "cust_uuid"
    ) == expected_rows(*matched)


def test_export_partitions_by_group_reports_suppressions_and_overwrites_on_rerun(
    spark, store, table
):
    groups = make_groups_df(spark, a=["A"], b=["B"], mute=["M"]).replace(
        "old mute", "\t"
    )
    suppressed = [
        (None, ["A"]),
        (PLACEHOLDER_ID, ["I_DONTMKT"]),
        ("o", [" I_MKTBLACKLIST"]),
    ]
    suppressed += [("n", ["Z"]), ("m", ["M"])]
    customers = table(CUSTOMERS_SCHEMA, (" c1 ", ["A"]), ("", ["B"]), *suppressed)

    export = exports.export_campaign(store, customers, groups, "20250301")
    assert export.suppressed == {
        "no_id": 2,
        "opted_out": 1,
        "no_group": 1,
        "no_copy": 1,
    }
    assert {
        file.parent.name: file.read_text() for file in Path(export.path).glob("*/*.csv")
    } == {
        "group=a": "cust_uuid,group_uuid,marketing_copy\n c1 ,a,old a\n",
        "group=b": 'cust_uuid,group_uuid,marketing_copy\n"",b,old b\n',
    }
    exports.export_campaign(
        store, customers.where("cust_uuid = ''"), groups, "20250301"
    )
    assert collect_rows(exports.read_campaign(store, "20250301")) == expected_rows(
        ("", "b", "old b")
    )
    raw_export = spark.read.csv(
        store.path("campaigns/20250301"), header=True, recursiveFileLookup=True
    )
    assert collect_rows(raw_export, "group_uuid") == expected_rows(("b",))
