"""Validate the matrix and join matching plans against a brute-force Python comparison of all customer-group pairs."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.functions.tags import tag_set
from tagloom.functions.text import WHITE_SPACE
from tagloom.operators import matching
from tagloom.operators.matching import MAX_LISTED_TAGS, MatchCriteria, GroupMatcher
from tests.builders import (
    CUSTOMERS_SCHEMA,
    expected_rows,
    make_groups_df,
    normalize_tag_set,
    random_tag_lists,
    collect_rows,
)

TAGS_BY_CUSTOMER = {**random_tag_lists(1, 120, "c"), None: ["T0", "T4"]}
TAGS_BY_GROUP = random_tag_lists(2, 25, "g")

parametrize_plans = pytest.mark.parametrize(
    "limit", [MAX_LISTED_TAGS, 0], ids=["matrix", "join"]
)


def brute_force_matches(tags, criteria):
    customer_tags, matches = normalize_tag_set(tags), []
    for group, group_tags in TAGS_BY_GROUP.items():
        group_tags = normalize_tag_set(group_tags)
        overlap = len(customer_tags & group_tags)
        if (
            overlap
            and overlap >= criteria.min_share * len(group_tags)
            and len(group_tags - customer_tags) <= criteria.max_missing
        ):
            score = Fraction(
                overlap, len(customer_tags | group_tags) if criteria.relative else 1
            )
            matches.append((-score, group, overlap, len(group_tags)))
    matches = [
        match
        for match in sorted(matches)
        if not criteria.leaders_only or match[0] == min(matches)[0]
    ]
    return [match[1:] for match in matches[: criteria.top]]


@parametrize_plans
@pytest.mark.parametrize(
    "criteria",
    [
        MatchCriteria(),
        MatchCriteria(top=3),
        MatchCriteria(top=99, relative=True),
        MatchCriteria(leaders_only=True),
        MatchCriteria(min_share=0.5),
        MatchCriteria(max_missing=1),
    ],
)
def test_matches_equal_brute_force(spark, table, limit, criteria):
    matcher = GroupMatcher(make_groups_df(spark, **TAGS_BY_GROUP), limit)
    customers = table(CUSTOMERS_SCHEMA, *TAGS_BY_CUSTOMER.items())
    expected_counts = Counter(
        match[0]
        for tags in TAGS_BY_CUSTOMER.values()
        for match in brute_force_matches(tags, criteria)
    )
    assert dict(matcher.count_matches(customers, criteria).collect()) == expected_counts

    actual = matcher.with_matches(customers, criteria).collect()
    assert len(actual) == len(TAGS_BY_CUSTOMER)
    normalize_order = list if criteria.top else sorted
    for customer, tags, matches in actual:
        assert tags == TAGS_BY_CUSTOMER[customer]
        assert normalize_order(map(tuple, matches)) == normalize_order(
            brute_force_matches(tags, criteria)
        )


@parametrize_plans
def test_assign_returns_no_rows_without_groups_and_unmatched_rows_for_untagged_groups(
    spark, table, limit
):
    customers = table(CUSTOMERS_SCHEMA, ("c", ["A"]))
    assert GroupMatcher(make_groups_df(spark), limit).assign(customers).isEmpty()
    assignments = GroupMatcher(make_groups_df(spark, g=[" "]), limit).assign(customers)
    assert collect_rows(assignments, "group_uuid", "tag_overlap") == expected_rows(
        ("", 0)
    )


@parametrize_plans
def test_catalogue_exceeding_task_matrix_limit_is_matched_in_chunks_or_by_join(
    spark, table, limit
):
    groups = spark.range(4100).selectExpr(
        "concat('g', id) AS group_uuid", "array(concat('T', id), 'common') AS tags"
    )
    all_tags_except_t0 = ["common", *(f"T{n}" for n in range(1, 4100))]
    customers = table(
        CUSTOMERS_SCHEMA,
        ("a", ["T77", "common"]),
        ("b", ["common"]),
        ("c", []),
        ("d", all_tags_except_t0),
    )
    assignments = (
        GroupMatcher(groups, limit)
        .assign(customers)
        .select("cust_uuid", "group_uuid", "tag_overlap")
    )
    assert ("ArrowEvalPython" in assignments._jdf.queryExecution().toString()) == (
        limit > 0
    )
    assert collect_rows(assignments) == expected_rows(
        ("a", "g77", 2), ("b", "g0", 1), ("c", "", 0), ("d", "g1", 2)
    )


def test_best_scored_pair_matches_group_assignment(spark, table):
    customers = table(CUSTOMERS_SCHEMA, *TAGS_BY_CUSTOMER.items())
    groups = make_groups_df(spark, **TAGS_BY_GROUP)
    assignments = (
        matching.assign_groups(customers, groups).filter("tag_overlap > 0").drop("tags")
    )
    assert collect_rows(
        matching.select_best_group(matching.score_group_pairs(customers, groups))
    ) == collect_rows(assignments)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.none() | st.text(WHITE_SPACE + "aB標😀\x1c\0,", max_size=4)),
        min_size=20,
    )
)
def test_tag_set_matches_python_reference(table, tag_lists):
    for tags, normalized in (
        table("tags array<string>", *zip(tag_lists))
        .select("tags", tag_set("tags"))
        .collect()
    ):
        assert normalized == sorted(normalize_tag_set(tags))
