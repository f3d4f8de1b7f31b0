"""Assign customers to groups under a capacity constraint.

The result is equivalent to a greedy scan of all (customer, group) pairs, ordered by tag overlap descending, group id
and customer id, that accepts a pair if the customer is unassigned and the group has capacity. Deferred acceptance
computes the same assignment in parallel: each customer applies to their best group, each over-capacity group sets a
cutoff, and rejected customers reapply to the best group whose cutoff they meet, until no group is over capacity. Only
rejected customers are rematched, and no iteration sorts or shuffles the active applications.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_text
from tagloom.operators.matching import MatchCriteria, GroupMatcher
from tagloom.scaling.scratch import checkpoint_df

# Customers are numbered in id order and counted in blocks of 2 ** _BLOCK_BITS sequence numbers.
_BLOCK_BITS = 16

# Maps each full group to the (tag overlap, sequence number) of its first rejected customer.
_Cutoffs = dict[str, tuple[int, int]]


def assign_with_capacity(
    customers: DataFrame, groups: DataFrame, capacity_percent: int = 2
) -> DataFrame:
    """Assign customers to groups, capping each group at `capacity_percent` of all customers, rounded up.

    Returns `cust_uuid`, `group_uuid` and `tag_overlap`. Unassigned customers get '' and 0. Null ids are dropped.
    """
    if capacity_percent < 1:
        raise ValueError(
            "Every group needs places for at least 1 percent of the customers."
        )
    matcher = GroupMatcher(groups)
    sorted_customers = (
        customers.filter("cust_uuid IS NOT NULL")
        .select("cust_uuid", "tags")
        .orderBy("cust_uuid")
    )
    cutoffs: _Cutoffs = {}
    active_applications = checkpoint_df(
        _match_applicants(
            matcher,
            sorted_customers.withColumn("number", F.monotonically_increasing_id()),
            cutoffs,
        )
    )
    capacity = -(-active_applications.count() * capacity_percent // 100)

    applications = [active_applications]
    while new_cutoffs := _find_cutoffs(active_applications, capacity):
        cutoffs |= new_cutoffs
        is_admitted = _admission_condition_sql(cutoffs, "group_uuid", "tag_overlap")
        applications.append(
            checkpoint_df(
                _match_applicants(
                    matcher,
                    active_applications.filter(f"NOT {is_admitted}").hint("rebalance"),
                    cutoffs,
                )
            )
        )
        # Cutoffs only tighten, so a rejected application can never pass this filter again.
        active_applications = reduce(DataFrame.unionByName, applications).filter(
            is_admitted
        )
    return active_applications.selectExpr(
        "cust_uuid", "coalesce(group_uuid, '') AS group_uuid", "tag_overlap"
    )


def _match_applicants(
    matcher: GroupMatcher, applicants: DataFrame, cutoffs: _Cutoffs
) -> DataFrame:
    """Match each applicant to the best group whose cutoff they meet, or to null if there is none."""
    matched = matcher.with_matches(
        applicants.select("cust_uuid", "number", "tags"),
        MatchCriteria(top=len(cutoffs) + 1),
    )
    best_match_sql = f"get(filter(matches, m -> {_admission_condition_sql(cutoffs, 'm.group_uuid', 'm.tag_overlap')}), 0)"
    return matched.selectExpr(
        "cust_uuid", "number", "tags", f"{best_match_sql} AS choice"
    ).selectExpr(
        "cust_uuid",
        "number",
        "tags",
        "choice.group_uuid",
        "coalesce(choice.tag_overlap, 0) AS tag_overlap",
    )


def _admission_condition_sql(
    cutoffs: _Cutoffs, group_col: str, overlap_col: str
) -> str:
    entries = (
        f"{sql_text(group_uuid)}, array({-overlap}L, {seq_no}L)"
        for group_uuid, (overlap, seq_no) in cutoffs.items()
    )
    lookup_sql = f"CAST(map({', '.join(entries)}) AS map<string, array<bigint>>)"
    return f"coalesce(array(-{overlap_col}, number) < try_element_at({lookup_sql}, {group_col}), true)"


def _find_cutoffs(applications: DataFrame, capacity: int) -> _Cutoffs:
    """Find the first rejected applicant of each over-capacity group. Fewer than 100 groups can be over capacity."""
    block_keys = ["group_uuid", "tag_overlap", "block"]
    matched = applications.filter("group_uuid IS NOT NULL").withColumn(
        "block", F.shiftright("number", _BLOCK_BITS)
    )
    priority_window = Window.partitionBy("group_uuid").orderBy(
        F.desc("tag_overlap"), "block"
    )
    boundary_blocks = (
        matched.groupBy(*block_keys)
        .count()
        .withColumn("before", F.sum("count").over(priority_window) - F.col("count"))
        .filter(f"before <= {capacity} AND before + count > {capacity}")
    )
    first_rejected = F.expr(
        f"sort_array(collect_list(number))[CAST({capacity} - before AS int)] AS number"
    )
    cutoffs_df = (
        matched.join(F.broadcast(boundary_blocks), block_keys)
        .groupBy(*block_keys, "before")
        .agg(first_rejected)
    )
    return {
        row.group_uuid: (row.tag_overlap, row.number) for row in cutoffs_df.collect()
    }
