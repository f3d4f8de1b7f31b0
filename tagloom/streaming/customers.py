"""Customer streaming jobs: current tags and group, tag change events, and group sizes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom import schemas
from tagloom.feed_layout import ID_COLUMN
from tagloom.functions.tags import tag_set
from tagloom.operators.matching import MatchCriteria, GroupMatcher
from tagloom.operators.snapshots import filter_by_days
from tagloom.operators.tagging import (
    TagBitmask,
    build_threshold_conditions,
    get_min_thresholds,
)
from tagloom.scaling.bounded import broadcast_if_small, list_periods
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.store import Store
from tagloom.sources.table import Table
from tagloom.streaming.sinks import Archive, MergeOnReadTable, create_batch_writer


@dataclass(frozen=True)
class LiveSegments:
    """Maintain each customer's tags and group, based on the latest delivery that includes the customer.

    The stored table is the only state. Each micro-batch is merged with the stored rows for the same customers from the
    same or later deliveries, so out-of-order and duplicate rows are safe.
    """

    store: Store
    rules: DataFrame
    groups: DataFrame

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream of feed rows."""
        return create_batch_writer(
            feed.filter(F.col(ID_COLUMN).isNotNull()),
            self.store,
            "live_segments",
            self._upsert,
        )

    def read(self) -> DataFrame:
        """Return `cust_uuid`, `received_at`, `tags` and `group_uuid` (null if there are no tags or no groups)."""
        return self._table().read().drop("batch_id")

    def _upsert(self, feed: DataFrame, batch_id: int) -> None:
        target = self._table()
        bitmask = TagBitmask(build_threshold_conditions(get_min_thresholds(self.rules)))
        tagged_df = feed.groupBy(
            F.col(ID_COLUMN).alias("cust_uuid"), "received_at"
        ).agg(*bitmask.aggregates())
        incoming_df = checkpoint_df(
            tagged_df.select("cust_uuid", "received_at", bitmask.tags().alias("tags"))
        )
        row_count, min_received_micros = incoming_df.selectExpr(
            "count(*)", "unix_micros(min(received_at))"
        ).first()
        if not row_count:
            return
        recent_df = target.table.read().filter(
            F.col("received_at") >= F.timestamp_micros(F.lit(min_received_micros))
        )
        existing_df = recent_df.join(
            broadcast_if_small(incoming_df.select("cust_uuid"), row_count),
            "cust_uuid",
            "left_semi",
        )
        customers = (
            incoming_df.unionByName(existing_df.select(*incoming_df.columns))
            .selectExpr(
                "*",
                "received_at = max(received_at) OVER (PARTITION BY cust_uuid) AS is_newest",
            )
            .filter("is_newest")
            .groupBy("cust_uuid", "received_at")
            .agg(
                F.expr(
                    "sort_array(array_distinct(flatten(collect_list(tags)))) AS tags"
                )
            )
        )
        matcher = GroupMatcher(self.groups)
        group_expr = f"IF(size(tags) > 0 AND {matcher.has_groups}, coalesce(get(matches, 0).group_uuid, ''), NULL)"
        matched_df = matcher.with_matches(customers, MatchCriteria(top=1))
        target.add(
            matched_df.selectExpr(
                "*", f"{group_expr} AS group_uuid", f"{batch_id} AS batch_id"
            ),
            batch_id,
        )

    def _table(self) -> MergeOnReadTable:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return (
                df.groupBy("cust_uuid")
                .agg(F.expr("max_by(struct(*), batch_id) AS newest"))
                .select("newest.*")
            )

        schema = "cust_uuid string, received_at timestamp, tags array<string>, group_uuid string, batch_id bigint"
        return MergeOnReadTable(
            self.store.table("live_segments", schema), get_latest_records
        )


@dataclass(frozen=True)
class TagChanges:
    """Emit an event for every tag that a customer has 'gained' or 'lost' since their previous completed day.

    Each daily snapshot must arrive in a single micro-batch and is buffered until its status is true; a redelivery
    overwrites it. A snapshot covers nearly every customer, so the last known tags are stored in a table that is
    rewritten for each new day. A day that completes out of order also recomputes the events of later days.
    """

    store: Store
    read_status: Callable[[], DataFrame]

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream of daily tag snapshots."""
        # The rate source adds no rows but triggers micro-batches, so status changes are detected without new data.
        heartbeat = (
            snapshots.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .filter("value < 0")
        )
        stream_df = snapshots.unionByName(
            heartbeat.selectExpr("CAST(value AS string) AS exec_date"),
            allowMissingColumns=True,
        )
        return create_batch_writer(stream_df, self.store, "tag_changes", self.add)

    def read(self) -> DataFrame:
        """Return the events emitted so far."""
        return self._events().read()

    def add(self, snapshots: DataFrame, batch_id: int) -> None:
        """Buffer the snapshots of one micro-batch, then emit the pending events for completed days."""
        if days := list_periods(snapshots, "exec_date"):
            buffer_table = self._held()
            arrivals = buffer_table.notes().get("arrivals", {}) | dict.fromkeys(
                days, batch_id
            )
            buffer_table.replace_partitions(
                snapshots.filter("cust_uuid IS NOT NULL"), days, {"arrivals": arrivals}
            )
        self.release()

    def release(self) -> None:
        """Emit events for the buffered days that are now complete. The last known tags are committed last."""
        buffer_table = self._held()
        state_table = self.store.table("last_known_tags", schemas.CUSTOMER_TAGS)
        arrivals = buffer_table.notes().get("arrivals", {})
        emitted = state_table.notes().get("emitted", {})
        completed_days = list_periods(
            filter_by_days(self.read_status().filter("status"), list(arrivals)),
            "exec_date",
        )
        pending = {
            day: arrivals[day]
            for day in completed_days
            if arrivals[day] != emitted.get(day)
        }
        if not pending:
            return
        is_in_order = all(day < min(pending) for day in emitted)
        snapshots = (
            state_table.read().unionByName(buffer_table.read(pending))
            if is_in_order
            else buffer_table.read(emitted | pending)
        )

        window = Window.partitionBy("cust_uuid").orderBy("exec_date")
        window_cols = {
            "before": F.lag("tags").over(window),
            "next_date": F.lead("exec_date").over(window),
        }
        history_df = checkpoint_df(
            snapshots.withColumn("tags", tag_set("tags")).withColumns(window_cols)
        )
        affected_days = [day for day in emitted | pending if day >= min(pending)]
        diff_expr = "stack(2, 'gained', array_except(tags, before), 'lost', array_except(before, tags))"
        events = filter_by_days(history_df, affected_days).selectExpr(
            "*", f"{diff_expr} AS (change_kind, changed)"
        )
        self._events().replace_partitions(
            events.withColumn("tag", F.explode("changed")), affected_days
        )
        state_table.replace(
            history_df.filter("next_date IS NULL"), notes={"emitted": emitted | pending}
        )

    def _held(self) -> Table:
        return self.store.table("arrived_tags", schemas.CUSTOMER_TAGS, "exec_date")

    def _events(self) -> Table:
        schema = "exec_date string, cust_uuid string, tag string, change_kind string"
        return self.store.table("tag_changes", schema, "exec_date")


@dataclass(frozen=True)
class LiveGroupSizes:
    """Maintain exact distinct customer counts per run and group from the assignment log."""

    store: Store

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream of assignment log rows."""
        members = log.filter("cust_uuid IS NOT NULL").selectExpr(
            "create_datetime AS period", "group_uuid", "cust_uuid"
        )
        return create_batch_writer(members, self.store, "live_group_sizes", self._add)

    def read(self) -> DataFrame:
        """Return `create_datetime`, `group_uuid` and the `customers` count."""
        return self._table().read()

    def _add(self, members: DataFrame, batch_id: int) -> None:
        new_members, _ = Archive(self.store, "seen_members").add(members, batch_id)
        table = self._table()
        table.add(
            table.fold(
                new_members.selectExpr(
                    "period AS create_datetime", "group_uuid", "1 AS customers"
                )
            ),
            batch_id,
        )

    def _table(self) -> MergeOnReadTable:
        def sum_customer_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("create_datetime", "group_uuid").agg(
                F.sum("customers").alias("customers")
            )

        schema = "create_datetime string, group_uuid string, customers bigint"
        return MergeOnReadTable(
            self.store.table("live_group_sizes", schema), sum_customer_counts
        )
