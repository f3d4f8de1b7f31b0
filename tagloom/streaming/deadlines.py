"""A streaming job that monitors whether the model service meets its response deadline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.business_time import add_micros
from tagloom.operators.responses import RESPONSE_DEADLINE, request_deadlines
from tagloom.sources.store import Store
from tagloom.streaming.sinks import (
    Archive,
    MergeOnReadTable,
    create_batch_writer,
    explode_time_slots,
)


@dataclass(frozen=True)
class RequestDeadlines:
    """Track the time of each request's first successful response within `deadline` microseconds.

    A request counts as missed until such a response is ingested, however late the record arrives. The deadline must
    not change for a given store.
    """

    store: Store
    deadline: int = RESPONSE_DEADLINE

    def writer(self, requests: DataFrame, responses: DataFrame) -> DataStreamWriter:
        """Create a writer for the request and response streams. Either stream may lag the other."""
        request_slots = explode_time_slots(
            requests.select("request_id", "created_at"), self.deadline, "created_at"
        )
        successful_df = responses.filter("error_text IS NULL").select(
            "request_id", "finished_at"
        )
        response_slots = explode_time_slots(
            successful_df,
            self.deadline,
            add_micros("finished_at", -self.deadline),
            "finished_at",
        )
        stream_df = request_slots.unionByName(response_slots, allowMissingColumns=True)
        return create_batch_writer(
            stream_df, self.store, "request_deadlines", self._add
        )

    def read(self) -> DataFrame:
        """Return `request_id`, `created_at`, `answered_at` and the `missed` flag."""
        return self._table().read().withColumn("missed", F.col("answered_at").isNull())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = Archive(self.store, "request_evidence").add_and_gather(
            batch_df, batch_id, ["request_id", "slot"]
        )
        requests = affected_df.filter("created_at IS NOT NULL")
        responses = affected_df.filter("finished_at IS NOT NULL")
        self._table().add(
            request_deadlines(requests, responses, self.deadline), batch_id
        )

    def _table(self) -> MergeOnReadTable:
        def get_earliest_responses(df: DataFrame) -> DataFrame:
            return df.groupBy("request_id", "created_at").agg(
                F.min("answered_at").alias("answered_at")
            )

        schema = "request_id bigint, created_at timestamp, answered_at timestamp"
        return MergeOnReadTable(
            self.store.table("request_deadlines", schema), get_earliest_responses
        )
