"""The input tables, each read from `<folder>/<name>.parquet` with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas


class _InputTable:
    """Descriptor that reads the table with the same name as its `Dataset` attribute."""

    def __init__(self, schema: str):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(
        self, dataset: "Dataset | None", owner: type
    ) -> "DataFrame | _InputTable":
        if dataset is None:
            return self
        return dataset.spark.read.schema(self.schema).parquet(dataset.path(self.name))


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables. Only the tables that a job accesses need to exist."""

    spark: SparkSession
    folder: str

    feature_feed = _InputTable(schemas.FEATURE_FEED)
    feed_lines = _InputTable(schemas.FEED_LINES)
    tag_rules = _InputTable(schemas.TAG_RULES)
    marketing_groups = _InputTable(schemas.MARKETING_GROUPS)
    run_status = _InputTable(schemas.RUN_STATUS)
    customer_tags = _InputTable(schemas.CUSTOMER_TAGS)
    assignment_log = _InputTable(schemas.ASSIGNMENT_LOG)
    group_uploads = _InputTable(schemas.GROUP_UPLOADS)
    upload_events = _InputTable(schemas.UPLOAD_EVENTS)
    model_requests = _InputTable(schemas.MODEL_REQUESTS)
    model_responses = _InputTable(schemas.MODEL_RESPONSES)
    compliance_checks = _InputTable(schemas.COMPLIANCE_CHECKS)
    copy_drafts = _InputTable(schemas.COPY_DRAFTS)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source. Its path must be a directory."""
        return self.spark.readStream.schema(getattr(Dataset, name).schema).parquet(
            self.path(name)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"
