"""The storage root for the jobs' tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tagloom import schemas
from tagloom.scaling.scratch import new_scratch_dir
from tagloom.sources.dataset import Dataset
from tagloom.sources.table import Table


class _StoredTable:
    """A `Store` descriptor that opens the table with the same name as the attribute."""

    def __init__(self, schema: str | None = None, partition_by: str | None = None):
        self.schema = schema
        self.partition_by = partition_by

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, store: "Store | None", owner: type) -> "Table | _StoredTable":
        if store is None:
            return self
        return store.table(self.name, self.schema, self.partition_by)


@dataclass(frozen=True)
class Store:
    """A folder with one subfolder per table. Tables shared by several jobs are declared here."""

    spark: SparkSession
    folder: str

    run_status = _StoredTable(schemas.RUN_STATUS)
    feature_scores = _StoredTable()
    customer_tags = _StoredTable(schemas.CUSTOMER_TAGS, "exec_date")
    current_tags = _StoredTable(schemas.CURRENT_TAGS)
    assignments = _StoredTable(schemas.ASSIGNMENTS, "exec_date")
    assignment_log = _StoredTable(f"{schemas.ASSIGNMENT_LOG}, run_id string", "run_id")
    marketing_groups = _StoredTable()
    group_change_log = _StoredTable(schemas.GROUP_CHANGE_LOG)
    upload_reports = _StoredTable(schemas.UPLOAD_REPORTS)
    model_answers = _StoredTable(schemas.MODEL_ANSWERS)
    customer_requests = _StoredTable(schemas.CUSTOMER_REQUESTS, "exec_date")

    @classmethod
    def scratch(cls, dataset: Dataset, *table_names: str) -> "Store":
        """Create a store in the shared checkpoint folder, initialized with the named tables of `dataset`."""
        store = cls(dataset.spark, new_scratch_dir(dataset.spark, "store"))
        store.adopt(dataset, *table_names)
        return store

    def adopt(self, dataset: Dataset, *table_names: str) -> None:
        """Initialize the named tables from `dataset` without copying or modifying the source data."""
        for name in table_names:
            getattr(self, name).adopt(dataset.path(name))

    def path(self, name: str) -> str:
        """Return the path of `name` within the store."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema, partition_by)
