"""Registry of streaming jobs by name, each wired to its source tables in a `Dataset`."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store
from tagloom.streaming.customers import LiveGroupSizes, LiveSegments, TagChanges
from tagloom.streaming.deadlines import RequestDeadlines
from tagloom.streaming.groups import EditorSessions, LiveCatalogue, UploadAttribution

JOBS: dict[str, Callable[[Store, Dataset], DataStreamWriter]] = {
    "segments": lambda store, data: LiveSegments(
        store, data.tag_rules, data.marketing_groups
    ).writer(data.stream("feature_feed")),
    "tag-changes": lambda store, data: TagChanges(
        store, lambda: data.run_status
    ).writer(data.stream("customer_tags")),
    "group-sizes": lambda store, data: LiveGroupSizes(store).writer(
        data.stream("assignment_log")
    ),
    "catalogue": lambda store, data: LiveCatalogue(store, data.marketing_groups).writer(
        data.stream("group_uploads")
    ),
    "upload-authors": lambda store, data: UploadAttribution(store).writer(
        data.stream("group_uploads"), data.stream("upload_events")
    ),
    "editor-sessions": lambda store, data: EditorSessions(store).writer(
        data.stream("upload_events")
    ),
    "request-deadlines": lambda store, data: RequestDeadlines(store).writer(
        data.stream("model_requests"), data.stream("model_responses")
    ),
}
