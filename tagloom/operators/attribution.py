"""Attribute group sheet uploads to users based on the object store's access log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.business_time import (
    MICROS_PER_SECOND,
    add_micros,
    time_bucket_start,
)
from tagloom.scaling.ordered import with_previous

UNKNOWN_AUTHOR = "Unknown user"

# Access log values that identify an object creation event.
RESOURCE_TYPE = "gcs_bucket"
CREATE_METHOD = "storage.objects.create"
RESOURCE_PREFIX = "projects/_/buckets/{bucket}/objects/"

AUTHOR_FIELD = "proto_payload.authentication_info.principal_email"
BUCKET_FIELD = "resource.labels.bucket_name"
METHOD_FIELD = "proto_payload.method_name"

# An object's timeline has at most two rows per timestamp, so a short time bucket bounds the rows sorted per task.
_TIME_BUCKET_MICROS = 10 * MICROS_PER_SECOND


@dataclass(frozen=True)
class SheetLocation:
    """The bucket that holds the group sheets, and its access log."""

    bucket: str = "group-sheets"
    log_name: str = "projects/demo/logs/data_access"


def filter_upload_events(
    events_df: DataFrame,
    location: SheetLocation = SheetLocation(),
    object_name: str | None = None,
) -> DataFrame:
    """Filter the access log to sheet creation events, optionally for a single object.

    Returns `entry_id`, `object_name`, `executor` and `logged_at`. Log entries are not deduplicated.
    """
    prefix = RESOURCE_PREFIX.format(bucket=location.bucket)
    resource = F.col("proto_payload.resource_name")
    create_events_df = events_df.filter(
        (F.col("log_name") == location.log_name)
        & (F.col("resource.type") == RESOURCE_TYPE)
        & (F.col(BUCKET_FIELD) == location.bucket)
        & (F.col(METHOD_FIELD) == CREATE_METHOD)
        & (
            resource.startswith(prefix)
            if object_name is None
            else resource == prefix + object_name
        )
    )
    name = F.substr(resource, F.lit(len(prefix) + 1))
    return create_events_df.select(
        "entry_id",
        name.alias("object_name"),
        F.col(AUTHOR_FIELD).alias("executor"),
        "logged_at",
    )


def attribute_uploads(
    uploads_df: DataFrame, create_events_df: DataFrame, max_age: int | None = None
) -> DataFrame:
    """Match each upload (`object_name`, `received_at`) to the `executor` and `logged_at` of its latest creation event.

    Only events with an author, logged at or up to `max_age` microseconds before the upload, are considered. Ties are
    broken by the smallest email address. This as-of join unions both sides into one timeline per object, so a
    frequently reused file name does not cause a join explosion.
    """
    authored_events_df = (
        create_events_df.filter("executor != ''")
        .groupBy("object_name", F.col("logged_at").alias("at"))
        .agg(F.min("executor").alias("executor"))
        .selectExpr(
            "object_name",
            "at",
            "false AS is_upload",
            "struct(executor, at AS logged_at) AS creation",
        )
    )
    upload_times_df = uploads_df.selectExpr(
        "object_name", "received_at AS at", "true AS is_upload"
    ).distinct()
    timeline_df = with_previous(
        authored_events_df.unionByName(upload_times_df, allowMissingColumns=True),
        keys=["object_name"],
        bucket=time_bucket_start("at", _TIME_BUCKET_MICROS),
        order=["at", "is_upload"],
        values={"latest": F.col("creation")},
    )
    latest_event = F.col("latest")
    if max_age is not None:
        latest_event = F.when(
            latest_event.logged_at >= add_micros("at", -max_age), latest_event
        )
    return timeline_df.filter("is_upload").select(
        "object_name",
        F.col("at").alias("received_at"),
        F.coalesce(latest_event.executor, F.lit(UNKNOWN_AUTHOR)).alias("executor"),
        latest_event.logged_at.alias("logged_at"),
    )
