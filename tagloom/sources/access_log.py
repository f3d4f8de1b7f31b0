"""Reader for the object store's access log, exported as JSON Lines with camelCase field names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom import schemas

LOG_ENTRY_SCHEMA = (
    "insertId string, timestamp timestamp, logName string, "
    "resource struct<type: string, labels: struct<bucket_name: string>>, "
    "protoPayload struct<methodName: string, resourceName: string, authenticationInfo: struct<principalEmail: string>>"
)


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Read exported log entries into the `upload_events` schema. Malformed JSON fails the read."""
    payload_type = StructType.fromDDL(schemas.UPLOAD_EVENTS)["proto_payload"].dataType
    entries = (
        spark.read.schema(LOG_ENTRY_SCHEMA)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )
    return entries.select(
        F.xxhash64(*entries.columns).alias("entry_id"),
        F.col("timestamp").alias("logged_at"),
        F.col("logName").alias("log_name"),
        "resource",
        F.col("protoPayload").cast(payload_type).alias("proto_payload"),
    )
