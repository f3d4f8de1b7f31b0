"""Call a language model for every row of a DataFrame.

Results are evaluated lazily, so every action calls the model again. Write them once and read them back, as the jobs in
`plans.copywriting` do.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.functions.strict_json import all_strings, join_strings, with_parsed_json
from tagloom.functions.text import strip
from tagloom.models.service import Model, ModelService

_CONTENT_SCHEMA = "struct<parts: array<struct<text: variant>>>"
_REQUEST_SCHEMA = (
    f"struct<contents: array<{_CONTENT_SCHEMA}>, system_instruction: {_CONTENT_SCHEMA}>"
)


def call_model(prompts: DataFrame, service: ModelService) -> DataFrame:
    """Call the model with each row's `prompt_text` and `system_text`, adding `answer` and `error` columns.

    A failed call affects only its own row. Null prompts are not sent.
    """

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = service.connect(service.settings)
        for batch in batches:
            inputs = zip(
                batch["prompt_text"].to_pylist(),
                batch["system_text"].to_pylist(),
                strict=True,
            )
            results = [
                _try_call_model(model, prompt, system_text)
                for prompt, system_text in inputs
            ]
            for index, name in enumerate(["answer", "error"]):
                batch = batch.append_column(
                    name, pa.array([result[index] for result in results], pa.string())
                )
            yield batch

    # Model calls are expensive relative to row size, so repartition evenly regardless of the input size.
    num_partitions = (
        service.tasks or prompts.sparkSession.sparkContext.defaultParallelism
    )
    schema = (
        StructType(list(prompts.schema)).add("answer", "string").add("error", "string")
    )
    return prompts.repartition(num_partitions).mapInArrow(infer_batches, schema)


def _try_call_model(
    model: Model, prompt: str | None, system_text: str
) -> tuple[bytes | None, str | None]:
    if prompt is None:
        return None, None
    try:
        return model(prompt, system_text).encode(), None
    except Exception as exc:
        return None, repr(exc)


def generate_copy(prompts: DataFrame, service: ModelService) -> DataFrame:
    """Add `marketing_copy` (the trimmed response to `prompt_text`) and `error`. At most one of them is non-null."""
    responses = call_model(prompts.withColumn("system_text", F.lit("")), service)
    return responses.select(
        *prompts.columns, strip("answer").alias("marketing_copy"), "error"
    )


def batch_infer(requests: DataFrame, service: ModelService) -> DataFrame:
    """Run inference on each JSON `request`, adding `outcome` ('ok', 'failed' or 'invalid'), `response` and `error`.

    The prompt is the text of all turns, joined with newlines. Requests with malformed JSON, a schema mismatch or no
    text are marked invalid and are not sent.
    """
    turns = F.flatten(
        F.array_compact(F.transform("body.contents", lambda turn: turn.parts.text))
    )
    instruction = F.col("body.system_instruction.parts.text")
    prompt = F.when(
        all_strings(turns) & all_strings(instruction),
        F.nullif(join_strings(turns, "\n"), F.lit("")),
    )
    prompts = with_parsed_json(requests, "body", "request", _REQUEST_SCHEMA).select(
        *requests.columns,
        prompt.alias("prompt_text"),
        join_strings(instruction, "\n").alias("system_text"),
    )
    return call_model(prompts, service).select(
        *requests.columns,
        F.expr(
            "IF(prompt_text IS NULL, 'invalid', IF(error IS NULL, 'ok', 'failed')) AS outcome"
        ),
        F.col("answer").alias("response"),
        F.expr(
            "IF(prompt_text IS NULL, 'Not a complete JSON request with a prompt.', error) AS error"
        ),
    )


def apply_generated_copy(groups: DataFrame, generated_copy: DataFrame) -> DataFrame:
    """Update each group's `marketing_copy` from `generated_copy` (at most one row per group) and add its other columns.

    Groups without new copy keep their existing value.
    """
    joined = groups.join(
        generated_copy.withColumnRenamed("marketing_copy", "_generated"),
        "group_uuid",
        "left",
    )
    return joined.withColumn(
        "marketing_copy", F.coalesce("_generated", "marketing_copy")
    ).drop("_generated")
