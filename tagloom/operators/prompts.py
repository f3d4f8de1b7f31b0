"""Build language model inputs: prompts for groups and JSON requests for customers."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import join_tags, tag_set
from tagloom.functions.text import or_blank
from tagloom.scaling.bounded import create_local_df

MAX_PROMPT_TAGS = 10

# Default prompt templates. Each placeholder in braces refers to the column of the same name.
GROUP_TEMPLATE = "Write text from the following information:\nTags: {tags}\nCompliance: {compliance}\nTopic: {prompt}"
CUSTOMER_TEMPLATE = (
    "Use these tags: {tags}. Write online banking copy of 16 characters."
)
SYSTEM_TEXT = "You are a bank marketer"


def get_template_columns(template: str = GROUP_TEMPLATE) -> list[str]:
    """Return the column names referenced by a template."""
    return [
        column for _, column, _, _ in Formatter().parse(template) if column is not None
    ]


def fill_template(template: str) -> Column:
    """Replace each `{column}` placeholder with its value, or '' if null. Values are never parsed as template text."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column is not None:
            parts.append(or_blank(F.col(column).cast("string")))
    return F.concat(*parts)


def select_groups(groups: DataFrame, ids: Sequence[str] | DataFrame = ()) -> DataFrame:
    """Filter groups by exact match on `ids`, a list or a DataFrame with `group_uuid`. Return all if there are no ids."""
    if not isinstance(ids, DataFrame):
        if isinstance(ids, str) or not all(
            isinstance(group_id, str) for group_id in ids
        ):
            raise TypeError("Group ids must be given as a list of strings.")
        if not ids:
            return groups
        ids = create_local_df(
            groups.sparkSession, [(group_id,) for group_id in ids], "group_uuid string"
        )
    non_null_ids = ids.select("group_uuid").dropna()
    return (
        groups
        if non_null_ids.isEmpty()
        else groups.join(non_null_ids.distinct(), "group_uuid", "left_semi")
    )


def prepare_prompt_inputs(df: DataFrame, max_tags: int = MAX_PROMPT_TAGS) -> DataFrame:
    """Replace the `tags` array with a comma-separated string of its first `max_tags` elements."""
    return df.withColumn("tags", join_tags(F.slice("tags", 1, max_tags)))


def render_prompts(df: DataFrame, template: str = GROUP_TEMPLATE) -> DataFrame:
    """Format the `tags` array with `prepare_prompt_inputs` and add the rendered template as `prompt_text`."""
    return prepare_prompt_inputs(df).withColumn("prompt_text", fill_template(template))


def build_requests(prompts: DataFrame, system_text: str = SYSTEM_TEXT) -> DataFrame:
    """Add `request`, a JSON payload with the system instruction and `prompt_text` as the only user turn."""

    def build_parts(text: Column) -> Column:
        return F.array(F.struct(text.alias("text"))).alias("parts")

    contents = F.array(
        F.struct(build_parts(F.col("prompt_text")), F.lit("user").alias("role"))
    )
    request = F.struct(
        contents.alias("contents"),
        F.struct(build_parts(F.lit(system_text))).alias("system_instruction"),
    )
    return prompts.withColumn("request", F.to_json(request))


def customer_requests(
    customers: DataFrame,
    template: str = CUSTOMER_TEMPLATE,
    system_text: str = SYSTEM_TEXT,
) -> DataFrame:
    """Return `cust_uuid`, `user_text` and `request` for every customer with a non-null id and at least one tag."""
    customer_tags = customers.filter("cust_uuid IS NOT NULL").select(
        "cust_uuid", tag_set("tags").alias("tags")
    )
    requests = build_requests(
        render_prompts(customer_tags.filter("size(tags) > 0"), template), system_text
    )
    return requests.select(
        "cust_uuid", F.col("prompt_text").alias("user_text"), "request"
    )
