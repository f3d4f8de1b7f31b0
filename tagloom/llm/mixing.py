"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

For a source with sampling rate r, every document is included floor(r) times, plus once more with probability
r - floor(r). The *flight phase* runs a random walk on these inclusion probabilities, preserving the source's expected
word and document counts, until at most two are still fractional. The *landing phase* rounds those to 0 or 1.

The flight phase runs on each block of a source independently, then again on the few undecided documents merged from
many blocks (Chauvet, 2009), so no task has to hold an entire source.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tagloom.functions.quoting import sql_name
from tagloom.llm.corpus import documents, deduplicate_by_id, words
from tagloom.scaling.bounded import broadcast_if_small, create_local_df
from tagloom.scaling.ordered import (
    RANGE_BUCKET,
    with_range_buckets,
    with_exclusive_cumsum,
)
from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import broadcast_or_salted_join

_ROUNDING_TOLERANCE = 1e-9
_UNDECIDED_CONDITION = "chance > 0 AND chance < 1"


@dataclass(slots=True)
class SamplingUnit:
    """A document to sample: its probability of an extra copy (`chance`), `size` and passthrough columns (`rest`)."""

    chance: float
    size: int
    rest: tuple = ()


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The word budget is `share` times the corpus word count, allocated to sources by `weights`. This is either a mapping
    from source to weight (missing sources get 0) or a sequence assigned round-robin to the sources in code point order,
    nulls last. Each source is capped at `max_repeats` times its word count, and the excess is redistributed to the
    others by weight. Each source ends up within half a document of its target. The result depends on `seed` but not on
    the partitioning.

    Output columns: `doc_id`, `source`, `size` (in words), `source_size`, the source's `target`, `copies` and `taken`
    (words sampled). A text that is null or has no words has size 0 and is sampled like any other. A source with no
    words contributes nothing. Rows with a null id are dropped, rows with the same id count as one document, and other
    columns are ignored. An empty corpus returns no rows.
    """
    if block_rows < 4:
        raise ValueError("A block must hold at least 4 rows.")
    sizes_df = documents(docs, "source").select(
        "doc_id", "source", F.size(words("text")).cast("bigint").alias("size")
    )
    sizes_df = stored(sizes_df)
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources_df = stored(_with_weights(sources_df, weights))
    num_sources, total_words, max_rows = sources_df.agg(
        F.count("*"), F.sum("source_size"), F.max("source_rows")
    ).first()
    # Wrap the source in a struct to make the join key null-safe.
    join_key = {"named": F.struct("source")}
    targets_df = (
        _with_targets(sources_df, share * (total_words or 0), max_repeats)
        .withColumns(join_key)
        .drop("source")
    )

    rate_expr = "coalesce(try_divide(target, source_size), 0)"
    units_df = broadcast_or_salted_join(
        sizes_df.withColumns(join_key), targets_df, num_sources, ["named"]
    ).selectExpr(
        f"{rate_expr} - floor({rate_expr}) AS chance",
        "size",
        "source",
        f"pmod(xxhash64(doc_id, {seed}), ceil(source_rows / {block_rows})) AS block",
        "doc_id",
        "source_size",
        "target",
        f"floor({rate_expr}) AS certain",
    )
    fan_in = block_rows // 2
    num_blocks = math.ceil((max_rows or 0) / block_rows)
    decided_dfs = []
    while num_blocks > 1:
        flight_df = stored(
            _cube_sample_blocks(units_df, seed, level=len(decided_dfs), landing=False)
        )
        decided_dfs.append(flight_df.where(f"NOT ({_UNDECIDED_CONDITION})"))
        units_df = flight_df.where(_UNDECIDED_CONDITION).withColumn(
            "block", F.expr(f"block DIV {fan_in}")
        )
        num_blocks = math.ceil(num_blocks / fan_in)
    sampled_df = _cube_sample_blocks(
        units_df, seed, level=len(decided_dfs), landing=True
    )
    for decided_df in decided_dfs:
        sampled_df = sampled_df.unionByName(decided_df)
    copies_expr = "certain + CAST(chance AS bigint)"
    return sampled_df.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"{copies_expr} AS copies",
        f"({copies_expr}) * size AS taken",
    )


def apply_mix(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Return each document with all its columns, repeated by the number of `copies` from `mix_sources`."""
    copies_df = stored(mix_df.where("copies > 0").select("doc_id", "copies"))
    deduped_df = deduplicate_by_id(docs).select(
        "doc_id", F.struct(*map(sql_name, docs.columns)).alias("document")
    )
    sampled_df = deduped_df.join(
        broadcast_if_small(copies_df, copies_df.count()), "doc_id"
    )
    return sampled_df.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def cube_sample(
    units: Iterable[SamplingUnit], rng: Random, landing: bool
) -> Iterator[SamplingUnit]:
    """Round all but at most two probabilities to 0 or 1, preserving the sums of `chance` and `chance * size`.

    With `landing`, round the rest too: drop the document count constraint first, then round the last unit to whichever
    outcome is closer to the expected word count.
    """
    undecided: list[SamplingUnit] = []
    for unit in units:
        undecided.append(unit)
        if len(undecided) == 3 and 0 < unit.chance < 1:
            a, b, c = (u.size for u in undecided)
            # The cross product of the sizes with (1, 1, 1) spans the null space of the two constraints.
            _random_walk_step(
                undecided, (1, -1, 0) if a == b else (b - c, c - a, a - b), rng
            )
        yield from (u for u in undecided if not 0 < u.chance < 1)
        undecided = [u for u in undecided if 0 < u.chance < 1]
    if landing:
        if len(undecided) == 2:
            a, b = (u.size for u in undecided)
            _random_walk_step(undecided, (1, -1) if a == b else (b, -a), rng)
        for unit in undecided:
            unit.chance = float(unit.chance >= 0.5)
    yield from undecided


def _random_walk_step(
    units: list[SamplingUnit], direction: Sequence[int], rng: Random
) -> None:
    """Randomly step along or against `direction` until a probability reaches 0 or 1, preserving each expected value."""
    active = [
        (unit, delta) for unit, delta in zip(units, direction, strict=True) if delta
    ]
    max_forward = min(
        (1 - unit.chance if delta > 0 else unit.chance) / abs(delta)
        for unit, delta in active
    )
    max_backward = min(
        (unit.chance if delta > 0 else 1 - unit.chance) / abs(delta)
        for unit, delta in active
    )
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, delta in active:
        prob = unit.chance + step * delta
        unit.chance = (
            0.0
            if prob < _ROUNDING_TOLERANCE
            else 1.0 if prob > 1 - _ROUNDING_TOLERANCE else prob
        )


def _cube_sample_blocks(
    units_df: DataFrame, seed: int, level: int, landing: bool
) -> DataFrame:
    """Stream each block through `cube_sample`, longest documents first so short ones are left for the landing phase."""
    schema = to_arrow_schema(units_df.schema)

    def sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for block_key, group in groupby(rows, itemgetter(2, 3)):
            rng = Random(repr((seed, level, block_key)))
            for unit in cube_sample(
                (SamplingUnit(row[0], row[1], row[2:]) for row in group), rng, landing
            ):
                yield unit.chance, unit.size, *unit.rest

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(sample_blocks(batches), 10_000):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], schema=schema
            )

    sorted_df = units_df.repartition("source", "block").sortWithinPartitions(
        "source", "block", F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    )
    return sorted_df.mapInArrow(sample_partition, units_df.schema)


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources_df.sparkSession,
            zip(weights, values, strict=True),
            "named string, weight double",
        )
        return (
            sources_df.join(weights_df, F.expr("source <=> named"), "left")
            .drop("named")
            .fillna(0.0, ["weight"])
        )
    order_cols = ["unnamed", "source"]
    bucketed_df = with_range_buckets(
        sources_df.withColumn("unnamed", F.col("source").isNull()), [], order_cols
    )
    ranked_df = with_exclusive_cumsum(
        bucketed_df, [], F.col(RANGE_BUCKET), order_cols, "rank", F.lit(1)
    )
    return ranked_df.select(
        *sources_df.columns,
        F.lit(values)[(F.col("rank") % len(values)).cast("int")].alias("weight"),
    )


def _with_targets(sources_df: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate `budget` by water-filling: raise the words per unit of weight until uncapped sources absorb the rest."""
    cap = (F.col("source_size") * max_repeats).cast("double")
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * level, cap)
            )
        level = next_level
