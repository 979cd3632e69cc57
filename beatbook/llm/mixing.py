"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, a cumulative sum of expected copy counts assigns each document an interval. The intervals are
shifted by one random offset, and a document is sampled once for every integer in its interval, so its copy count
is its expected count rounded down or up. Documents are sorted by size, which keeps a source's sampled word count
within one document of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.runtime import has_duplicate_keys
from beatbook.llm.words import WORD_PATTERN
from beatbook.operators.skew import (
    with_running_aggregates,
    broadcast_if_small,
    join_on,
    with_row_number,
)
from beatbook.sources.storage import workspace

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Expected counts are summed as decimals, so that the sums don't depend on how the rows are partitioned.
_DECIMAL_SCALE = 12
_DECIMAL_TYPE = f"decimal(20, {_DECIMAL_SCALE})"
_DOCUMENT_COLUMNS = ["doc_id", "source", "text_hash"]


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `budget` times the total word count is allocated to the sources by `weights`. That is either a mapping, in
    which unlisted sources have weight 0, or a list assigned round-robin to the sources in code point order,
    nulls last. Each target is capped at `max_epochs` times its source's size; the excess goes to the other sources.

    The result has `doc_id`, `source`, `size` (words), `source_size`, `target` and `copies`. The plan is
    deterministic for a given seed, regardless of row order; ties in size are broken by a hash.

    Null sources and ids are treated like any other value. Rows are deduplicated by id, source and text. A
    null or empty text has size 0 and is never sampled. Texts are not truncated; other columns are ignored.
    """
    return _build_plan(docs, weights, budget, max_epochs, seed).drop("text_hash")


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, repeated according to its copy count from `plan_mix`."""
    plan = (
        _build_plan(docs, weights, budget, max_epochs, seed)
        .filter(col("copies") > 0)
        .select(*_DOCUMENT_COLUMNS, "copies")
    )
    keyed_docs = docs.select("doc_id", "source", _text_hash(), struct("*").alias("row"))
    if has_duplicate_keys(docs, "doc_id"):
        keyed_docs = keyed_docs.dropDuplicates(_DOCUMENT_COLUMNS)
    sampled = join_on(keyed_docs, plan, _DOCUMENT_COLUMNS)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _build_plan(
    docs: DataFrame, weights: SourceWeights, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and neither they, the budget nor the epochs may be negative"
        )
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    with workspace(docs.sparkSession) as stage:
        doc_sizes = stage(
            docs.select("doc_id", "source", _text_hash(), word_count).distinct()
        )
        sources = stage(
            _with_weights(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                weights,
            )
        )
        targets = stage(_allocate_budget(sources, budget, max_epochs))
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
        doc_rates = join_on(
            doc_sizes, broadcast_if_small(targets), ["source"]
        ).withColumn("expected", rate.cast(_DECIMAL_TYPE))
        sort_keys = ["size", xxhash64("doc_id", "text_hash", lit(seed))]
        cumulative = with_running_aggregates(
            doc_rates, ["source"], sort_keys, sums={"expected": col("expected")}
        )

    offset = (
        pmod(xxhash64("source", lit(seed)), lit(10**_DECIMAL_SCALE))
        / 10**_DECIMAL_SCALE
    ).cast(_DECIMAL_TYPE)
    interval_start = col("expected_before") + offset
    copies = (
        (floor(interval_start + col("expected")) - floor(interval_start))
        .cast("long")
        .alias("copies")
    )
    return cumulative.select(
        *_DOCUMENT_COLUMNS, "size", "source_size", "target", copies
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    numbered = with_row_number(sources, [], [col("source").asc_nulls_last()], "place")
    return numbered.select("source", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources that reach their cap (water-filling)."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, words_per_weight * weight).alias("target"),
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
