"""Mix sources to target weights, using full copies first and Pareto order sampling for the remainder.

The sampling is from Rosén, "On sampling with probability proportional to size" (1997). Documents are ranked by the
odds of a uniform draw divided by their inclusion odds, and the lowest ranks fill a fixed-size sample. Unlike
independent Bernoulli sampling, this meets each target to within half a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from barloom.functions.logic import prevent_filter_pushdown
from barloom.llm.columns import (
    deterministic_sum,
    pack_columns,
    unpack_columns,
    word_count,
)
from barloom.operators.numbering import with_row_index
from barloom.operators.skew import join_lookup
from barloom.session import checkpoint_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Resolutions of the successive log-rank histograms. A cell at the finest holds at most 1/65,536 of a source.
_CELLS_PER_UNIT = (4, 256, 16_384)


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign source weights by name. Unlisted sources, including null, get the ``default`` weight."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, [asc_nulls_last("source")], "place")
        weight_array = lit([float(weight) for weight in weights])
        return indexed.withColumn(
            "weight", get(weight_array, (col("place") % len(weights)).cast("int"))
        ).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` and ``size``, and its source's ``source_size`` and ``target``.

    A budget of ``total_share`` times the corpus size is allocated to sources by weight. Targets are capped at
    ``max_copies`` times the source size, and the excess is redistributed. Every document gets as many full copies as
    its source's target allows. The probability of one more is proportional to ``preference`` (log size by default),
    capped at 1. ``size`` defaults to the word count; pass ``lit(1)`` to sample a fixed number of documents.

    Null is treated as a separate source. Documents of size 0, such as null or empty texts, get no copies. Draws
    hash the seed, id and text, so reruns are deterministic and rows with the same id and text are sampled together.
    Only sizes are shuffled, unless there are too many sources to broadcast.
    """
    packed = pack_columns(
        documents,
        source=col("source"),
        size=prevent_filter_pushdown(
            greatest(word_count() if size is None else size.cast("bigint"), lit(0))
        ),
        preference=lit(None) if preference is None else preference,
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    sampling_weight = (
        log1p("size")
        if preference is None
        else nanvl(col("preference").cast("double"), lit(0.0))
    )
    packed = packed.withColumn("preference", greatest(sampling_weight, lit(1e-6)))
    doc_stats = checkpoint_rows(packed.drop("row"))

    sources = _compute_source_targets(doc_stats, weight_fn, total_share, max_copies)
    demands = doc_stats.select(
        "source",
        (col("preference") * col("size")).alias("weight"),
        col("size").alias("cap"),
    )
    sources = _water_fill(demands, sources, "source")
    ranked = _with_pareto_ranks(
        packed,
        checkpoint_rows(
            sources.join(_find_rank_cutoffs(doc_stats, sources), _same_source(), "left")
        ),
    )
    is_sampled = (col("inclusion") >= 1) | coalesce(
        col("rank") <= col("last_rank"), lit(False)
    )
    copies = (
        when(col("size") > 0, col("whole_copies") + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return unpack_columns(
        ranked,
        **{name: col(name) for name in ("size", "source_size", "target")},
        copies=copies,
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times, adding a zero-based ``copy`` index."""
    copy_index = explode(sequence(lit(0), col("copies")))
    return plan.withColumn("copy", copy_index).where(col("copy") < col("copies"))


def _compute_source_targets(
    doc_stats: DataFrame, weight_fn: WeightFunction, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and a remaining ``budget`` to sample."""
    weighted_sources = weight_fn(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weight = greatest("weight", lit(0.0))
    demands = checkpoint_rows(
        weighted_sources.withColumns(
            {"mix": lit(0), "weight": weight, "cap": col("source_size") * max_copies}
        )
    )
    budget = demands.groupBy("mix").agg(
        (F.sum("source_size") * float(total_share)).alias("budget")
    )
    # A single row, so it is safe to broadcast.
    level = broadcast(_water_fill(demands, budget, "mix").select("mix", "level"))
    target = least(col("cap").cast("double"), col("level") * col("weight"))
    whole_copies = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    remainder = target - whole_copies * col("source_size")
    output_cols = (
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        remainder.alias("budget"),
    )
    return demands.join(level, "mix").select("source", "source_size", *output_cols)


def _water_fill(demands: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Add the ``level`` at which each group's allocations, ``min(cap, level * weight)``, sum to its ``budget``.

    Each iteration freezes the capped allocations and redistributes the remaining budget, so levels never decrease.
    """
    groups = checkpoint_rows(groups.withColumn("level", lit(0.0)))
    while True:
        is_capped = col("level") * col("weight") >= col("cap")
        totals = (
            join_lookup(demands, groups, [join_key])
            .groupBy(*groups.columns)
            .agg(
                F.sum(when(is_capped, col("cap")).otherwise(0)).alias("spent"),
                deterministic_sum(when(~is_capped, col("weight"))).alias("open_weight"),
                F.min(when(~is_capped, try_divide("cap", "weight"))).alias("next_cap"),
            )
        )
        new_level = greatest(
            "level", try_divide(col("budget") - col("spent"), col("open_weight"))
        )
        exceeds_cap = (new_level > col("level")) & (new_level > col("next_cap"))
        updated = checkpoint_rows(
            totals.withColumns({"level": new_level, "overflows": exceeds_cap})
        )
        groups = updated.select(*groups.columns)
        if not updated.where("overflows").count():
            return groups


def _with_pareto_ranks(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's ``inclusion`` probability and log Pareto ``rank`` (null if the probability is 0 or 1)."""
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    inclusion_prob = least(lit(1.0), col("level") * col("preference"))
    rank = _log_odds(uniform) - _log_odds(inclusion_prob)
    return join_lookup(doc_stats, sources, ["source"]).withColumns(
        {"inclusion": inclusion_prob, "rank": rank}
    )


def _find_rank_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff (``last_rank``) that brings each source's sample size closest to its budget.

    A coarse histogram of ranks locates the cell where the budget is exhausted. That cell is repeatedly subdivided,
    so only the ranks in the final, smallest cell need sorting.
    """
    always_included_rank = when(col("inclusion") >= 1, float("-inf"))
    ranked = _with_pareto_ranks(doc_stats.where("size > 0"), sources).withColumn(
        "rank", coalesce("rank", always_included_rank)
    )

    def compute_remaining_budget(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("source", "budget", order_col).agg(
            F.sum("size").alias("size"), F.max("rank").alias("top")
        )
        window = Window.partitionBy("source").orderBy(order_col)
        remaining_budget = col("budget") - F.sum("size").over(window) + col("size")
        return totals.withColumns(
            {"room": remaining_budget, "top_before": lag("top").over(window)}
        )

    candidates = ranked.where("rank IS NOT NULL")
    fallback_cutoffs = []
    for cells_per_unit in _CELLS_PER_UNIT:
        cell = floor(col("rank") * cells_per_unit)
        eligible_cells = compute_remaining_budget(
            candidates.withColumn("cell", cell), "cell"
        ).where("room > 0")
        last_eligible = eligible_cells.groupBy("source").agg(
            F.max(struct("cell", "room", "top_before")).alias("last")
        )
        boundary_cells = checkpoint_rows(
            last_eligible.select(
                "source",
                "last.cell",
                col("last.room").alias("budget"),
                "last.top_before",
            )
        )
        fallback_cutoffs.append(boundary_cells.select("source", "top_before"))
        candidates = join_lookup(
            ranked.drop("budget").withColumn("cell", cell),
            boundary_cells,
            ["source", "cell"],
        )
    within_budget = (
        compute_remaining_budget(candidates, "rank")
        .where(col("room") >= col("size") / 2)
        .select("source", "rank")
    )
    selected_ranks = reduce(
        lambda acc, df: acc.union(df), fallback_cutoffs, within_budget
    )
    return selected_ranks.groupBy(col("source").alias("sampled_source")).agg(
        F.max("rank").alias("last_rank")
    )


def _same_source() -> Column:
    return col("source").eqNullSafe(col("sampled_source"))


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
