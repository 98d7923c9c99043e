"""Mix sources to target weights by sampling whole documents to match each source's word budget."""

import zlib
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.llm.batches import unused_name
from termcast.llm.skew import seeded_fraction, with_rank
from termcast.operators.ordered import with_global_row_number
from termcast.runtime import create_small_dataframe
from termcast.sources.scratch import materialize

# Number of words in each source's budget reserved for the knapsack solver.
KNAPSACK_RESERVE = 1 << 16

_QUOTA_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, quota long"
)


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: str = "size",
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add or replace `source_size`, `target` (per source, in the units of `size`) and `copies` (0 to `max_epochs`).

    A budget of `budget_share` times the total size is allocated to the sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. `weights` is either a
    mapping from source to weight (unlisted sources get 0) or a sequence cycled over the sources in code point order,
    nulls last.

    Each source is repeated for as many full epochs as its target allows. For the remainder, `sample_to_budget` uses
    the histogram of exact sizes to set a quota per size, and documents are sampled by `seed` and their `key` columns.

    Null is treated as a separate source, and a null or negative size counts as 0. Duplicate rows are treated as
    separate documents. Empty input gives empty output. Other columns pass through.
    """
    source_name = F.col(source).cast("string")
    doc_size = F.greatest(F.col(size).cast("long"), F.lit(0))
    histogram = materialize(
        docs.groupBy(source_name.alias("source"), doc_size.alias("size")).count()
    )
    sources = materialize(
        histogram.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
    )
    targets = _with_targets(_with_weights(sources, weights), budget_share, max_epochs)
    # A source of n words has fewer than sqrt(2n) + 2 distinct document sizes, which bounds the size of each group.
    by_source = histogram.groupBy("source").cogroup(targets.groupBy("source"))
    quotas = materialize(
        by_source.applyInArrow(
            lambda sizes, target: _compute_quotas(sizes, target, seed), _QUOTA_SCHEMA
        )
    )

    group_col, plan_col, rank_col, count_col = map(
        partial(unused_name, docs), ("group", "plan", "rank", "count")
    )
    grouped = docs.withColumn(
        group_col, F.struct(source_name.alias("source"), doc_size.alias("size"))
    )
    plans = quotas.select(
        F.struct("source", "size"), F.struct("source_size", "target", "epochs", "quota")
    )
    ranked = with_rank(
        grouped,
        F.col(group_col),
        seeded_fraction(seed, *key),
        key,
        rank_col,
        count_col,
        plans.toDF(group_col, plan_col),
    )
    output_cols = {
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": (
            F.col(plan_col)["epochs"]
            + (F.col(rank_col) < F.col(plan_col)["quota"]).cast("int")
        ).cast("int"),
    }
    return ranked.withColumns(output_cols).drop(
        group_col, plan_col, rank_col, count_col
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, numbering the copies from 0 in `epoch`."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def sample_to_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the `counts[i]` documents of size `sizes[i]` to sample for a total closest to `budget`.

    All but KNAPSACK_RESERVE of the budget is sampled proportionally across sizes, which preserves the source's length
    distribution and keeps the dynamic programming table small. A bounded knapsack then fills the remainder.
    """
    proportional_budget = max(budget - KNAPSACK_RESERVE, 0)
    expected_counts = counts * (proportional_budget / max(int(sizes @ counts), 1))
    quotas = expected_counts.astype(np.int64)
    remaining = proportional_budget - int(sizes @ quotas)
    for index in np.argsort((quotas - expected_counts) / (1 - rng.random(len(sizes)))):
        if 0 < sizes[index] <= remaining and quotas[index] < counts[index]:
            quotas[index] += 1
            remaining -= sizes[index]
    return quotas + _solve_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), rng
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting: each count becomes 0/1 items of 1, 2, 4, ... documents."""
    items = []
    for index in np.flatnonzero((sizes > 0) & (sizes < 2 * budget)):
        remaining = min(counts[index], 2 * budget // sizes[index])
        n_docs = 1
        while remaining > 0:
            items.append((index, min(n_docs, remaining)))
            remaining, n_docs = remaining - n_docs, 2 * n_docs
    rng.shuffle(items)

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx, (index, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[index] * n_docs
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros(len(sizes), np.int64)
    while total:
        index, n_docs = items[backpointers[total]]
        quotas[index] += n_docs
        total -= sizes[index] * n_docs
    return quotas


def _compute_quotas(histogram: pa.Table, target: pa.Table, seed: int) -> pa.Table:
    (source,) = target.to_pylist()
    histogram = histogram.sort_by("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    epochs, remainder = divmod(round(source["target"]), max(source["source_size"], 1))
    rng = np.random.default_rng(
        [seed % 2**32, zlib.crc32((source["source"] or "").encode())]
    )
    constants = {
        "source_size": source["source_size"],
        "target": source["target"],
        "epochs": epochs,
    }
    columns = {
        "source": histogram["source"],
        "size": sizes,
        **{k: np.full(len(sizes), v) for k, v in constants.items()},
    }
    return pa.table(
        {**columns, "quota": sample_to_budget(sizes, counts, remainder, rng)}
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < np.inf for weight in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or not finite"
        )
    if isinstance(weights, Mapping):
        records = [
            {"named": name, "weight": weight} for name, weight in zip(weights, values)
        ]
        weight_lookup = create_small_dataframe(
            sources.sparkSession, records, "named string, weight double"
        )
        return sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("named")), "left"
        ).fillna(0.0, ["weight"])
    numbered = with_global_row_number(
        sources, [F.isnull("source"), "source"], "number", start=0
    )
    return materialize(
        numbered.withColumn(
            "weight", F.lit(values)[(F.col("number") % len(values)).cast("int")]
        )
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources to uncapped ones."""
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * size_per_weight).alias("target"),
            )
        size_per_weight = remaining_budget / uncapped_weight
