"""Mix sources to target weights when a document may belong to several sources.

Sampling each source independently oversamples shared documents. Instead, documents are grouped by
their membership *pattern*, the set of their sources. A min-cost flow allocates each pattern's words
to the source quotas, at a cost that is quadratic in the number of epochs. Each pattern then contributes
its full epochs, and the remainder is sampled from its documents in a seeded random order.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from spokeflow.llm.quota_flow import allocate_capped_shares, route_quotas
from spokeflow.llm.ranking import RANDOM_KEY_BITS, seeded_random_key
from spokeflow.scratch import materialize

Source = str | None

_MIN_SLICE_ROWS = 500


@dataclass(frozen=True)
class CorpusStats:
    """Document and pattern sizes used to plan a mix.

    ``sized`` holds each row's ``doc_id``, sorted ``sources`` and ``size``. ``patterns`` maps each set of
    sources, serialized as a JSON list, to its word count and document count.
    """

    membership: str
    sized: DataFrame
    patterns: dict[str, tuple[int, int]]

    def source_sizes(self) -> dict[Source, int]:
        """Return the word count per source, ordered by code point with null last.

        A shared document counts towards each of its sources.
        """
        sizes = Counter()
        for pattern, (n_words, _) in self.patterns.items():
            sizes.update(dict.fromkeys(json.loads(pattern), n_words))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda source: (source is None, source))
        }


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` holds the ``source_size``, ``target`` and ``routed`` word count per ``source``."""

    inventory: CorpusStats
    sources: DataFrame
    rules: DataFrame
    seed: int

    def selection(self) -> DataFrame:
        """Return ``inventory.sized`` with the number of ``copies`` of each row in the mix."""
        return self._with_copies(self.inventory.sized)

    def apply(self, documents: DataFrame, copy_column: str = "copy_no") -> DataFrame:
        """Return one row per sampled copy of the planned documents, numbered from 1, without shuffling text.

        An existing column named ``copy_column`` is overwritten.
        """
        wrapped = documents.select(
            "doc_id",
            _sources(documents, self.inventory.membership),
            struct("*").alias("row"),
        )
        sampled = self._with_copies(wrapped).where(col("copies") > 0)
        copies = sampled.select(
            "row", explode(sequence(lit(1), "copies")).alias("number")
        )
        return copies.select(
            col("row").withField(copy_column, col("number")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_rules = df.withColumn("pattern", to_json("sources")).join(
            broadcast(self.rules), "pattern"
        )
        has_extra_copy = (_draw(self.seed) < col("cutoff")) | array_contains(
            "top_ups", _draw(self.seed)
        )
        return with_rules.select(
            *df.columns,
            (col("epochs") + when(has_extra_copy, 1).otherwise(0)).alias("copies"),
        )


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_column, lit(r"\S+"))).cast("bigint")


def compute_corpus_stats(
    documents: DataFrame,
    source_column: str = "source",
    size: Column | None = None,
    max_patterns: int = 200_000,
) -> CorpusStats:
    """Compute each document's size (word count by default) and aggregate by pattern.

    ``source_column`` holds one source or an array of sources. Null is treated as its own source, and a document
    with an empty array is never sampled. Only one row per pattern is collected, and later broadcast. Sources are
    weighted individually, so more than ``max_patterns`` patterns suggests the wrong column and raises ``ValueError``.
    """
    size = word_count() if size is None else zeroifnull(size).cast("bigint")
    doc_sizes = materialize(
        documents.select(
            "doc_id", _sources(documents, source_column), size.alias("size")
        )
    )
    totals = (
        doc_sizes.groupBy(to_json("sources"))
        .agg(F.sum("size"), count("*"))
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"{source_column} has over {max_patterns} distinct values; group them or raise max_patterns"
        )
    return CorpusStats(
        source_column,
        doc_sizes,
        {pattern: (n_words, n_docs) for pattern, n_words, n_docs in sorted(totals)},
    )


def plan_mix(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total`` words (the corpus size by default), allocated to the sources by weight.

    Each target is capped at ``max_epochs`` times its source's size and the excess is redistributed. No document
    is sampled more than ``max_epochs`` times across all its sources, so heavy overlap can leave ``routed`` below
    ``target``. Documents are never split, so a pattern misses its allocation by at most half its longest document.

    Sources without a weight get no allocation. Rows with the same id, including null, are sampled together.
    """
    spark = stats.sized.sparkSession
    sizes = stats.source_sizes()
    pattern_sizes = [n_words for n_words, _ in stats.patterns.values()]
    caps = [max_epochs * size for size in sizes.values()]
    total = sum(pattern_sizes) if total is None else total
    targets = allocate_capped_shares(
        total, [weights.get(source, 0) for source in sizes], caps
    )

    source_ids = {source: source_id for source_id, source in enumerate(sizes)}
    sources_by_pattern = [
        [source_ids[source] for source in json.loads(pattern)]
        for pattern in stats.patterns
    ]
    flows = route_quotas(
        pattern_sizes,
        sources_by_pattern,
        [round(target) for target in targets],
        max_epochs,
    )

    routed, allocation_rows = Counter(), []
    for (pattern, (n_words, n_docs)), outflows in zip(stats.patterns.items(), flows):
        routed.update(outflows)
        n_slices = min(math.isqrt(n_docs), math.ceil(n_docs / _MIN_SLICE_ROWS))
        allocation_rows.append(
            (
                pattern,
                *divmod(sum(outflows.values()), max(n_words, 1)),
                2**RANDOM_KEY_BITS // n_slices,
            )
        )
    source_rows = [
        (source, sizes[source], targets[source_id], routed[source_id])
        for source, source_id in source_ids.items()
    ]
    sources = _create_small_df(
        spark,
        source_rows,
        "source STRING, source_size BIGINT, target DOUBLE, routed BIGINT",
    )
    allocations = _create_small_df(
        spark,
        allocation_rows,
        "pattern STRING, epochs INT, remainder BIGINT, slice_width BIGINT",
    )
    rules = allocations.select("pattern", "epochs").join(
        _compute_remainder_cutoffs(stats.sized, allocations, seed), "pattern", "left"
    )
    return MixPlan(stats, sources, materialize(rules), seed)


def _compute_remainder_cutoffs(
    doc_sizes: DataFrame, allocations: DataFrame, seed: int
) -> DataFrame:
    """Compute each pattern's random key ``cutoff`` and ``top_ups``.

    All documents with a key below the cutoff fit in the pattern's ``remainder``, and the top-ups fill what is left.

    The key range is split into slices. A cumulative sum over the slices finds the one where the remainder is
    reached, and a second runs over the keys in that slice and the next. Each window therefore holds about the
    square root of the pattern's row count.
    """

    def with_preceding_sum(df: DataFrame, order_by: str) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("pattern").orderBy(order_by)
        )
        return df.withColumn("before", running_total - col("size"))

    keyed = doc_sizes.select(
        to_json("sources").alias("pattern"), "size", _draw(seed).alias("draw")
    )
    sliced = keyed.join(broadcast(allocations), "pattern").withColumn(
        "slice", expr("draw div slice_width")
    )
    slice_totals = with_preceding_sum(
        sliced.groupBy("pattern", "remainder", "slice").agg(
            F.sum("size").alias("size")
        ),
        "slice",
    )
    slice_budgets = slice_totals.withColumn("lacking", col("remainder") - col("before"))
    slice_and_next = explode(array("slice", col("slice") + 1)).alias("slice")
    boundary_slices = slice_budgets.where("lacking > 0 AND lacking <= size").select(
        "pattern", slice_and_next, "lacking"
    )
    boundary_groups = sliced.join(
        broadcast(boundary_slices), ["pattern", "slice"]
    ).groupBy("pattern", "lacking", "draw")
    key_totals = with_preceding_sum(
        boundary_groups.agg(F.sum("size").alias("size")), "draw"
    )
    within_budget = col("before") + col("size") <= col("lacking")
    cutoffs = key_totals.groupBy("pattern", "lacking").agg(
        coalesce(F.max(when(within_budget, col("draw") + 1)), F.min("draw")).alias(
            "cutoff"
        ),
        (col("lacking") - F.sum(when(within_budget, col("size")).otherwise(0))).alias(
            "room"
        ),
        sort_array(
            collect_list(
                when(~within_budget & (col("size") > 0), struct("draw", "size"))
            )
        ).alias("rest"),
    )
    return cutoffs.select(
        "pattern", "cutoff", _select_top_ups(col("rest"), col("room")).alias("top_ups")
    )


def _select_top_ups(candidates: Column, budget: Column) -> Column:
    """Greedily select the candidates that fit in the budget and return their random keys.

    The shortest unselected candidate is also included if it brings the total closer to the budget.
    """

    def remaining_budget(selected: Column) -> Column:
        return aggregate(selected, budget, lambda acc, document: acc - document["size"])

    def append_if_fits(selected: Column, document: Column) -> Column:
        return when(
            document["size"] <= remaining_budget(selected),
            array_append(selected, document),
        ).otherwise(selected)

    def finish_selection(selected: Column) -> Column:
        unselected = array_except(candidates, selected)
        shortest = array_min(
            arrays_zip(
                unselected["size"].alias("size"), unselected["draw"].alias("draw")
            )
        )
        extra_keys = when(
            shortest["size"] < 2 * remaining_budget(selected), array(shortest["draw"])
        ).otherwise(array())
        return concat(selected["draw"], extra_keys)

    return aggregate(
        candidates, F.slice(candidates, 1, 0), append_if_fits, finish_selection
    )


def _sources(documents: DataFrame, source_column: str) -> Column:
    source_array = (
        col(source_column)
        if isinstance(documents.schema[source_column].dataType, ArrayType)
        else array(source_column)
    )
    source_names = coalesce(source_array, array(lit(None))).cast("array<string>")
    return array_sort(array_distinct(source_names)).alias("sources")


def _draw(seed: int) -> Column:
    return seeded_random_key(seed, lit("mix"), "doc_id")


def _create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
