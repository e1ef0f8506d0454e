"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Keys and sizes are range-sorted within each source, and a
distributed prefix sum finds the cutoff key at which the source's budget is exhausted. A source whose
budget exceeds its size is first repeated for full epochs. Each document's key is then compared with its
source's cutoff, so the texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import constant_array, named
from shiplag.llm.joins import join_skew_aware
from shiplag.llm.words import WORD_PATTERN
from shiplag.operators.lookup import materialise
from shiplag.operators.ordering import (
    ROW_IDX,
    running_sum,
    with_preceding_aggregate,
    with_row_index,
)
from shiplag.runtime import checkpoint

_ADDED_COLUMNS = ["size", "source_size", "target", "taken"]
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order and null last."""
    sources_df = with_row_index(
        docs_df.select(named(source_column).alias("source")).distinct(), ["source"]
    )
    return sources_df.select(
        "source",
        constant_array(weights, "double")[F.col(ROW_IDX) % len(weights)].alias(
            "weight"
        ),
    )


class SourceMixer:
    """Computes how many words to sample from each document for a weighted mix of sources.

    `weights_df` has the columns `source` and `weight`. The total budget, `volume` times the corpus word count,
    is allocated to sources by weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target, rounded to
    the nearest word. Which documents are selected depends only on `seed` and their ids and texts.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and empty texts
    have no words and are never sampled. Duplicate rows (same id and text) are sampled identically: if the cutoff
    falls on n duplicates, they split the remaining budget equally and the source may be up to n - 1 words short.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        weights_df: DataFrame,
        volume: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if volume < 0 or max_epochs < 1:
            raise ValueError(
                "A mix needs a volume of at least 0 and at least one epoch."
            )
        self._columns = docs_df.columns
        self._text_column = text_column
        keyed_df = docs_df.select(
            F.struct(*map(named, docs_df.columns)).alias("doc"),
            _source_key(named(source_column)),
            F.xxhash64(F.lit(seed), named(id_column), named(text_column)).alias("key"),
            word_count(named(text_column)).alias("size"),
        )
        key_counts_df = checkpoint(
            keyed_df.groupBy("source", "key", "size").agg(F.count("*").alias("copies"))
        )
        budgets_df = _compute_budgets(key_counts_df, weights_df, volume, max_epochs)
        plan_df = budgets_df.join(
            _find_epoch_cutoffs(key_counts_df, budgets_df), "source", "left"
        )

        sort_key = F.struct("key", "size")
        last_epoch_words = F.when(sort_key < F.col("cut"), F.col("size")).when(
            sort_key == F.col("cut"), F.col("at_cut")
        )
        sampled_words = F.col("epochs") * F.col("size") + F.coalesce(
            last_epoch_words, F.lit(0)
        )
        self._planned = join_skew_aware(
            keyed_df, plan_df, "source", "docs", F.col("key")
        ).withColumn("taken", sampled_words)

    def shares(self) -> DataFrame:
        """Return every input row with its `size`, its source's `source_size` and `target`, and `taken`.

        `taken` is the number of words sampled across all epochs. Input columns with these names are overwritten.
        """
        passthrough_columns = [
            F.col("doc")[name].alias(name)
            for name in self._columns
            if name.lower() not in _ADDED_COLUMNS
        ]
        return self._planned.select(*passthrough_columns, *_ADDED_COLUMNS)

    def documents(self) -> DataFrame:
        """Return the mixed dataset with the input columns, one row per sampled copy of a document.

        The copy that exhausts a source's budget is truncated after its last sampled word.
        """
        size = F.col("size")
        sampled_words = F.col("taken")
        text = F.col("doc")[self._text_column]
        num_copies = F.ceil(sampled_words / F.greatest(size, F.lit(1))).cast("int")
        exploded_df = self._planned.select(
            "*", F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias("epoch", "_")
        )
        remaining_words = (sampled_words - F.col("epoch") * size).cast("int")
        truncated_text = F.array_join(
            F.slice(F.split(text, _WORD_END), 1, remaining_words), ""
        )
        output_columns = {name: F.col("doc")[name] for name in self._columns}
        output_columns[self._text_column] = F.when(
            remaining_words < size, truncated_text
        ).otherwise(text)
        return exploded_df.select(
            *[column.alias(name) for name, column in output_columns.items()]
        )


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(source.cast("string").alias("name")).alias("source")


def _compute_budgets(
    key_counts_df: DataFrame, weights_df: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, and split its budget into full `epochs` and remaining words (`rest`)."""
    sizes_df = key_counts_df.groupBy("source").agg(
        F.sum("copies").alias("docs"),
        F.sum(F.col("size") * F.col("copies")).alias("source_size"),
    )
    source_weights_df = weights_df.groupBy(_source_key(F.col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = materialise(
        sizes_df.join(source_weights_df, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    max_words = F.col("source_size") * max_epochs
    words_per_weight = _solve_words_per_weight(sources_df, volume, max_words)
    targets_df = sources_df.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, max_words)
    )
    budget_sql = "CAST(round(target) AS bigint)"
    return targets_df.selectExpr(
        "*",
        f"{budget_sql} DIV greatest(source_size, 1) AS epochs",
        f"{budget_sql} % greatest(source_size, 1) AS rest",
    )


def _solve_words_per_weight(
    sources_df: DataFrame, volume: float, max_words: Column
) -> float:
    """Solve for words per unit weight by water-filling, until uncapped sources absorb the capped sources' excess."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        remaining_budget = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_epoch_cutoffs(key_counts_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find each non-empty source's last-epoch cutoff key and the words to sample from each duplicate at that key."""
    key_words = F.col("size") * F.col("copies")
    cumulative_df = with_preceding_aggregate(
        key_counts_df, ["source"], ["key", "size"], "before", running_sum(key_words)
    )
    remaining_words = F.col("rest") - F.coalesce("before", F.lit(0))
    return (
        join_skew_aware(cumulative_df, budgets_df, "source", "docs", F.col("key"))
        .withColumn("left", remaining_words)
        .filter((F.col("left") >= 0) & (F.col("left") < key_words))
        .select(
            "source",
            F.struct("key", "size").alias("cut"),
            F.expr("`left` DIV copies").alias("at_cut"),
        )
    )
