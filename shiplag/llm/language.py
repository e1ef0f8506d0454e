"""Language identification by cross-parsing entropy.

Each text is greedily parsed into the longest phrases found in a language's training text. Text in that
language parses into a few long phrases. Encoding a phrase costs log2(training text size) bits, which keeps
languages with little training data comparable. The language with the lowest total cost is predicted.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm.suffix_automaton import CrossParser, SuffixAutomaton
from shiplag.llm.workers import (
    Columns,
    get_bytes_and_offsets,
    valid_text,
    with_computed_columns,
)
from shiplag.operators.lookup import join_lookup, materialise

UNDETERMINED = "und"

# Rows sampled per required passage, so that a language almost always fills its quota.
_OVERSAMPLING = 4
# Parsing is vectorised across texts, so it is only efficient on large batches.
_SLICE_BYTES = 12 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, in code point order of the labels."""

    automata: dict[str, SuffixAutomaton]

    @cached_property
    def _parser(self) -> CrossParser:
        return CrossParser(list(self.automata.values()))

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language, score and bits per byte for each text."""
        if not self.automata:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        data, offsets = get_bytes_and_offsets(normalise_letters(texts))
        phrase_bits = np.log2([automaton.size for automaton in self.automata.values()])
        bits = self._parser.phrase_counts(data, offsets) * phrase_bits
        min_bits = bits.min(axis=1)
        score = 1 / np.exp((min_bits[:, None] - bits) / phrase_bits.mean()).sum(axis=1)

        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_lang = np.array(list(self.automata), object)[bits.argmin(axis=1)]
        entropy = pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=~is_classifiable
        )
        return (
            np.where(is_classifiable, predicted_lang, UNDETERMINED),
            np.where(is_classifiable, score, 0.0),
            entropy,
        )


def normalise_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and collapse each run of digits, symbols and whitespace (all language-neutral) to a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 1024,
    passage_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language identification model, ignoring rows with a null label or no letters.

    The sample is bounded: `sample_size` rows are split evenly across languages, and each row contributes one
    passage of `passage_chars` characters. Rows and passages are selected by hash, so sampling is deterministic
    and duplicate rows count once. This also bounds the broadcast model, at no more than 27 bytes per
    sampled byte. Allow about 250 rows per language; more languages than `sample_size` raises `ValueError`.
    """
    text = valid_text(text_column)
    candidates_df = labelled_df.select(
        named(label_column).cast("string").alias("lang"),
        F.xxhash64(named(id_column), text).alias("draw"),
        text.alias("text"),
    ).filter(F.col("lang").isNotNull() & has_letter(F.col("text")))

    agg_exprs = F.approx_count_distinct("draw").alias("rows"), F.min("draw").alias(
        "low"
    )
    language_stats_df = materialise(candidates_df.groupBy("lang").agg(*agg_exprs))
    num_languages = language_stats_df.count()
    if num_languages > sample_size:
        raise ValueError(
            f"A sample of {sample_size} rows cannot cover {num_languages} languages."
        )
    quota = sample_size // max(num_languages, 1)

    # Hashes are uniform over the 64-bit range, so a threshold downsamples even the largest language before any shuffle.
    is_sampled = (
        F.col("draw").cast("double") - F.col("low")
    ) / 2.0**64 <= _OVERSAMPLING * quota / F.col("rows")
    sample_df = (
        join_lookup(candidates_df, language_stats_df, ["lang"])
        .filter(is_sampled)
        .select(
            "lang",
            "draw",
            _sample_passage(F.col("text"), F.col("draw"), passage_chars).alias(
                "passage"
            ),
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
        )
        .filter(F.col("rank") <= quota)
    )
    passages: dict[str, list[str]] = {}
    for lang, _, passage in sorted(
        sample_df.select("lang", "rank", "passage").collect()
    ):
        passages.setdefault(lang, []).append(passage)
    references = normalise_letters(
        pa.array([f" {' '.join(texts)} " for texts in passages.values()], pa.string())
    )
    automata = [
        SuffixAutomaton.of(reference.encode()) for reference in references.to_pylist()
    ]
    return LanguageModel(dict(zip(passages, automata)))


def _sample_passage(text: Column, row_hash: Column, length: int) -> Column:
    """Extract a passage of letters at a pseudorandom offset, since texts often start with shared boilerplate."""
    letters = F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")
    start = F.pmod(row_hash, F.greatest(F.length(letters) - length + 1, F.lit(1))) + 1
    return F.substring(letters, start.cast("int"), length)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, using only each row's full text and without a shuffle.

    `score` is the predicted language's normalised likelihood, where each additional phrase makes a language e
    times less likely. Ties go to the smallest label. `bits_per_byte` is the predicted language's cross-parsing
    entropy, which is high for languages not seen in training.

    Null texts, texts without letters, and all texts scored by an empty model get 'und', 0 and null.
    All rows are preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        LanguageModel(model.automata)
    )
    inputs = [valid_text(text_column)]
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs_df,
        lambda texts: broadcast_model.value.predict(texts),
        inputs,
        schema,
        _SLICE_BYTES,
    )
