"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id key doc size count score taken target fingerprint digest positions hits n_words n_tokens id_hash root "
    "sha256 copies _salt odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering nulls, empty and blank text, unusual whitespace, duplicate rows and IDs, and a 2.4 MB text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "Ünï\u00a0cöde \u2003 日本語\x1f😀 it's <|endoftext|> \x00"),
        (None, generate_text(-1, 60)),
        (None, None),
        (904, generate_text(-2, 50)),
        (904, generate_text(-2, 50)),
        (904, generate_text(-3, 40)),
        (-905, generate_text(-4, 300_000, 1_000_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, optionally followed by language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
