"""Near-duplicate detection using SimHash and a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into evenly sized cells, which also splits
up dense clusters of near duplicates. A top-level index holds one masked pattern per cell and routes
each fingerprint only to the cells that could contain a neighbour. Each cell searches its local index.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiplag.functions.columns import named
from shiplag.llm import parcels
from shiplag.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from shiplag.llm.gray_index import (
    ALL_BITS,
    GrayIndex,
    compute_common_bits,
    with_gray_rank,
)
from shiplag.llm.joins import ROW_KEY, join_skew_aware, row_key
from shiplag.llm.words import split_words
from shiplag.llm.workers import (
    Columns,
    map_partitions,
    text_bytes,
    with_computed_columns,
)
from shiplag.runtime import checkpoint

HASH_SEED = 42
FINGERPRINTS_PER_CELL = 1_000_000
# Caps the broadcast top-level index at 8 MB. Beyond 260 billion distinct fingerprints, the cells grow instead.
MAX_CELLS = 1 << 18

_SHINGLE_BATCH_SIZE = 1 << 15
_ROUTING_BATCH_SIZE = 1 << 14
_MEMBERS, _QUERIES = range(2)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's 64-bit SimHash after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Repeated shingles count each time.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words hashes to 0.
    """
    lowercased = text.lower()
    shifted_words = [
        islice(words, offset, None)
        for offset, words in enumerate(tee(split_words(lowercased), shingle_words))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        "<u8",
    )
    if not len(hashes):
        return (
            xxh64_intdigest(b" ".join(lowercased.split()), HASH_SEED)
            if lowercased.strip()
            else 0
        )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


class NearDuplicates:
    """Connected components of documents, linking fingerprints within a Hamming distance of `max_distance`.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Ids may be
    null or duplicated: each row is grouped by its own text, and null ids sort last.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 3,
        max_distance: int = 2,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if shingle_words < 1 or max_distance < 0:
            raise ValueError(
                "Shingles need at least one word, and the distance cannot be negative."
            )
        self._docs, self._id_column = docs, id_column
        self._row_key = row_key(named(id_column), text_bytes(text_column))

        def compute_fingerprints(texts: pa.Array) -> Columns:
            return [
                np.array(
                    [simhash(text, shingle_words) for text in texts.to_pylist()],
                    np.uint64,
                ).view(np.int64)
            ]

        keyed_docs = docs.select(
            *self._row_key,
            named(id_column).alias("id"),
            text_bytes(text_column).alias("text"),
        )
        self._rows = checkpoint(
            with_computed_columns(
                keyed_docs, compute_fingerprints, [F.col("text")], "fingerprint bigint"
            ).drop("text")
        )

        # Deduplicate fingerprints before searching. `first_row` orders by id (nulls last), then by row key.
        first_row = F.min(
            F.struct(F.col("id").isNull().alias("no_id"), "id", *ROW_KEY)
        ).alias("first")
        distinct = checkpoint(
            self._rows.groupBy("fingerprint").agg(
                first_row, F.count("*").alias("copies")
            )
        )
        roots = connected_components(
            find_hamming_edges(distinct.select("fingerprint"), max_distance)
        )
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "fingerprint").hint("merge"),
            "fingerprint",
            "left",
        )
        self._classes = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        self._groups = self._classes.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("classes")
        )

    def components(self) -> DataFrame:
        """Return each input row's id, `fingerprint` (signed 64-bit) and `component_id` (its group's smallest id)."""
        multi_fingerprint_groups = self._groups.filter(F.col("classes") > 1)
        component_lookup = (
            join_skew_aware(
                self._classes,
                multi_fingerprint_groups,
                "root",
                "classes",
                F.col("fingerprint"),
            )
            .filter(F.col("leader").isNotNull() | (F.col("copies") > 1))
            .select(
                "fingerprint",
                "copies",
                F.coalesce("leader", "first")["id"].alias("component_id"),
            )
        )
        return join_skew_aware(
            self._rows, component_lookup, "fingerprint", "copies", F.col("id")
        ).select(
            F.col("id").alias(self._id_column),
            "fingerprint",
            F.coalesce("component_id", "id").alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Return exactly one input row per group, choosing the smallest id and leaving all columns unchanged."""
        keyed_docs = self._docs.select(
            *self._row_key, F.struct(*map(named, self._docs.columns)).alias("doc")
        )
        canonical_keys = self._groups.select(
            *[F.col("leader")[name].alias(name) for name in ROW_KEY]
        )
        return (
            keyed_docs.dropDuplicates(ROW_KEY)
            .join(canonical_keys.hint("merge"), ROW_KEY)
            .select("doc.*")
        )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all distinct `fingerprint` values within `max_distance` bits, possibly transitively."""
    spark = fingerprints.sparkSession
    num_cells = min(
        MAX_CELLS,
        parcels.choose_bucket_count(spark, fingerprints.count(), FINGERPRINTS_PER_CELL),
    )
    ranked = with_gray_rank(fingerprints, "fingerprint", "rank")
    partitioned = (
        ranked.repartitionByRange(num_cells, "rank")
        .sortWithinPartitions("rank")
        .drop("rank")
    )
    cells = checkpoint(
        map_partitions(
            partitioned,
            _pack_cell,
            "cell int, pattern bigint, mask bigint, members binary",
        )
    )

    cell_metadata = np.array(
        sorted(cells.select("cell", "pattern", "mask").collect()), np.int64
    ).reshape(-1, 3)
    if not len(cell_metadata):
        return spark.createDataFrame([], EDGE_SCHEMA)
    routing_index = spark.sparkContext.broadcast(
        (cell_metadata[:, 0], GrayIndex(*cell_metadata[:, 1:].T.astype(np.uint64)))
    )

    def route_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for cell_id, members in zip(
                batch["cell"].to_pylist(), batch["members"].to_pylist()
            ):
                yield [cell_id], [_MEMBERS], [members]
                yield from _route_queries_to_later_cells(
                    cell_id,
                    np.frombuffer(members, np.uint64),
                    *routing_index.value,
                    max_distance,
                )

    shuffled = parcels.deliver(
        map_partitions(cells, route_fingerprints, parcels.PARCELS), num_cells
    )
    return map_partitions(shuffled, partial(_search_cell, max_distance), EDGE_SCHEMA)


def _pack_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    if chunks := [batch["fingerprint"].to_numpy() for batch in batches]:
        members = np.concatenate(chunks).view(np.uint64)
        pattern, mask = compute_common_bits(members, ALL_BITS, len(members))
        yield [TaskContext.get().partitionId()], pattern.view(np.int64), mask.view(
            np.int64
        ), [members.tobytes()]


def _route_queries_to_later_cells(
    cell_id: int,
    members: np.ndarray,
    cell_ids: np.ndarray,
    routing_index: GrayIndex,
    max_distance: int,
) -> Iterator[Columns]:
    """Route queries only to candidate cells with a higher id, since each cross-cell edge need only be found once."""
    for start in range(0, len(members), _ROUTING_BATCH_SIZE):
        matches = routing_index.search(
            members[start : start + _ROUTING_BATCH_SIZE], max_distance
        )
        queries, entries = map(np.concatenate, zip(*matches))
        is_later_cell = cell_ids[entries] > cell_id
        yield parcels.pack(
            queries[is_later_cell], cell_ids[entries[is_later_cell]], _QUERIES
        )


def _search_cell(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index the cell's members, which arrive first, then find neighbours for them and for other cells' queries."""
    for kind, payload in parcels.unpack(batches):
        queries = np.frombuffer(payload, np.uint64)
        if kind == _MEMBERS:
            members, index = queries, GrayIndex(queries)
        for matched_queries, entries in index.search(queries, max_distance):
            yield contract_to_stars(
                matched_queries.view(np.int64), members[entries].view(np.int64)
            )
