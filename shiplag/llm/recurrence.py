"""Find the locations of duplicate hashes in a corpus without pairwise comparisons.

A *query* is a hash and its location, sent to that hash's bucket. A *probe* is a hash without a
location, which only marks matching queries as duplicates. Hashes that repeat within a batch are
resolved locally and send one probe instead of queries. This limits skew: a bucket receives a hash
at most twice per batch, even if a third of all documents contain it.

How a location is routed therefore depends on its batch. A task that is retried after executor loss
must see the same batches again, or a location could be sent to a bucket that has already finished.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shiplag.llm import parcels
from shiplag.llm.joins import ROW_KEY
from shiplag.llm.parcels import PayloadType
from shiplag.llm.workers import Columns, map_partitions

LOCATION_DTYPE = np.dtype(
    [("id_hash", "<i8"), ("text_hash", "<i8"), ("position", "<i4")]
)

_ASKING, _PROBE, _SETTLED = range(3)
_MAX_BUFFER_BYTES = 32 << 20


class DuplicateHashSearch:
    """A search for duplicate hashes, distributed over `num_buckets` tasks.

    The last four bytes of a hash select its bucket. Only the remaining bytes are shuffled, as `prefix_dtype`.
    """

    def __init__(self, num_buckets: int, prefix_dtype: np.dtype):
        self.buckets = num_buckets
        self.sent = prefix_dtype
        self._question = np.dtype([("hash", prefix_dtype), ("place", LOCATION_DTYPE)])
        payload_types = {
            _ASKING: PayloadType(self._question),
            _PROBE: PayloadType(prefix_dtype, _compress_set),
            _SETTLED: PayloadType(LOCATION_DTYPE),
        }
        self._route = parcels.choose_shuffle(num_buckets, payload_types)

    def ask(self, hashes: np.ndarray, locations: np.ndarray) -> Iterator[Columns]:
        """Yield the shuffle messages needed to check whether the hash at each location is a duplicate."""
        distinct, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[inverse] > 1
        queries = np.rec.fromarrays(
            [hashes[~is_duplicate].astype(self.sent), locations[~is_duplicate]],
            self._question,
        )
        yield self._route.send(queries, self._bucket_of(hashes[~is_duplicate]), _ASKING)
        yield self._to_documents(locations[is_duplicate])
        yield self.probe(distinct[counts > 1])

    def probe(self, hashes: np.ndarray) -> Columns:
        """Return shuffle messages that mark every location with one of these hashes as a duplicate."""
        distinct = np.unique_counts(hashes).values
        return self._route.send(
            distinct.astype(self.sent), self._bucket_of(distinct), _PROBE
        )

    def recurring_positions(self, messages: DataFrame) -> DataFrame:
        """Return the row key and ascending duplicate `positions` of each document that has a duplicate hash."""
        matches = map_partitions(
            self._route.deliver(messages), self._answer, parcels.PARCELS
        )
        schema = "id_hash bigint, text_hash bigint, positions array<int>"
        return map_partitions(self._route.deliver(matches), _group_by_document, schema)

    def _to_documents(self, locations: np.ndarray) -> Columns:
        """Return shuffle messages that partition duplicate locations by document."""
        return self._route.send(
            locations,
            (locations["id_hash"] ^ locations["text_hash"]) % self.buckets,
            _SETTLED,
        )

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        stride = hashes.itemsize // 4
        return (
            hashes.view("<u4")[stride - 1 :: stride].astype(np.int64) * self.buckets
            >> 32
        )

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Index a bucket's queries, which arrive first, then stream the probes and yield the duplicate locations."""
        queries = np.empty(0, self._question)
        query_hashes, inverse, counts = np.unique(
            queries["hash"], return_inverse=True, return_counts=True
        )
        for kind, group in groupby(parcels.unpack(batches), itemgetter(0)):
            payloads = (zstandard.decompress(payload) for _, payload in group)
            if kind == _ASKING:
                queries = np.frombuffer(b"".join(payloads), self._question)
                query_hashes, inverse, counts = np.unique(
                    queries["hash"], return_inverse=True, return_counts=True
                )
            elif kind == _SETTLED:
                yield from (
                    self._to_documents(np.frombuffer(payload, LOCATION_DTYPE))
                    for payload in payloads
                )
            elif len(query_hashes):
                for probes in (
                    _from_byte_planes(payload, self.sent) for payload in payloads
                ):
                    indices = np.minimum(
                        np.searchsorted(query_hashes, probes), len(query_hashes) - 1
                    )
                    counts[indices[query_hashes[indices] == probes]] += 1
        yield self._to_documents(queries["place"][counts[inverse] > 1])


def _compress_set(hashes: np.ndarray) -> bytes:
    """Sort hashes and compress them as byte planes, so that the leading bytes take almost no space."""
    return parcels.compress(np.sort(hashes).view(np.uint8).reshape(len(hashes), -1).T)


def _from_byte_planes(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype
    )


def _group_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Collect the sorted, distinct positions of each document.

    Duplicate rows emit the same locations, so deduplicate whenever the buffered data has doubled in size.
    """
    locations = np.empty(0, LOCATION_DTYPE)
    buffer = bytearray()
    for _, payload in parcels.unpack(batches):
        buffer += zstandard.decompress(payload)
        if len(buffer) > max(locations.nbytes, _MAX_BUFFER_BYTES):
            locations = _deduplicate_locations(locations, buffer)
            buffer = bytearray()
    locations = _deduplicate_locations(locations, buffer)
    starts = np.flatnonzero(_differs_from_previous(locations, ROW_KEY))
    positions = pa.ListArray.from_arrays(
        np.append(starts, len(locations)), np.ascontiguousarray(locations["position"])
    )
    yield locations["id_hash"][starts], locations["text_hash"][starts], positions


def _deduplicate_locations(locations: np.ndarray, buffer: bytearray) -> np.ndarray:
    combined = np.concatenate([locations, np.frombuffer(buffer, LOCATION_DTYPE)])
    sorted_locations = combined.take(
        np.lexsort([combined[name] for name in reversed(LOCATION_DTYPE.names)])
    )
    return sorted_locations.compress(
        _differs_from_previous(sorted_locations, LOCATION_DTYPE.names)
    )


def _differs_from_previous(locations: np.ndarray, fields: Iterable[str]) -> np.ndarray:
    differs = np.arange(len(locations)) == 0
    for name in fields:
        differs[1:] |= locations[name][1:] != locations[name][:-1]
    return differs
