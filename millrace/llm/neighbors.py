"""Approximate maximum inner product search with multiprobe p-stable LSH.

Vectors are scaled into the unit ball and mapped onto the sphere with an extra coordinate, so the
largest inner product is the smallest Euclidean distance. Each table hashes a point to the slots
``floor((a . x + b) / width)`` of several Gaussian projections. For a neighbour at a known distance,
every perturbation of the query's slots has a known probability of being its bucket. A query probes
buckets across all tables, most probable first, until the cumulative probability reaches the target
recall. Candidates from all tables are merged and reranked by exact score.

An initial low-recall search bounds each query's distance to its k-th neighbour, and a second search
probes for that distance. Queries in dense clusters probe few buckets and those in sparse areas many.
The index is sharded by id, so duplicate vectors cause no skew, and is searched in bounded query blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hypot,
    lit,
    row_number,
    size,
)

from millrace.llm.arrays import list_array, concat_ranges, find_run_offsets
from millrace.llm.groups import explode_salts, map_groups, salt
from millrace.llm.logistic import sigmoid
from millrace.llm.tables import deduplicate_by_id, store

_PERTURBATIONS = np.array([-1, 0, 1])
_SCOUTING_COSINE, _SCOUTING_RECALL = 0.6, 0.7


@dataclass(frozen=True)
class HashTables:
    """Seeded p-stable hash functions for points on the unit sphere."""

    directions: np.ndarray  # shape (coordinates, tables, hashes)
    shifts: np.ndarray  # shape (tables, hashes)
    multipliers: (
        np.ndarray
    )  # shape (tables, hashes); used to combine the slots into one bucket key
    width: float

    @classmethod
    def draw(
        cls, coordinates: int, tables: int, hashes: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        shape = (tables, hashes)
        directions = rng.standard_normal((coordinates, *shape))
        return cls(
            directions,
            rng.uniform(0, width, shape),
            rng.integers(2**31, size=shape),
            width,
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        slots = np.floor(
            (np.tensordot(points, self.directions, 1) + self.shifts) / self.width
        ).astype(np.int64)
        return (
            (slots * self.multipliers).sum(axis=2) + np.arange(len(self.shifts))
        ).astype(np.int32)

    def probes(self, query: np.ndarray, cosine: float, recall: float) -> np.ndarray:
        """Return bucket keys, most probable first, that find a point at ``cosine`` with probability >= ``recall``."""
        centers = cosine * np.tensordot(query, self.directions, 1) + self.shifts
        slots = (
            np.floor(centers / self.width).astype(np.int64)[..., None] + _PERTURBATIONS
        )
        std_dev = math.sqrt(max(1 - cosine**2, 1e-4))
        lower_bounds = (slots * self.width - centers[..., None]) / std_dev
        slot_probs = _normal_cdf(lower_bounds + self.width / std_dev) - _normal_cdf(
            lower_bounds
        )
        target_mass = -math.log(1 - recall)
        beam_width = 16
        while True:
            probs, keys = self._likeliest_buckets(slots, slot_probs, beam_width)
            if probs.sum() >= target_mass or probs.shape[1] < beam_width:
                break
            beam_width *= 2 * math.ceil(target_mass / probs.sum())
        order = np.argsort(-probs, axis=None, kind="stable")
        n_probes = np.searchsorted(np.cumsum(probs.ravel()[order]), target_mass) + 1
        return keys.ravel()[order[:n_probes]].astype(np.int32)

    def _likeliest_buckets(
        self, slots: np.ndarray, slot_probs: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, ...]:
        """Find each table's most probable buckets by beam search, which is exact because slots are independent."""
        tables = np.arange(len(slots))[:, None]
        probs = np.ones(tables.shape)
        keys = tables
        terms = slots * self.multipliers[..., None]
        for index in range(slots.shape[1]):
            probs = (slot_probs[:, index, :, None] * probs[:, None]).reshape(
                len(tables), -1
            )
            keys = (terms[:, index, :, None] + keys[:, None]).reshape(len(tables), -1)
            if probs.shape[1] > beam_width:
                best = np.argpartition(probs, -beam_width, axis=1)[:, -beam_width:]
                probs = probs[tables, best]
                keys = keys[tables, best]
        return probs, keys


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 32,
    hashes: int = 10,
    width: float = 2.5,
    shard_values: int = 2**20,
    query_block: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` other rows by inner product for each row that matches ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``, and the predicate may reference those two. ``recall`` is
    the probability of finding a query's k-th neighbour; it is higher for closer ones. Each index shard
    holds about ``shard_values`` vector components. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact ``score``, with ties broken by the smaller id.

    If the initial search finds fewer than ``k`` rows for a query, it falls back to a full scan, so it
    has fewer results only if no more rows exist. Vectors that are null, empty or zero, or contain a null
    or non-finite component, are dropped, as are rows with a null id. Rows are deduplicated by id.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    if not 0 < recall < 1 or -math.log(1 - recall) > tables / 2:
        raise ValueError(
            "The recall must lie between 0 and 1, and a high one needs enough tables"
        )
    valid_vectors = _clean_vectors(vectors).withColumn(
        "is_query", coalesce(is_query, lit(False))
    )
    stats = valid_vectors.agg(
        count("*"), count_if("is_query"), F.max(size("embedding")), F.max("norm")
    )
    n_rows, n_queries, dimension, max_norm = (value or 1 for value in stats.first())
    hash_tables = HashTables.draw(dimension + 1, tables, hashes, width, seed)
    index = store(_with_buckets(valid_vectors, hash_tables, max_norm))
    shard_rows = max(1, shard_values // dimension)

    def search(queries: DataFrame, target_recall: float) -> DataFrame:
        query_tiles = _with_probes(queries, hash_tables, target_recall).withColumns(
            {
                "block": salt("vec_id", lit(n_queries), query_block),
                "shard": explode_salts(lit(n_rows), shard_rows),
            }
        )
        index_tiles = index.select(
            "vec_id", "embedding", "keys", lit(False).alias("asks")
        ).withColumns(
            {
                "shard": salt("vec_id", lit(n_rows), shard_rows),
                "block": explode_salts(lit(n_queries), query_block),
            }
        )
        return map_groups(
            index_tiles.unionByName(query_tiles),
            ["shard", "block"],
            lambda tile: _search_tile(tile, dimension, k),
            "query_id bigint, vec_id bigint, score double",
            order=["asks", "vec_id"],
        )

    queries = index.filter("is_query")
    initial_top_k = store(
        _select_top_k(
            search(
                queries.withColumn("cosine", lit(_SCOUTING_COSINE)), _SCOUTING_RECALL
            ),
            k,
        )
    )
    kth_scores = initial_top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    bounded = queries.join(kth_scores, "vec_id", "left").withColumn(
        "cosine", col("score") / col("norm") / max_norm
    )
    candidates = (
        search(bounded, recall)
        .unionByName(initial_top_k.drop("rank"))
        .repartition("query_id")
    )
    return _select_top_k(
        candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    norm = aggregate("embedding", lit(0.0), hypot)
    finite = typed.withColumn("norm", norm).filter(
        (col("norm") > 0) & (col("norm") < math.inf)
    )
    return deduplicate_by_id(store(finite), "vec_id", "embedding")


def _with_buckets(
    vectors: DataFrame, hash_tables: HashTables, max_norm: float
) -> DataFrame:
    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (
                _to_matrix(batch["embedding"], len(hash_tables.directions)) / max_norm
            )
            points[:, -1] = np.sqrt(1 - (batch["norm"].to_numpy() / max_norm) ** 2)
            keys = np.concatenate(
                [hash_tables.buckets(chunk) for chunk in _split_into_chunks(points)]
            )
            yield batch.append_column(
                "keys",
                list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]),
            )

    return vectors.mapInArrow(
        hash_rows,
        "vec_id bigint, embedding array<double>, norm double, is_query boolean, keys array<int>",
    )


def _with_probes(
    queries: DataFrame, hash_tables: HashTables, recall: float
) -> DataFrame:
    """Add the bucket ``keys`` to probe for each query. An unknown cosine gives null, which means a full scan."""

    def get_probe_keys(point: np.ndarray, cosine: float | None) -> np.ndarray | None:
        has_cosine = cosine is not None and math.isfinite(cosine)
        return (
            hash_tables.probes(point, min(max(cosine, 0), 1), recall)
            if has_cosine
            else None
        )

    def add_probe_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            points = (
                _to_matrix(chunk["embedding"], len(hash_tables.directions))
                / chunk["norm"].to_numpy()[:, None]
            )
            keys = list(map(get_probe_keys, points, chunk["cosine"].to_pylist()))
            yield chunk.select(["vec_id", "embedding"]).append_column(
                "keys", pa.array(keys, pa.list_(pa.int32()))
            )

    with_keys = queries.select("vec_id", "embedding", "norm", "cosine").mapInArrow(
        add_probe_keys, "vec_id bigint, embedding array<double>, keys array<int>"
    )
    return with_keys.withColumn("asks", lit(True))


def _search_tile(
    tile: pa.RecordBatch, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Search one index shard for one block of queries. Index rows must come first, sorted by id."""
    n_rows = len(tile) - tile["asks"].true_count
    if n_rows in (0, len(tile)):
        return
    ids = tile["vec_id"].to_numpy()
    matrix = _to_matrix(tile["embedding"], dimension)
    keys = tile["keys"][:n_rows].flatten().to_numpy()
    order = np.argsort(keys)
    members = order // (len(keys) // n_rows)
    offsets = find_run_offsets(keys[order])
    bucket_keys = keys[order[offsets[:-1]]]
    sizes = np.diff(offsets)
    results = []
    for query, probes in enumerate(tile["keys"][n_rows:], n_rows):
        is_candidate = np.full(n_rows, not probes.is_valid)
        if probes.is_valid:
            probe_keys = probes.values.to_numpy()
            buckets = np.searchsorted(bucket_keys[:-1], probe_keys)
            buckets = buckets[bucket_keys[buckets] == probe_keys]
            is_candidate[members[concat_ranges(offsets[buckets], sizes[buckets])]] = (
                True
            )
        candidates = np.flatnonzero(is_candidate & (ids[:n_rows] != ids[query]))
        chunks = (
            matrix.take(indices, axis=0) for indices in _split_into_chunks(candidates)
        )
        scores = np.concatenate(
            [np.einsum("ij,j->i", chunk, matrix[query]) for chunk in chunks]
        )
        top_k_with_ties = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        )
        top_k = top_k_with_ties[np.argsort(-scores[top_k_with_ties], kind="stable")[:k]]
        results.append(
            (np.full(len(top_k), ids[query]), ids[candidates[top_k]], scores[top_k])
        )
    yield pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(1024, len(rows), 1024))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with a logistic function, accurate to within 0.0002."""
    return sigmoid(z * (1.5976 + 0.070566 * z * z))
