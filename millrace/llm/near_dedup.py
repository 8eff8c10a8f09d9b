"""Near-duplicate detection with an LSH forest over MinHash signatures.

Each tree sorts the documents by its own band of the signature. Candidates are the neighbours with the
longest common prefix in that band, at a depth that adapts to the bucket (the ``region`` column): a sparse
bucket is used whole at ``min_depth``, and a dense one is split on longer prefixes until it is small. This
bounds a document's candidates per tree, however many duplicates it has. Dense buckets come from a shared
passage, which makes each member most similar to the smallest set there, so that set is also a candidate.

Edges are verified on the full shingle sets. The first pass checks each document's top candidates,
which already connects most of every group. Each later pass takes every candidate that is still in
another group and compares it with all members of that group, in bounded tiles, until convergence.
This finds an edge to a single member of a very large group without enumerating pairs within a group.

Neighbours cover only some pairs in a dense bucket, so a final pass runs an exact search for cross-group
edges over all members of dense buckets (see :mod:`millrace.llm.prefix_filter`), using the same tiling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)

from millrace.llm.components import EDGE_SCHEMA, connected_components
from millrace.llm.groups import explode_salts, map_groups, salt
from millrace.llm.id_filter import IdBloomFilter
from millrace.llm.minhash import SIGNATURE_DTYPE, build_shingle_sets, compute_signatures
from millrace.llm.prefix_filter import find_candidate_groups, find_shared_prefixes
from millrace.llm.tables import store, store_with_cleanup, select_texts_by_id
from millrace.llm.texts import add_text_columns, to_binary_array, hash_values_128, utf8

_VALUE_BYTES = SIGNATURE_DTYPE.itemsize
_FIRST_PASS_CANDIDATES = 2


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. By default, two sets of similarity 0.75 share no bucket with probability 5e-6."""

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = (
        8  # buckets with more documents are split on longer prefixes and searched exactly
    )
    slice_rows: int = (
        2**16
    )  # buckets with more documents are salted and sorted in several slices
    seed: int = 0

    @property
    def signature_length(self) -> int:
        return self.trees * self.max_depth


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
    tile_shingles: int = 2**19,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (true for that id). Identical sets are deduplicated before the search. A null or wordless text
    has no shingles and no edges, a short text is a single shingle, and long texts are not truncated. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input
    returns no rows.
    """

    def assign_components() -> DataFrame:
        sketches = store(_compute_minhash_sketches(texts, shingle_words, forest))
        non_empty = sketches.filter("n_shingles > 0")
        digest_counts = non_empty.groupBy("digest").agg(
            F.min("node").alias("other"), count("*").alias("count")
        )
        duplicates = store(
            non_empty.join(store(digest_counts.filter("count > 1")), "digest")
            .select("node", "other")
            .filter("node > other")
        )
        nodes = IdBloomFilter(duplicates, "node").without(non_empty.drop("digest"))
        leaves = _find_leaf_collisions(nodes, forest)
        candidates = _find_candidate_pairs(nodes, leaves, forest, threshold)
        is_dense = col("count") > min(forest.region_size, forest.slice_rows)
        dense_nodes = store(leaves.filter(is_dense).select("node").distinct())
        sets = _materialize_shingle_sets(
            texts,
            _distinct_nodes(candidates).union(dense_nodes).distinct(),
            shingle_words,
        )
        edges = _build_verified_groups(candidates, sets, threshold, tile_shingles)
        if not dense_nodes.isEmpty():
            edges = _merge_similar_groups(
                edges,
                sets.join(dense_nodes, "node", "left_semi"),
                threshold,
                tile_shingles,
            )

        doc_nodes = sketches.join(duplicates, "node", "left").select(
            col("node").alias("doc_id"),
            "n_shingles",
            coalesce("other", "node").alias("node"),
        )
        component = coalesce("other", "node").alias("component_id")
        return doc_nodes.join(edges, "node", "left").select(
            "doc_id", "n_shingles", component
        )

    texts = select_texts_by_id(docs).toDF("node", "text")
    return store_with_cleanup(assign_components).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def _find_candidate_pairs(
    nodes: DataFrame, leaves: DataFrame, forest: LSHForestConfig, threshold: float
) -> DataFrame:
    """Return forest pairs filtered by estimated similarity; ``plausible`` marks those that may meet the threshold."""
    pairs = store(_find_forest_neighbors(leaves, forest))
    scored = _with_estimated_similarity(
        pairs,
        IdBloomFilter(_distinct_nodes(pairs), "node").passing(
            nodes.select("node", "signature")
        ),
    )
    min_edge_agreement = threshold - 5 * math.sqrt(
        threshold * (1 - threshold) / forest.signature_length
    )
    # Two near-duplicates of the same text can be twice the threshold distance apart; drop more distant pairs.
    candidates = scored.filter(
        col("agreement") >= min(2 * threshold - 1, min_edge_agreement)
    )
    return store(
        candidates.withColumn("plausible", col("agreement") >= min_edge_agreement)
    )


def _build_verified_groups(
    candidates: DataFrame, sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Verify candidates until convergence and return edges from each ``node`` to the smallest id in its group."""
    # A bucket's smallest set has very many pairs, so non-adjacent pairs are ranked separately and skip the first pass.
    window = Window.partitionBy("node", when(~col("adjacent"), col("other")))
    is_top_candidate = (
        row_number().over(window.orderBy(desc("agreement"), "other"))
        <= _FIRST_PASS_CANDIDATES
    )
    ranked = candidates.withColumn(
        "tried", col("plausible") & col("adjacent") & is_top_candidate
    )
    first_tiles = _tile_by_document(
        ranked.filter("tried").select("node", col("other").alias("group"))
    )
    max_edges = candidates.count()
    edges = connected_components(_verify_tiles(first_tiles, sets, threshold), max_edges)
    previous_probes = []
    while True:
        group = coalesce("other", "node").alias("group")
        members = store(sets.join(edges, "node", "left").select("node", "size", group))
        groups = store(
            members.groupBy("group").agg(
                count("*").alias("count"), F.sum("size").alias("host_volume")
            )
        )
        all_probes = _build_cross_group_probes(
            ranked, members.join(groups, "group"), expr("plausible AND NOT tried")
        )
        probes = store(reduce(DataFrame.subtract, previous_probes, all_probes))
        if probes.isEmpty():
            return edges
        new_edges = _verify_tiles(
            _tile_by_group(probes, members, tile_shingles), sets, threshold
        )
        merged_edges = connected_components(edges.union(new_edges), max_edges)
        if merged_edges.count() == edges.count():
            return edges
        edges = merged_edges
        previous_probes = [*previous_probes, probes]


def _merge_similar_groups(
    edges: DataFrame, sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Merge the groups defined by ``edges`` wherever a pair from ``sets`` meets the similarity threshold."""
    group = coalesce("other", "node").alias("group")
    grouped = sets.join(edges, "node", "left").select("node", group, "size", "shingles")
    prefixes = store(find_shared_prefixes(grouped, _to_fraction(threshold)))
    if prefixes.isEmpty():
        return edges
    members = store(prefixes.select("node", "group", "size").distinct())
    probes = store(
        find_candidate_groups(
            prefixes, store(members.groupBy("group").agg(F.sum("size").alias("volume")))
        )
    )
    if probes.isEmpty():
        return edges
    new_edges = _verify_tiles(
        _tile_by_group(probes, members, tile_shingles), sets, threshold
    )
    return connected_components(edges.union(new_edges), edges.count() + probes.count())


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "other")).alias("node")).distinct()


def _compute_minhash_sketches(
    docs: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> tuple:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        signatures = compute_signatures(
            shingles, offsets, forest.signature_length, forest.seed
        )
        digests = hash_values_128(
            to_binary_array(shingles, offsets * shingles.itemsize)
        )
        return (
            np.diff(offsets),
            digests,
            [signature.tobytes() for signature in signatures],
        )

    return add_text_columns(
        docs,
        "text",
        compute_sketches,
        "n_shingles bigint, digest binary, signature binary",
    ).drop("text")


def _find_leaf_collisions(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return a row per ``node`` and ``region`` for buckets with multiple documents, with their document ``count``."""

    def slice_band(start_depth: int, end_depth: int) -> Column:
        start = (col("tree") * forest.max_depth + start_depth) * _VALUE_BYTES + 1
        return substring("signature", start, (end_depth - start_depth) * _VALUE_BYTES)

    leaves = nodes.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    ).select(
        "node",
        "n_shingles",
        xxhash64("tree", slice_band(0, forest.min_depth)).alias("region"),
        slice_band(forest.min_depth, forest.max_depth).alias("tail"),
    )
    return leaves.join(
        store(leaves.groupBy("region").count().filter("count > 1")), "region"
    )


def _find_forest_neighbors(leaves: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return pairs (``node`` > ``other``) that are ``adjacent`` in a tree or include a dense bucket's smallest set."""

    def common_prefix_depth(neighbor: Column) -> Column:
        depths = range(forest.max_depth - forest.min_depth, 0, -1)
        matches = [
            when(
                startswith(
                    neighbor["tail"], substring("tail", 1, depth * _VALUE_BYTES)
                ),
                depth,
            )
            for depth in depths
        ]
        return coalesce(*matches, lit(0))

    window = Window.partitionBy("region", "slice").orderBy(
        "tail", xxhash64("node", "region")
    )
    preceding = collect_list(struct("node", "tail")).over(
        window.rowsBetween(-forest.region_size, -1)
    )
    # If the window frame is full, the bucket exceeds region_size down to the depth shared with the frame's first row.
    dense_depth = when(
        size("before") == forest.region_size, common_prefix_depth(get("before", 0))
    ).otherwise(-1)
    neighbors = F.filter(
        "before",
        lambda row, index: (common_prefix_depth(row) > col("crowded"))
        | (index == size("before") - 1),
    )
    slice_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smallest = F.min(struct("n_shingles", "node")).over(slice_window)["node"]
    candidates = concat(
        array(when(col("count") > forest.region_size, col("smallest"))),
        neighbors["node"],
    )
    return (
        leaves.withColumn(
            "slice", salt(xxhash64("node", "region"), col("count"), forest.slice_rows)
        )
        .repartition("slice", "region")
        .withColumns({"before": preceding, "smallest": smallest})
        .withColumn("crowded", dense_depth)
        .select("node", posexplode(candidates).alias("place", "other"))
        .filter("other <> node")
        .groupBy(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .agg(bool_or(col("place") > 0).alias("adjacent"))
    )


def _with_estimated_similarity(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``agreement``, the fraction of matching values in the full signatures, which estimates Jaccard similarity."""

    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        first, second = (
            utf8(side)[0].view(SIGNATURE_DTYPE).reshape(len(side), -1)
            for side in (left, right)
        )
        return pa.array((first == second).mean(axis=1))

    joined = pairs.join(nodes, "node").join(
        nodes.toDF("other", "other_signature"), "other"
    )
    similarity = arrow_udf(estimate_similarity, "double").asNondeterministic()(
        "signature", "other_signature"
    )
    return joined.select(*pairs.columns, similarity.alias("agreement"))


def _materialize_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> tuple:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        return np.diff(offsets), to_binary_array(shingles, offsets * shingles.itemsize)

    texts = IdBloomFilter(nodes, "node").only(docs)
    return store(
        add_text_columns(
            texts, "text", compute_shingles, "size bigint, shingles binary"
        ).drop("text")
    )


def _build_cross_group_probes(
    candidates: DataFrame, members: DataFrame, is_unverified: Column
) -> DataFrame:
    """For each cross-group candidate pair, probe the larger ``group`` with the ``node`` from the smaller one."""
    memberships = members.select(
        "node", struct("count", "group", "host_volume", "node", "size").alias("place")
    )
    joined = candidates.join(memberships, "node").join(
        memberships.toDF("other", "other_place"), "other"
    )
    probe = least("place", "other_place")
    target = greatest("place", "other_place")
    pending_pairs = joined.filter(
        (probe["group"] != target["group"]) & ((target["count"] > 1) | is_unverified)
    )
    endpoints = pending_pairs.select(probe.alias("guest"), target.alias("host"))
    return endpoints.select(
        "guest.node", "guest.size", "host.group", "host.host_volume"
    ).distinct()


def _tile_by_document(probes: DataFrame) -> DataFrame:
    """Build one tile per target document. No salting is needed, as the forest bounds a document's candidates."""
    targets = probes.select(col("group").alias("node"), "group", lit(False)).distinct()
    return (
        probes.withColumn("is_guest", lit(True))
        .union(targets)
        .withColumns({"row": lit(0), "column": lit(0)})
    )


def _tile_by_group(
    probes: DataFrame, members: DataFrame, tile_shingles: int
) -> DataFrame:
    """Salt each group's probes into rows and its members into columns, with one tile per (row, column) pair."""
    volumes = store(
        probes.groupBy("group", "host_volume").agg(F.sum("size").alias("guest_volume"))
    )
    probe_volume = col("guest_volume")
    target_volume = col("host_volume")

    def assign_tiles(
        nodes: DataFrame, is_probe: bool, row: Column, column: Column
    ) -> DataFrame:
        with_volumes = (
            nodes.select("node", "group")
            .join(volumes, "group")
            .withColumn("is_guest", lit(is_probe))
        )
        return with_volumes.select(
            "node", "group", "is_guest", row.alias("row"), column.alias("column")
        )

    probe_tiles = assign_tiles(
        probes,
        True,
        salt("node", probe_volume, tile_shingles),
        explode_salts(target_volume, tile_shingles),
    )
    target_tiles = assign_tiles(
        members,
        False,
        explode_salts(probe_volume, tile_shingles),
        salt("node", target_volume, tile_shingles),
    )
    return probe_tiles.union(target_tiles)


def _verify_tiles(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the full shingle sets of each tile's probes (``is_guest``) and targets, which are all in one ``group``."""
    min_similarity = _to_fraction(threshold)
    with_shingles = tiles.join(sets.select("node", "shingles"), "node")
    return map_groups(
        with_shingles,
        ["group", "row", "column"],
        lambda tile: _find_edges_in_tile(tile, min_similarity),
        EDGE_SCHEMA,
        ["is_guest"],
    )


def _find_edges_in_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield an edge to the group for each probe that meets the threshold with any target. Targets must come first."""
    n_targets = len(tile) - tile["is_guest"].true_count
    if n_targets == 0:
        return
    data, offsets = utf8(tile["shingles"])
    shingles = data.view(np.uint64)
    offsets = offsets // 8
    sizes, matched = np.diff(offsets), []
    vocabulary, target_codes = np.unique(
        shingles[: offsets[n_targets]], return_inverse=True
    )
    for probe in range(n_targets, len(tile)):
        probe_set = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe = np.zeros(len(vocabulary), np.int32)
        codes = np.searchsorted(vocabulary[:-1], probe_set)
        in_probe[codes[vocabulary[codes] == probe_set]] = 1
        overlap = np.add.reduceat(
            in_probe[target_codes], offsets[:n_targets], dtype=np.int64
        )
        if (
            overlap * threshold.denominator
            >= (sizes[:n_targets] + len(probe_set) - overlap) * threshold.numerator
        ).any():
            matched.append(probe)
    if matched:
        yield tile.select(["node", "group"]).take(matched).rename_columns(
            ["node", "other"]
        )
