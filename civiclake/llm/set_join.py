"""Set similarity self-join over ranked shingles, without materializing a row per pair of sets.

1. Sets with the same minimum shared shingle, as is typical of near-duplicates, are grouped into
   size-bounded bundles.
2. A pair of bundles forms a tile if it passes the prefix and length filters. Every similar pair of
   sets belongs to exactly one tile.
3. Shingle ranks are range-partitioned into fragments, and each (tile, fragment) yields a matrix of
   partial overlap counts. Their sum determines which sets are linked. Each tile emits only per-set
   link counts and a spanning forest.

A cluster of near-duplicates has quadratically many links. ``count_links`` must evaluate them all,
as small matrix products distributed across all tasks. ``find_spanning_links`` first verifies that
the cluster is connected, using one tile per bundle, and then compares it only with sets outside it.

Both take ``members``: one row per document with its ``set_id`` and ``n_shingles``. At least one row
per set must also have the set's ``anchor`` and the sorted ranks of its ``shared`` shingles. Both
return rows of ``set_id``, a ``root`` in the same connected component, and a ``links`` count.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, shiftright

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import saved, temporary_steps
from civiclake.llm.ngram_counts import pack, unpack
from civiclake.llm.words import find_run_starts
from civiclake.operators.components import connected_components, find_component_roots
from civiclake.storage.scratch import MaterializedResult

# Fragment boundaries are multiples of 2**PIVOT_BITS, so the rank histogram has at most 4,096 bins.
PIVOT_BITS = 51

SHINGLES_PER_BUNDLE = 250_000
COLUMNS_PER_BATCH = 4096
# A shingle in the prefixes of more bundles than this suggests a large cluster. Fewer bundles yield
# at most about 500 tiles, which is cheaper than cluster detection. This only affects performance.
HOT_SHINGLE_BUNDLES = 32


def count_links(
    members: DataFrame, threshold: Fraction, fragments: int, sets_per_bundle: int
) -> DataFrame:
    """Link all pairs of sets with a Jaccard similarity of at least ``threshold``.

    A set's ``links`` values sum to the number of documents in the sets linked to it.
    """
    with temporary_steps() as save:
        sets = _assign_bundles(members, sets_per_bundle, save)
        return _compare(
            sets,
            save(_build_candidate_tiles(sets, threshold)).rows,
            threshold,
            fragments,
            saved,
        )


def find_spanning_links(
    members: DataFrame, threshold: Fraction, fragments: int, sets_per_bundle: int
) -> DataFrame:
    """Find enough links to produce exactly the same connected components as ``count_links``."""
    with temporary_steps() as save:
        sets = _assign_bundles(members, sets_per_bundle, save)
        hub_tiles = save(_build_hub_tiles(sets, threshold, save))
        if not hub_tiles.count:
            return _compare(
                sets,
                save(_build_candidate_tiles(sets, threshold)).rows,
                threshold,
                fragments,
                saved,
            )
        hub_links = _compare(sets, hub_tiles.rows, threshold, fragments, save)
        clusters = saved(
            _rebundle_large_clusters(sets, hub_links, sets_per_bundle, save)
        ).rows
        rebundled = save(
            sets.join(clusters, "set_id", "left")
            .withColumn("bundle", coalesce("crowd_bundle", "bundle"))
            .drop("crowd_bundle")
        ).rows
        unclustered = rebundled.filter("crowd IS NULL")
        tiles = save(
            _build_candidate_tiles(unclustered, threshold).union(
                _build_cluster_tiles(rebundled, threshold)
            )
        ).rows
        links = _compare(rebundled, tiles, threshold, fragments, saved)
    return links.union(clusters.selectExpr("set_id", "crowd AS root", "1L AS links"))


def _count_bundles_per_key(
    sets: DataFrame, key: str, sets_per_bundle: int
) -> DataFrame:
    n_bundles = f"ceil(greatest(count(*) / {sets_per_bundle}, sum(size) / {SHINGLES_PER_BUNDLE}))"
    return sets.groupBy(key).agg(*aliased_exprs(bundles=n_bundles))


def _bundle_id_expr(key: str) -> str:
    return f"xxhash64({key}, pmod(xxhash64(set_id), bundles))"


def _assign_bundles(
    members: DataFrame, sets_per_bundle: int, save: Callable[..., MaterializedResult]
) -> DataFrame:
    candidates = members.filter("set_id IS NOT NULL").withColumnRenamed(
        "n_shingles", "size"
    )
    set_anchors = (
        candidates.filter("anchor IS NOT NULL")
        .select("set_id", "anchor", "size")
        .distinct()
    )
    bundle_counts = save(
        _count_bundles_per_key(set_anchors, "anchor", sets_per_bundle)
    ).rows
    sets = candidates.groupBy("set_id").agg(
        *aliased_exprs(
            copies="count(*)",
            size="max(size)",
            anchor="max(anchor)",
            shared="first(shared, true)",
        )
    )
    columns = (
        f"{_bundle_id_expr('anchor')} AS bundle",
        "set_id",
        "size",
        "copies",
        "shared",
    )
    return save(sets.join(bundle_counts, "anchor").selectExpr(*columns)).rows


def _build_postings(
    sets: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Build an inverted index of set prefixes, with statistics per ``shingle`` and ``bundle``."""

    def prefix_length_expr(overlap_ratio: Fraction) -> str:
        min_overlap = f"(size * {overlap_ratio.numerator} - 1) div {overlap_ratio.denominator} + 1"
        return f"int(size(shared) - ({min_overlap}) + 1)"

    # The overlap covers a larger fraction of a pair's smaller set, so a shorter prefix suffices.
    exploded = sets.selectExpr(
        "bundle",
        *extra_cols,
        "size",
        f"{prefix_length_expr(2 * threshold / (1 + threshold))} AS short_prefix",
        f"posexplode(slice(shared, 1, {prefix_length_expr(threshold)})) AS (position, shingle)",
    )
    return exploded.groupBy("shingle", "bundle", *extra_cols).agg(
        *aliased_exprs(
            holders="count(*)",
            smallest="min(size)",
            largest="max(size)",
            early="max(position < short_prefix)",
        )
    )


def _candidate_condition(small: str, large: str, threshold: Fraction) -> str:
    """Build the prefix and length filter SQL for two postings; ``small`` has the smaller set."""
    return (
        f"({small}.early AND {small}.smallest <= {large}.largest"
        f" AND {small}.largest * {threshold.denominator} >= {large}.smallest * {threshold.numerator})"
    )


def _build_candidate_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the bundle pairs that may contain a link after prefix and length filtering."""
    postings = _build_postings(sets, threshold)
    cross_pairs = (
        postings.alias("small")
        .join(postings.alias("large"), "shingle")
        .filter(
            f"small.bundle != large.bundle AND {_candidate_condition('small', 'large', threshold)}"
        )
        .selectExpr(
            "least(small.bundle, large.bundle) AS a",
            "greatest(small.bundle, large.bundle) AS b",
        )
    )
    self_pairs = (
        sets.groupBy("bundle").count().filter("count > 1").select("bundle", "bundle")
    )
    return cross_pairs.distinct().union(self_pairs)


def _build_hub_tiles(
    sets: DataFrame, threshold: Fraction, save: Callable[..., MaterializedResult]
) -> DataFrame:
    """Pair each bundle that has a hot shingle with the hub of its hottest shingle.

    A shingle's hub is the bundle with the most sets that have the shingle in their prefix.
    """
    postings = _build_postings(sets, threshold)
    hubs = postings.groupBy("shingle").agg(
        *aliased_exprs(bundles="count(*)", hub="max(struct(holders, bundle)).bundle")
    )
    return (
        postings.join(
            save(hubs.filter(f"bundles > {HOT_SHINGLE_BUNDLES}")).rows, "shingle"
        )
        .groupBy(*aliased_exprs(a="bundle"))
        .agg(*aliased_exprs(b="max(struct(bundles, shingle, hub)).hub"))
    )


def _rebundle_large_clusters(
    sets: DataFrame,
    links: DataFrame,
    sets_per_bundle: int,
    save: Callable[..., MaterializedResult],
) -> DataFrame:
    """Assign a cluster id (``crowd``) and dedicated bundles to components larger than a bundle."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "crowd"
    )
    with_sizes = components.join(sets.select("set_id", "size"), "set_id")
    large_clusters = save(
        _count_bundles_per_key(with_sizes, "crowd", sets_per_bundle).filter(
            "bundles > 1"
        )
    ).rows
    return components.join(large_clusters, "crowd").selectExpr(
        "set_id", "crowd", f"{_bundle_id_expr('crowd')} AS crowd_bundle"
    )


def _build_cluster_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each cluster's bundles with outside bundles that pass the prefix and length filters."""
    cluster_postings = _build_postings(
        sets.filter("crowd IS NOT NULL"), threshold, "crowd"
    )
    # Join and filter at the cluster level first, so intra-cluster bundle pairs are never generated.
    outside_postings = (
        _build_postings(sets.withColumnRenamed("crowd", "own"), threshold, "own")
        .join(cluster_postings.select("shingle", "crowd").distinct(), "shingle")
        .filter("own IS NULL OR own < crowd")
    )
    conditions = _candidate_condition(
        "inside", "outside", threshold
    ), _candidate_condition("outside", "inside", threshold)
    return (
        outside_postings.alias("outside")
        .join(cluster_postings.alias("inside"), ["shingle", "crowd"])
        .filter(" OR ".join(conditions))
        .selectExpr("inside.bundle AS a", "outside.bundle AS b")
        .distinct()
    )


def _compare(
    sets: DataFrame,
    tiles: DataFrame,
    threshold: Fraction,
    fragments: int,
    keep: Callable[..., MaterializedResult],
) -> DataFrame:
    """Compute the links in ``tiles`` and materialize them with the ``keep`` callback."""
    with temporary_steps() as save:
        segments = save(_build_segments(sets, tiles, fragments)).rows
        return keep(_compute_links(sets, tiles, segments, threshold)).rows


def _choose_pivots(sets: DataFrame, fragments: int) -> list[int]:
    """Choose rank boundaries that give each fragment roughly the same number of shingles."""
    ranks = sets.selectExpr("explode(shared) AS rank")
    histogram = ranks.groupBy(shiftright("rank", PIVOT_BITS)).count().collect()
    bins, counts = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    fragment_ids = (np.cumsum(counts) - counts) * fragments // max(counts.sum(), 1)
    return (bins[find_run_starts(fragment_ids)[1:]] << PIVOT_BITS).tolist()


def _build_segments(sets: DataFrame, tiles: DataFrame, fragments: int) -> DataFrame:
    """Split the sets by rank range and collect the slices as ``parts`` per bundle and fragment."""
    bounds = pairwise([0, *_choose_pivots(sets, fragments), 2**63])
    slices = [
        f"filter(shared, rank -> rank BETWEEN {low} AND {high - 1})"
        for low, high in bounds
    ]
    candidate_bundles = tiles.selectExpr("explode(array(a, b)) AS bundle").distinct()
    return (
        sets.join(candidate_bundles, "bundle", "left_semi")
        .selectExpr(
            "bundle",
            "set_id",
            f"posexplode(array({', '.join(slices)})) AS (fragment, part)",
        )
        .groupBy("bundle", "fragment")
        .agg(
            *aliased_exprs(parts="sort_array(collect_list(struct(set_id, part))).part")
        )
        .filter("exists(parts, part -> size(part) > 0)")
    )


def _compute_links(
    sets: DataFrame, tiles: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count overlaps per tile and fragment, sum them per tile, and apply the Jaccard threshold."""
    partial_overlaps = (
        tiles.join(segments.toDF("a", "fragment", "parts_a"), "a")
        .join(segments.toDF("b", "fragment", "parts_b"), ["b", "fragment"])
        .mapInArrow(_count_overlaps, "a long, b long, overlaps binary")
    )
    sets_by_bundle = sets.groupBy("bundle").agg(
        *aliased_exprs(sets="sort_array(collect_list(struct(set_id, size, copies)))")
    )
    return (
        partial_overlaps.groupBy("a", "b")
        .agg(collect_list("overlaps").alias("overlaps"))
        .join(sets_by_bundle.toDF("a", "sets_a"), "a")
        .join(sets_by_bundle.toDF("b", "sets_b"), "b")
        .mapInArrow(
            partial(_verify_links, threshold), "set_id string, root string, links long"
        )
    )


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_pairs = zip(batch["parts_a"], batch["parts_b"], strict=True)
        overlaps = [pack(_overlap_matrix(a.values, b.values)) for a, b in segment_pairs]
        yield batch.select(["a", "b"]).append_column(
            "overlaps", pa.array(overlaps, pa.binary())
        )


def _overlap_matrix(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    def incidence_matrix(parts: pa.ListArray, shingles: pa.Array) -> np.ndarray:
        col_indices = pc.index_in(parts.flatten(), shingles).fill_null(-1).to_numpy()
        matrix = np.zeros((len(parts), len(shingles) + 1), np.float32)
        matrix[np.repeat(np.arange(len(parts)), parts.value_lengths()), col_indices] = 1
        return matrix[:, :-1]

    shingles_a = a.flatten().unique()
    common_shingles = shingles_a.filter(pc.is_in(shingles_a, b.flatten()))
    overlaps = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, len(common_shingles), COLUMNS_PER_BATCH):
        shingles = common_shingles.slice(start, COLUMNS_PER_BATCH)
        overlaps += (
            incidence_matrix(a, shingles) @ incidence_matrix(b, shingles).T
        ).astype(np.int64)
    return overlaps


def _verify_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids_a, sizes_a, copies_a = batch["sets_a"][row].values.flatten()
            ids_b, sizes_b, copies_b = batch["sets_b"][row].values.flatten()
            overlaps = sum(map(unpack, batch["overlaps"][row].as_py())).reshape(
                len(ids_a), -1
            )
            union_sizes = (
                np.add.outer(np.asarray(sizes_a), np.asarray(sizes_b)) - overlaps
            )
            adjacency = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            if batch["a"][row] == batch["b"][row]:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                ids, (a, b) = pa.concat_arrays([ids_a, ids_b]), np.nonzero(adjacency)
                roots = find_component_roots(len(ids), a, b + len(ids_a))
                links = np.append(
                    adjacency @ np.asarray(copies_b), np.asarray(copies_a) @ adjacency
                )
                result = pa.record_batch(
                    {"set_id": ids, "root": ids.take(roots), "links": links}
                )
                yield result.filter(links > 0)
