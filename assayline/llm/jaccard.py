"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

With one row per document and one column per shingle, the pairwise overlaps are the incidence
matrix times its transpose. Bounds derived from the set sizes prune most of that product:

1. Count filtering: two sets can match only if they share ``threshold * size`` shingles, for both
   sizes. Document frequencies are computed, and rows with fewer shared shingles are dropped.
2. Prefix filtering: with shingles ordered by ascending frequency, matching sets also share one of
   their first ``size - threshold * size + 1`` shingles, the prefix (``leads``). Boilerplate rarely
   appears in a prefix.
3. Blocking: identical sets are deduplicated. A row's block is its most frequent prefix shingle,
   and a tile is computed for each pair of blocks that share a prefix shingle. Large blocks are
   split into strips, so a tile fits in one task regardless of the near-duplicate cluster's size,
   and every pair belongs to at most one tile.
4. Verification: each tile counts overlaps and drops pairs below ``threshold / (1 + threshold)``
   of their combined size. It emits one row per document rather than per pair.
5. Pivot pruning: a large block is first compared with its most representative row, the pivot.
   Rows close enough to the pivot that size bounds guarantee they match each other are marked
   ``settled``, and the tiles among them are skipped. The cost of a very large cluster is therefore
   proportional to its size times the number of unsettled rows.

No step is approximate or capped; shingles and sets are identified by 64-bit hashes.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields one shingle. A null text or one without words has no shingles and matches nothing.
Every row is counted, so duplicate rows match each other. A component id is null only if all ids in
the component are null. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from assayline.llm.arrays import lengths_to_offsets
from assayline.llm.components import connected_components
from assayline.llm.corpus import deduplicate_by_group, checkpoint_to_table
from assayline.llm.fingerprints import (
    REQUEST_SCHEMA,
    HashAggregator,
    hash_windows,
    window_weights,
    apply_with_responses,
    hash_words,
)
from assayline.llm.overlaps import IncidenceMatrix, find_component_roots, count_overlaps
from assayline.llm.shards import SHARD_BYTES, shard_distinct_rows, explode_repeats
from assayline.operators.joins import lookup_join

# A row with more shared shingles than this counts as multiple rows when sizing strips.
SHINGLES_PER_ROW = 512

# Each strip is compared with its pivot only once, so larger strips bring no benefit.
PIVOT_STRIP_ROWS = 200

MEMBER_SCHEMA = (
    "doc_id LONG, row_key LONG, repeats LONG, set_key LONG, n_shingles LONG, "
    "shared BINARY, leads ARRAY<LONG>"
)
SUMMARY_SCHEMA = "set_key LONG, root LONG, reaches_pivot BOOLEAN, near_pivot BOOLEAN, copies LONG, partners LONG"
TILE_KEY_COLUMNS = ("block", "strip", "other_block", "other_strip")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and task sizing. ``strip_rows`` and ``shard_bytes`` do not affect results."""

    threshold: float = 0.8
    shingle_words: int = 5
    strip_rows: int = 1500
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.strip_rows) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes be at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``n_links`` is the exact number of other rows it matches.
    """
    members = _build_shingle_sets(docs, config)
    links = _find_links(_build_shingle_matrix(members), config, settled_if="near_pivot")
    match_counts = links.groupBy("set_key").agg(F.sum("partners").alias("partners"))

    non_empty = members.filter("n_shingles > 0")
    sets = non_empty.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.sum("repeats").alias("n")
    )
    sets = checkpoint_to_table(
        _with_groups(sets.join(match_counts, "set_key", "left"), links)
    )
    component_ids = sets.groupBy("group").agg(F.min("id").alias("component_id"))
    set_components = lookup_join(sets, component_ids, "group").selectExpr(
        "set_key", "component_id", "n - 1 + coalesce(partners, 0) AS n_links"
    )
    doc_columns = ("doc_id", "repeats", "n_shingles")
    clustered = lookup_join(non_empty, set_components, "set_key").select(
        *doc_columns, "component_id", "n_links"
    )
    empty = members.filter("n_shingles = 0").selectExpr(
        *doc_columns, "doc_id AS component_id", "0L"
    )
    return explode_repeats(clustered.union(empty))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct shingle sets and each row's representative document.

    The pairs have ``id_a``, ``id_b``, ``overlap`` and ``jaccard``, with the smaller id first. The
    second DataFrame maps ``doc_id`` to ``representative_id``, the smallest id with the same set,
    and excludes rows without words.
    """
    members = _build_shingle_sets(docs, config)
    matrix = _build_shingle_matrix(members)
    threshold = config.ratio

    def extract_pairs(tile: pa.Table) -> pa.Table:
        left, right, overlaps, links = _compute_tile_overlaps(tile, threshold)
        left_idx, right_idx = np.nonzero(np.triu(links) if left is right else links)
        overlap = overlaps[left_idx, right_idx].astype(np.int64)
        size_sums = (
            left["n_shingles"].to_numpy()[left_idx]
            + right["n_shingles"].to_numpy()[right_idx]
        )
        pair_keys = {
            "one": left["set_key"].take(left_idx),
            "other": right["set_key"].take(right_idx),
        }
        return pa.table(
            {
                **pair_keys,
                "overlap": overlap,
                "jaccard": overlap / (size_sums - overlap),
            }
        )

    tiles = _with_rows(_assign_tiles(matrix, config), matrix).groupBy(*TILE_KEY_COLUMNS)
    pairs = tiles.applyInArrow(
        extract_pairs, "one LONG, other LONG, overlap LONG, jaccard DOUBLE"
    )
    non_empty = members.filter("n_shingles > 0")
    representatives = checkpoint_to_table(
        non_empty.groupBy("set_key").agg(F.min("doc_id").alias("representative_id"))
    )
    for join_key in ("one", "other"):
        pairs = lookup_join(
            pairs, representatives.toDF(join_key, f"{join_key}_id"), join_key
        )
    ids = F.array_sort(F.array("one_id", "other_id"))
    return (
        pairs.select(ids[0].alias("id_a"), ids[1].alias("id_b"), "overlap", "jaccard"),
        explode_repeats(lookup_join(non_empty, representatives, "set_key")).select(
            "doc_id", "representative_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Match counts are not needed here, so a row is settled as soon as any path reaches its pivot.
    """
    members = _build_shingle_sets(docs, config)
    links = _find_links(
        _build_shingle_matrix(members), config, settled_if="reaches_pivot"
    )
    non_empty = members.filter("n_shingles > 0").select(
        "doc_id", "row_key", "repeats", "set_key"
    )
    return deduplicate_by_group(docs, explode_repeats(_with_groups(non_empty, links)))


def _build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's set key and size, plus its shared and prefix shingles if it can match."""
    shards, num_shards = shard_distinct_rows(docs, config.shard_bytes)
    doc_frequency = HashAggregator(num_shards, np.uint32, np.uint32, _combine_counts)
    weights = window_weights(config.shingle_words, "shingle")
    threshold = config.ratio

    def hash_shingles(rows: pa.Table) -> list[np.ndarray]:
        word_hashes = (hash_words(text.lower()) for text in rows["text"].to_pylist())
        sorted_shingles = (
            np.sort(hash_windows(words, weights[: len(words)])) for words in word_hashes
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in sorted_shingles
        ]

    def build_requests(rows: pa.Table) -> pa.Table:
        shingles = np.concatenate(hash_shingles(rows))
        return doc_frequency.ask(
            rows["shard"][0].as_py(), shingles, np.ones(len(shingles), np.uint32)
        )

    def prune_sets(rows: pa.Table, responses: pa.Table) -> pa.Table:
        sets = hash_shingles(rows)
        sizes = [len(shingles) for shingles in sets]
        counts = np.split(
            doc_frequency.read(np.concatenate(sets), responses),
            lengths_to_offsets(sizes)[1:-1],
        )
        shared, prefixes = zip(
            *(_prune_shingles(*pair, threshold) for pair in zip(sets, counts)),
            strict=True,
        )
        set_keys = np.frombuffer(
            b"".join(xxh3_64_digest(shingles.tobytes()) for shingles in sets), np.int64
        )
        return pa.table(
            {
                **{name: rows[name] for name in ("doc_id", "row_key", "repeats")},
                "set_key": set_keys,
                "n_shingles": sizes,
                "shared": pa.array(shared, pa.binary()),
                "leads": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    requests = shards.groupBy("shard").applyInArrow(build_requests, REQUEST_SCHEMA)
    return checkpoint_to_table(
        apply_with_responses(
            shards, doc_frequency.answer(requests), prune_sets, MEMBER_SCHEMA
        )
    )


def _combine_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(counts, starts, dtype=np.uint64), 2**32 - 1)


def _prune_shingles(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[bytes, np.ndarray] | tuple[None, None]:
    """Return a set's shared shingles and their prefix, or ``(None, None)`` if too few to match.

    Short-key collisions can inflate a count, but every set sees the same count, and any consistent
    ordering keeps the join exact.
    """
    is_shared = counts > 1
    shared = shingles[is_shared]
    prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
    if prefix_length < 1 or not len(shared):
        return None, None
    frequency_order = np.argsort(counts[is_shared], kind="stable")
    return shared.tobytes(), shared[frequency_order[:prefix_length]].view(np.int64)


def _build_shingle_matrix(members: DataFrame) -> DataFrame:
    """Return one row, with its block, per distinct set sharing a prefix shingle with another."""
    candidates = members.filter("leads IS NOT NULL")
    sets = candidates.select("set_key", "leads").distinct()
    prefix_entries = sets.select("set_key", F.explode("leads").alias("lead"))
    # Near-duplicates share dozens of prefix shingles, so deduplicate columns with identical rows.
    distinct_columns = (
        prefix_entries.groupBy("lead")
        .agg(F.count("*").alias("height"), F.bit_xor("set_key").alias("rows"))
        .filter("height > 1")
        .groupBy("height", "rows")
        .agg(F.min("lead").alias("lead"))
    )
    block_assignments = (
        prefix_entries.join(distinct_columns, "lead")
        .groupBy("set_key")
        .agg(
            F.collect_list("lead").alias("leads"),
            F.max(F.struct("height", "lead"))["lead"].alias("block"),
            F.sum("height").alias("typicality"),
        )
    )
    rows = candidates.groupBy("set_key", "n_shingles", "shared").agg(
        F.sum("repeats").alias("copies")
    )
    load = F.greatest(F.length("shared") / (8 * SHINGLES_PER_ROW), F.lit(1))
    return checkpoint_to_table(
        rows.join(block_assignments, "set_key").withColumns(
            {"load": F.ceil(load), "settled": F.lit(False)}
        )
    )


def _find_links(
    matrix: DataFrame, config: SimilarityConfig, settled_if: str
) -> DataFrame:
    """Return edges from ``set_key`` to ``root``, with partial match counts in ``partners``."""
    pivot_links = _compute_tile_links(
        _assign_pivot_tiles(matrix, config), matrix, config
    )
    settled = (
        pivot_links.filter(settled_if).select("set_key", "root", "copies").distinct()
    )
    regrouped = matrix.join(settled.drop("copies"), "set_key", "left").withColumns(
        {"block": F.coalesce("root", "block"), "settled": F.col("root").isNotNull()}
    )
    remaining_links = _compute_tile_links(
        _assign_tiles(regrouped, config), matrix, config
    )
    totals = settled.groupBy("root").agg(F.sum("copies").alias("total"))
    settled_links = lookup_join(settled, totals, "root").selectExpr(
        "set_key", "root", "total - copies"
    )
    return remaining_links.select("set_key", "root", "partners").union(settled_links)


def _strip_count(strip_rows: int, where: str = "true") -> Column:
    """Build an aggregate for the number of strips needed, capping each row's load at one strip."""
    return F.expr(
        f"ceil(sum(if({where}, least(load, {strip_rows}), 0)) / {strip_rows})"
    )


def _assign_tiles(matrix: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign rows to tiles and a ``side`` in each, skipping tiles within a settled block."""
    prefix_entries = matrix.selectExpr(
        "set_key", "block", "load", "settled", "explode(leads) AS lead"
    )
    blocks_by_shingle = prefix_entries.groupBy("lead").agg(
        F.collect_set("block").alias("blocks")
    )
    block_pairs = checkpoint_to_table(
        lookup_join(prefix_entries, blocks_by_shingle, "lead", how="inner")
        .groupBy("set_key", "block", "load", "settled")
        .agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
        .selectExpr("* EXCEPT (blocks)", "explode(blocks) AS met")
        .filter("NOT settled OR met != block")
        .selectExpr(
            "set_key",
            "load",
            "least(block, met) AS block",
            "greatest(block, met) AS other_block",
            "block <= met AS on_left",
            "block >= met AS on_right",
        )
    )
    strip_counts = block_pairs.groupBy("block", "other_block").agg(
        _strip_count(config.strip_rows, "on_left").alias("left_strips"),
        _strip_count(config.strip_rows, "on_right").alias("right_strips"),
    )
    return (
        lookup_join(block_pairs, strip_counts, "block", "other_block", how="inner")
        .selectExpr(
            "*",
            "pmod(set_key, if(on_left, left_strips, right_strips)) AS own",
            "explode(sequence(0, if(on_left, right_strips, left_strips) - 1)) AS facing",
        )
        .withColumn(
            "side", F.expr("int(if(block = other_block, own > facing, on_right))")
        )
        .selectExpr(
            "set_key",
            "side",
            "block",
            "if(side = 0, own, facing) AS strip",
            "other_block",
            "if(side = 0, facing, own) AS other_strip",
            "false AS is_pivot",
        )
    )


def _assign_pivot_tiles(matrix: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each strip of a multi-strip block to a diagonal tile that includes the pivot row."""
    large_blocks = (
        matrix.groupBy("block")
        .agg(
            _strip_count(min(config.strip_rows, PIVOT_STRIP_ROWS)).alias("strips"),
            F.max(F.struct("typicality", "set_key"))["set_key"].alias("pivot"),
        )
        .filter("strips > 1")
    )
    strips_expr = (
        "if(set_key = pivot, sequence(0, strips - 1), array(pmod(set_key, strips)))"
    )
    return (
        lookup_join(matrix, large_blocks, "block", how="inner")
        .selectExpr(
            "set_key",
            "block",
            "set_key = pivot AS is_pivot",
            f"explode({strips_expr}) strip",
        )
        .selectExpr("*", "0 AS side", "block AS other_block", "strip AS other_strip")
    )


def _with_rows(tiles: DataFrame, matrix: DataFrame) -> DataFrame:
    return tiles.join(
        matrix.select("set_key", "n_shingles", "copies", "shared"), "set_key"
    )


def _compute_tile_overlaps(
    tile: pa.Table, threshold: Fraction
) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Return a tile's left rows, right rows, overlap counts and Boolean match matrix.

    For a diagonal tile, the left and right rows are the same object.
    """
    sort_keys = {"side": "ascending", "is_pivot": "descending", "set_key": "ascending"}
    rows = tile.sort_by(list(sort_keys.items()))
    num_left = rows.num_rows - int(rows["side"].to_numpy().sum())
    tile_key = [rows[name][0] for name in TILE_KEY_COLUMNS]
    left = rows.slice(0, num_left)
    right = left if tile_key[:2] == tile_key[2:] else rows.slice(num_left)
    left_matrix = IncidenceMatrix.of(left["shared"])
    overlaps = count_overlaps(
        left_matrix,
        left_matrix if right is left else IncidenceMatrix.of(right["shared"]),
    )

    margin = overlaps * np.int64(threshold.numerator + threshold.denominator)
    margin -= threshold.numerator * left["n_shingles"].to_numpy()[:, None]
    links = margin >= threshold.numerator * right["n_shingles"].to_numpy()
    if right is left:
        np.fill_diagonal(links, False)
    return left, right, overlaps, links


def _compute_tile_links(
    tiles: DataFrame, matrix: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each matched row's match count (``partners``) and component ``root`` per tile."""
    threshold = config.ratio

    def summarize_tile(tile: pa.Table) -> pa.Table:
        rows, right, overlaps, links = _compute_tile_overlaps(tile, threshold)
        if right is not rows:
            links = np.pad(links, ((0, right.num_rows), (rows.num_rows, 0)))
            rows = pa.concat_tables([rows, right])
            links = links | links.T
        roots = find_component_roots(links)
        near_pivot = np.zeros(rows.num_rows, bool)
        if rows["is_pivot"][0].as_py():
            near_pivot = _is_near_pivot(
                overlaps[0], rows["n_shingles"].to_numpy(), threshold
            )
        summary = {
            "set_key": rows["set_key"],
            "root": rows["set_key"].take(roots),
            "reaches_pivot": rows["is_pivot"].take(roots),
            "near_pivot": near_pivot,
            "copies": rows["copies"],
            "partners": np.einsum("ij,j->i", links, rows["copies"].to_numpy()),
        }
        return pa.table(summary).filter(links.any(axis=1))

    return checkpoint_to_table(
        _with_rows(tiles, matrix)
        .groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(summarize_tile, SUMMARY_SCHEMA)
    )


def _is_near_pivot(
    overlaps: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Flag sets guaranteed to match each other by their overlap with the pivot P (the first set).

    If x lacks d(x) of P's shingles and adds a(x), then x and y share at least |P| - d(x) - d(y).
    At threshold t, they match whenever both satisfy d + t * a <= (1 - t) * |P| / 2.
    """
    distance = threshold.denominator * (sizes[0] - overlaps) + threshold.numerator * (
        sizes - overlaps
    )
    distance[0] = 0
    return 2 * distance <= (threshold.denominator - threshold.numerator) * sizes[0]


def _with_groups(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``group`` column holding the smallest ``set_key`` in each row's connected component."""
    roots = connected_components(links.select("set_key", "root")).toDF(
        "set_key", "root"
    )
    return lookup_join(df, roots, "set_key").withColumn(
        "group", F.coalesce("root", "set_key")
    )
