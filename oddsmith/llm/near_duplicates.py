"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006).

Standard banding computes separate min-hashes for every hash table. Here each document gets two small sets of
half-keys, and their Cartesian product gives the table keys: ``m * m`` tables from ``2 * m`` half-keys.

Candidate pairs are never materialised:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket is merged into the *canopy* of its smallest id, so colliding documents share a canopy.
3. Each canopy is split into chunks of bounded size, and a task links a chunk's documents using their full sets.
   Among *oversized* canopies (those with several chunks), a document is assigned only to its closest. This is
   enough to merge a large cluster of near duplicates into one group.
4. Templated pages create many oversized canopies without being similar. Exact length and prefix filters on each
   set's rarest shingles (Xiao et al. 2008) select the documents in these canopies that still need comparing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from oddsmith.llm.batches import map_text_blocks, split_batches, select_with_text_last
from oddsmith.llm.components import connected_components
from oddsmith.llm.frames import join_skewed_aggregate, get_shuffle_partitions
from oddsmith.llm.shingles import half_keys, compute_shingle_sets, find_spanning_edges
from oddsmith.operators.skew import filter_by_keys
from oddsmith.runtime import broadcast_if_small, materialize

# One in this many documents of an oversized canopy is replicated to a second chunk to connect the chunks.
REPRESENTATIVE_INTERVAL = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and candidate generation settings.

    Two documents with similarity ``s`` collide in no table with probability about ``2 * (1 - s ** hashes_per_half)
    ** half_keys``: 4 in a million at the default threshold, and 2 in ten million at 0.8. The chunk limits bound
    the work per task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    half_keys: int = 16
    hashes_per_half: int = 2
    chunk_documents: int = 400
    chunk_shingles: int = 1_000_000

    @property
    def fewest_shared_halves(self) -> int:
        """Minimum number of shared half-keys to require, chosen to increase false negatives by less than 10%."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        num_halves = 2 * self.half_keys
        pmf = (
            math.comb(num_halves, count)
            * p_match**count
            * (1 - p_match) ** (num_halves - count)
            for count in range(num_halves)
        )
        return sum(
            cdf <= 0.2 * (1 - p_match) ** self.half_keys for cdf in accumulate(pmf)
        )

    def weight(self) -> Column:
        """Return the fraction of a chunk's capacity that a document uses."""
        return col("n_shingles") / self.chunk_shingles + 1 / self.chunk_documents


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> list[list]:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        halves = half_keys(
            shingle_sets, 2 * similarity.half_keys, similarity.hashes_per_half
        )
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(halves),
        ]

    result_schema = "n_shingles long, fingerprint binary, halves array<long>"
    return materialize(
        map_text_blocks(documents, ("doc_id", "version"), result_schema, hash_texts)
    )


def _build_canopies(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``canopy``, ``version`` and the ``count`` of colliding table keys for documents with a collision.

    A table key can collide only if both halves do, so only shared half-keys are combined. Documents that share
    very few, for example through a common header, are pruned as having no near duplicate.
    """
    halves = representatives.select(
        "version", posexplode("halves").alias("slot", "half")
    )
    shared_halves = halves.groupBy("half").count().filter(col("count") > 1)
    is_left = col("slot") < similarity.half_keys
    sides = [collect_list(when(side, col("half"))) for side in (is_left, ~is_left)]
    keys = materialize(
        join_skewed_aggregate(halves, shared_halves, "half", "left_semi")
        .groupBy("version")
        .agg(sides[0].alias("left"), sides[1].alias("right"))
        .filter((size("left") > 0) & (size("right") > 0))
        .filter(size("left") + size("right") >= similarity.fewest_shared_halves)
        .join(representatives.select("version", "doc_id"), "version")
    )
    keys = keys.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    keys = keys.select("version", "doc_id", xxhash64("left", "right").alias("key"))
    buckets = keys.groupBy("key").agg(
        min_by("version", "doc_id").alias("canopy"), F.count("*").alias("size")
    )
    collisions = join_skewed_aggregate(
        keys, buckets.filter(col("size") > 1).drop("size"), "key"
    )
    return collisions.groupBy("canopy", "version").count()


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges between ``group`` values within each ``tile``, a bounded set of rows with ``text``."""

    def shingle_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for block in split_batches(batches):
            tile_ids, group_ids, texts = block.columns
            yield from zip(
                tile_ids.to_pylist(),
                group_ids.to_pylist(),
                compute_shingle_sets(texts, similarity.shingle_words),
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(
            (row for row in shingle_rows(batches) if len(row[2])), key=itemgetter(0)
        ):
            _, group_ids, shingle_sets = zip(*tile_rows)
            yield from find_spanning_edges(
                shingle_sets, np.array(group_ids), similarity.percent
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(find_edges(batches), 10_000):
            yield pa.record_batch(list(map(list, zip(*edges))), names=["node", "root"])

    partitioned = select_with_text_last(tiles, ("tile", "group")).repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, "node long, root long"
    )


def _select_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Select ``version`` and ``text`` for these members only, so later joins do not shuffle other texts."""
    member_versions = broadcast_if_small(members.select("version"), members.count())
    return materialize(
        texts.select("version", "text").join(member_versions, "version", "left_semi")
    )


def _chunk_id(num_chunks: Column) -> Column:
    return pmod("version", num_chunks)


def _with_chunk_counts(members: DataFrame) -> DataFrame:
    """Add ``chunks``, the number of chunks in each member's canopy."""
    return join_skewed_aggregate(
        members,
        members.groupBy("canopy").agg(ceil(F.sum("weight")).alias("chunks")),
        "canopy",
    )


def _first_pass_canopies(members: DataFrame, oversized_members: DataFrame) -> DataFrame:
    """Return ``oversized_members`` in their closest canopies, plus single-chunk canopies with any other document."""
    small_canopies = members.filter(col("chunks") == 1)
    required_canopies = small_canopies.join(
        oversized_members, "version", "left_anti"
    ).select("canopy")
    return (
        small_canopies.join(required_canopies, "canopy", "left_semi")
        .drop("count")
        .unionByName(_with_chunk_counts(oversized_members))
    )


def _intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk of each canopy."""
    primary = _chunk_id(col("chunks"))
    secondary = pmod(xxhash64("version"), col("chunks"))
    chunk_ids = array_distinct(
        array(
            primary,
            when(F.hash("version") % REPRESENTATIVE_INTERVAL == 0, secondary).otherwise(
                primary
            ),
        )
    )
    chunked = members.withColumn("chunk", explode(chunk_ids))
    return chunked.select(
        xxhash64("canopy", "chunk").alias("tile"),
        "version",
        col("doc_id").alias("group"),
    )


def _build_prefix_canopies(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build canopies by prefix filtering, so that any two near duplicates with different ``group`` values share one.

    The intersection of such a pair contains only shingles that occur in multiple groups. With those sorted rarest
    first, its size is at most the ``reach`` of its first shingle: the length of either set's suffix from there.
    At threshold ``t``, a match needs an overlap of ``t`` times each set's size, and ``t / (1 + t)`` times their
    combined size. The first shared shingle must therefore be in a short prefix of each set.
    """

    def shingle_texts(block: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(block, similarity.shingle_words)
            ]
        ]

    spans_groups = (F.min("group") < F.max("group")).alias("bridges")
    shingle_sets = materialize(
        map_text_blocks(
            texts.join(members, "version"),
            ("version", "group"),
            "shingles array<long>",
            shingle_texts,
        )
    )
    postings = shingle_sets.select(
        "version", "group", explode("shingles").alias("shingle")
    )
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_groups)
        .filter("bridges")
        .drop("bridges")
    )
    by_rarity = sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
        "bridging"
    )
    sorted_sets = (
        join_skewed_aggregate(postings, cross_group_shingles, "shingle")
        .groupBy("version")
        .agg(by_rarity)
        .join(members, "version")
    )

    percent = similarity.percent
    set_size = col("n_shingles")
    num_cross_group = size("bridging")
    slack = num_cross_group - expr(f"({percent} * n_shingles + 99) DIV 100")
    prefix = posexplode(
        F.slice("bridging", 1, greatest(slack + 1, lit(0)).cast("int"))
    ).alias("place", "shingle")
    prefix_entries = sorted_sets.select(
        *members.columns, num_cross_group.alias("available"), prefix
    )
    prefix_entries = materialize(
        prefix_entries.select(
            *members.columns, "shingle", expr("available - place AS reach")
        )
    )
    min_sizes = (
        prefix_entries.groupBy("shingle")
        .agg(F.min(set_size).alias("smallest"), spans_groups)
        .filter("bridges")
        .drop("bridges")
    )
    can_meet_threshold = (100 + percent) * col("reach") >= percent * (
        set_size + col("smallest")
    )
    candidates = materialize(
        join_skewed_aggregate(prefix_entries, min_sizes, "shingle").filter(
            can_meet_threshold
        )
    )
    buckets = (
        candidates.groupBy("shingle")
        .agg(F.min("version").alias("canopy"), spans_groups)
        .filter("bridges")
    )
    return (
        join_skewed_aggregate(candidates, buckets, "shingle")
        .select("canopy", "version", "group", "weight")
        .distinct()
    )


def _cross_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each member outside its canopy's largest group (by weight) with all other members."""
    group_weights = members.groupBy("canopy", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(struct("weight", "group"))
    canopies = group_weights.groupBy("canopy").agg(
        largest_group["group"].alias("main_group"),
        ceil(largest_group["weight"]).alias("main_chunks"),
        ceil(F.sum("weight") - largest_group["weight"]).alias("stray_chunks"),
    )
    minor_chunks = col("stray_chunks")
    in_minor_group = col("group") != col("main_group")
    chunk = when(in_minor_group, _chunk_id(minor_chunks)).otherwise(
        minor_chunks + _chunk_id(col("main_chunks"))
    )
    num_partners = minor_chunks + when(in_minor_group, col("main_chunks")).otherwise(0)
    chunked = join_skewed_aggregate(
        members, canopies.filter(minor_chunks > 0), "canopy"
    ).withColumn("chunk", chunk)
    paired = chunked.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), num_partners - 1))
    )
    tile = xxhash64("canopy", least("chunk", "partner"), greatest("chunk", "partner"))
    return paired.filter("chunk != partner").select(
        tile.alias("tile"), "version", "group"
    )


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Every edge is verified on the full sets of shingle hashes, regardless of text length. Texts that are null or
    have no words match nothing. Rows that share an id are versions of one document, which gets the union of their
    edges. Rows with a null id match nothing, have no component and are kept. Other columns are ignored.
    """
    # Use version as the join key for texts, to avoid skew when one id has many different texts.
    documents = documents.select(
        col("doc_id").cast("long"), xxhash64("doc_id", "text").alias("version"), "text"
    )
    signatures = _compute_signatures(documents, similarity)
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    by_fingerprint = valid_signatures.groupBy("fingerprint", "n_shingles", "halves")
    min_id_aggs = [
        F.min("doc_id").alias("doc_id"),
        min_by("version", "doc_id").alias("version"),
    ]
    representatives = materialize(
        by_fingerprint.agg(*min_id_aggs, F.max("doc_id").alias("last"))
    )
    duplicate_roots = representatives.filter(col("doc_id") < col("last")).select(
        "fingerprint", col("doc_id").alias("root")
    )
    exact_edges = valid_signatures.join(duplicate_roots, "fingerprint").select(
        "doc_id", "root"
    )

    sizes = representatives.select(
        "version", "doc_id", "n_shingles", similarity.weight().alias("weight")
    )
    members = materialize(
        _build_canopies(representatives, similarity).join(sizes, "version")
    )
    texts = materialize(_select_member_texts(members, documents).distinct())
    members = _with_chunk_counts(members)
    closest_canopy = F.max(struct("count", "canopy"))["canopy"].alias("canopy")
    oversized_members = materialize(
        members.filter(col("chunks") > 1).groupBy(*sizes.columns).agg(closest_canopy)
    )
    has_oversized = not oversized_members.isEmpty()
    first_pass_members = (
        _first_pass_canopies(members, oversized_members) if has_oversized else members
    )
    edges = materialize(
        _links(
            _intra_chunk_tiles(first_pass_members).join(texts, "version"), similarity
        )
    )
    roots = connected_components(exact_edges.union(edges))

    def with_root(df: DataFrame, output_col: str) -> DataFrame:
        joined = df.join(roots, col("doc_id") == col("node"), "left")
        return joined.select(*df.columns, coalesce("root", "doc_id").alias(output_col))

    if has_oversized:
        oversized_members = materialize(
            with_root(oversized_members.drop("canopy"), "group").drop("doc_id")
        )
        texts = _select_member_texts(oversized_members, texts)
        prefix_canopies = materialize(
            _build_prefix_canopies(oversized_members, texts, similarity)
        )
        extra_edges = materialize(
            _links(
                _cross_chunk_tiles(prefix_canopies).join(texts, "version"), similarity
            )
        )
        roots = (
            roots
            if extra_edges.isEmpty()
            else connected_components(roots.union(extra_edges))
        )
    components = with_root(signatures.select("doc_id", "n_shingles"), "component_id")
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate group, with all columns: the smallest id, breaking ties by the greatest text.

    Tie-breaking runs only on rows with a repeated id. All other rows are filtered by id alone.
    """
    id_counts = (
        find_duplicate_groups(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    rows = documents.select("doc_id", struct("*").alias("row"))
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    deduplicated = filter_by_keys(
        rows, duplicate_ids.select("doc_id"), duplicate_ids.count(), "left_anti"
    )
    if num_repeated := repeated_ids.count():
        max_row = max_by(
            "row", struct("row.text", to_json(col("row").dropFields("text")))
        )
        deduplicated = deduplicated.union(
            filter_by_keys(rows, repeated_ids, num_repeated, "left_semi")
            .groupBy("doc_id")
            .agg(max_row)
        )
    return deduplicated.select("row.*")
