"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Deduplicate identical texts, keeping one representative with its MinHash band keys and sketch.
2. Treat texts that share an LSH band as candidates. Compare their sketches in stages, and prune a pair as soon as
   it is very unlikely to reach the threshold. Group the remaining pairs into connected components.
3. Compute exact shingle set intersections within each component. The verified matches define the clusters.

Buckets and components of any size are split into blocks, and a task processes one pair of blocks (a tile) at a time.
Pairs exist only within that task, which emits one row per text. Candidate search is linear for a group of near
duplicates. Counting each member's matches is inherently quadratic in the group's distinct texts, and uses matrix
multiplication.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.llm import minhash
from termcast.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
)
from termcast.llm.batches import (
    map_groups,
    text_or_empty,
    unused_name,
    with_arrow_columns,
)
from termcast.llm.components import connected_components, union_find
from termcast.llm.postings import Postings, count_shared_shingles
from termcast.llm.skew import (
    join_groups,
    with_join_hint,
    salted_left_join,
    with_group_representative,
)
from termcast.llm.words import shingle_hashes, split_words
from termcast.sources.scratch import materialize

SHINGLES_PER_BLOCK = 1_000_000
PAIR_BATCH_SIZE = 1 << 15
# Small enough for a chunk's shingles to stay in the CPU cache across all hash functions.
SKETCH_CHUNK_BYTES = 1 << 19

_BLOCK_SCHEMA = "component long, block long, n_partners long, ids array<long>, copies array<long>, keys binary, gaps binary"


def cluster_near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    key: str = "doc_id",
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    tolerance: float = 1e-9,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least `threshold`, returning one row per integer `key`.

    `class_id` is the lowest id in the document's cluster (connected component), and `copy_of` is the lowest id with
    identical text. `n_links` counts the other documents it matches, including exact duplicates, and `n_similar_texts`
    counts their distinct texts other than its own. Text is lowercased and split on ASCII whitespace. There are no
    false positives. A pair exactly at the threshold shares no band with probability `miss_rate`, and a pair is pruned
    only when its posterior probability of reaching the threshold is below `tolerance`.

    A text shorter than `shingle_words` forms a single shingle. Null text is treated as empty, and a text without
    words matches only its exact duplicates. Rows with a null key are excluded. Rows that share a key are treated as
    one document, using the text with the lowest SHA-256. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be at least 1")
    rows = docs.select(
        F.col(key).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    ).filter("id IS NOT NULL")
    rows = rows.withColumn("check", F.xxhash64("text"))
    sketched = materialize(
        _with_sketches(
            rows, shingle_words, *minhash.choose_lsh_bands(threshold, miss_rate)
        )
    )
    documents = (
        sketched.groupBy("id")
        .agg(F.min(F.struct("content", "row")).alias("first"))
        .select("id", "first.*")
    )
    documents = materialize(
        with_group_representative(documents, "content", "id").drop("content")
    )
    representatives = documents.filter("id = leader").select(
        "row", F.col("n_members").alias("n_copies")
    )
    texts = sketched.filter("n_shingles > 0").join(
        with_join_hint(representatives), "row"
    )

    candidate_edges = _find_candidate_edges(
        texts, minhash.min_matches_per_stage(threshold, tolerance), block_size
    )
    blocks = _build_posting_blocks(
        rows,
        texts.join(connected_components(candidate_edges), "id"),
        shingle_words,
        block_size,
    )
    verified = materialize(
        _verify_candidates(blocks, Fraction(threshold).limit_denominator(10**6))
    )
    match_counts = verified.groupBy("id").agg(
        F.sum("n_texts").alias("n_texts"), F.sum("n_documents").alias("n_documents")
    )
    clusters = match_counts.join(
        connected_components(verified.select("id", "lowest")), "id"
    ).withColumnRenamed("id", "leader")
    return salted_left_join(documents, clusters, "leader", "id").select(
        F.col("id").alias(key),
        F.coalesce("component", "leader").alias("class_id"),
        (F.col("n_members") - 1 + F.zeroifnull("n_documents")).alias("n_links"),
        F.col("leader").alias("copy_of"),
        F.zeroifnull("n_texts").alias("n_similar_texts"),
    )


def drop_near_duplicates(
    docs: DataFrame, text_col: str = "text", key: str = "doc_id", **options
) -> DataFrame:
    """Keep one row for the lowest id in each cluster from `cluster_near_duplicates`, plus all rows with a null id.

    If several rows share an id, keep one whose text was used for clustering: the text with the lowest SHA-256.
    """
    join_key = unused_name(docs, "other")
    is_duplicate_col = unused_name(docs, "outranked")
    clusters = cluster_near_duplicates(docs, text_col, key, **options).select(
        F.col(key).alias(join_key), "class_id"
    )
    key_stats = clusters.join(
        docs.groupBy(F.col(key).alias(join_key)).count(), join_key
    )
    key_stats = key_stats.withColumn(
        is_duplicate_col, F.col(join_key) != F.col("class_id")
    )
    keys_to_dedup = materialize(
        key_stats.filter(F.col(is_duplicate_col) | (F.col("count") > 1)).select(
            join_key, is_duplicate_col
        )
    )
    flagged = docs.join(
        with_join_hint(keys_to_dedup), F.col(key) == F.col(join_key), "left"
    )
    deduped = flagged.filter(F.isnull(is_duplicate_col))
    if not keys_to_dedup.filter(~F.col(is_duplicate_col)).isEmpty():
        canonical_row = F.min_by(
            F.struct("*"), F.sha2(text_or_empty(text_col), 256)
        ).alias(join_key)
        deduped = deduped.union(
            flagged.filter(~F.col(is_duplicate_col))
            .groupBy(key)
            .agg(canonical_row)
            .select(f"{join_key}.*")
        )
    return deduped.drop(join_key, is_duplicate_col)


def _shingle_texts(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(split_words(pc.utf8_lower(texts)), shingle_words)


def _with_sketches(
    rows: DataFrame, shingle_words: int, n_bands: int, band_width: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingles, offsets = _shingle_texts(texts, shingle_words)
        band_keys, sketches = minhash.compute_sketches(
            shingles, np.unique(offsets), n_bands, band_width
        )
        sketch_offsets = lengths_to_offsets(np.diff(offsets) > 0)
        buckets = list_array(band_keys.ravel(), sketch_offsets * n_bands)
        return [
            np.diff(offsets),
            buckets,
            binary_array(sketches, sketch_offsets * minhash.SKETCH_BYTES),
        ]

    schema = "n_shingles long, buckets array<long>, sketch binary"
    sketched = with_arrow_columns(
        rows, [F.col("text")], sketch_batch, schema, SKETCH_CHUNK_BYTES
    )
    id_cols = {
        "content": F.unhex(F.sha2("text", 256)),
        "row": F.monotonically_increasing_id(),
    }
    return sketched.withColumns(id_cols).drop("text")


def _find_candidate_edges(
    texts: DataFrame, min_matches: np.ndarray, block_size: int
) -> DataFrame:
    """Return edges that connect, directly or transitively, every candidate pair that survives pruning.

    Each bucket member is first compared with the bucket's lowest id. Members that pass are connected through it and
    need no pairwise comparison, so only the unmatched (`loose`) members are then compared with the whole bucket.
    """
    bucketed = texts.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = materialize(
        join_groups(bucketed, materialize(shared_buckets), "bucket", "n")
        .filter("id != leader")
        .drop("n")
    )
    sketches = texts.select("id", "sketch")

    def flag_pruned_pairs(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
        stages = minhash.reshape_by_stage(
            get_binary_buffers(pa.concat_arrays([left, right]))[0]
        )
        indices = np.arange(len(left))
        return [
            ~np.isin(
                indices,
                minhash.prune_pairs(stages, indices, indices + len(left), min_matches)[
                    0
                ],
            )
        ]

    pairs = members.select("id", "leader").distinct()
    pairs = salted_left_join(
        pairs, sketches.toDF("leader", "leader_sketch"), "leader", "id"
    ).join(sketches, "id")
    flagged = with_arrow_columns(
        pairs,
        [F.col("sketch"), F.col("leader_sketch")],
        flag_pruned_pairs,
        "loose boolean",
    )
    flagged = materialize(flagged.select("id", "leader", "loose"))

    members = members.join(flagged, ["id", "leader"])
    bucket_sizes = members.groupBy("bucket").agg(
        F.count_if("loose").alias("n_loose"), F.count("*").alias("n")
    )
    unresolved = join_groups(
        members,
        materialize(bucket_sizes.filter("n_loose > 0 AND n > 1")),
        "bucket",
        "n",
    )
    n_unmatched_blocks = F.ceil(F.col("n_loose") / block_size)
    n_matched_blocks = F.ceil((F.col("n") - F.col("n_loose")) / block_size)
    block = F.when(F.col("loose"), _assign_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _assign_block(n_matched_blocks)
    )
    n_partners = n_unmatched_blocks + F.when(
        F.col("loose"), n_matched_blocks
    ).otherwise(0)
    blocks = unresolved.select(
        "bucket", "id", block.alias("block"), n_partners.alias("n_partners")
    ).join(sketches, "id")
    tile_edges = map_groups(
        _replicate_to_tiles(blocks),
        ["bucket", "low", "high"],
        lambda tile: _build_spanning_forest(tile, min_matches),
        "a long, b long",
    )
    return flagged.filter("NOT loose").select("id", "leader").union(tile_edges)


def _build_spanning_forest(
    tile: pa.RecordBatch, min_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the tile's pairs that survive pruning, skipping pairs that are already connected.

    The tile is sorted first so that a retried task emits the same edges.
    """
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    stages = minhash.reshape_by_stage(get_binary_buffers(tile["sketch"])[0])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    labels = np.arange(len(ids))
    batch_size = max(PAIR_BATCH_SIZE // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        left_batch = left[start : start + batch_size]
        needs_comparison = (labels[left_batch, None] != labels[right]) & (
            (left_batch[:, None] < right) | (low != high)
        )
        left_idx, right_idx = np.nonzero(needs_comparison)
        labels = union_find(
            labels,
            *minhash.prune_pairs(
                stages, left_batch[left_idx], right[right_idx], min_matches
            ),
        )
    is_non_root = labels != np.arange(len(ids))
    return ids[is_non_root], ids[labels[is_non_root]]


def _build_posting_blocks(
    rows: DataFrame, texts: DataFrame, shingle_words: int, block_size: int
) -> DataFrame:
    """Return one row of packed shingle postings per block of each component. Only `texts` are shingled again."""
    texts = materialize(
        texts.select("id", "check", "component", "n_copies", "n_shingles")
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("n_shingles") / SHINGLES_PER_BLOCK)
    )
    with_block_counts = salted_left_join(
        texts,
        texts.groupBy("component").agg(n_blocks.alias("n_partners")),
        "component",
        "id",
    )
    assignments = materialize(
        with_block_counts.withColumn("block", _assign_block(F.col("n_partners"))).drop(
            "n_shingles"
        )
    )

    def pack_block(block: pa.RecordBatch) -> list:
        block = block.take(np.unique(block["id"].to_numpy(), return_index=True)[1])
        packed = Postings.of(*_shingle_texts(block["text"], shingle_words)).packed()
        metadata = [block[name][:1] for name in ("component", "block", "n_partners")]
        return [
            *metadata,
            *[
                [value]
                for value in (
                    block["id"].to_numpy(),
                    block["n_copies"].to_numpy(),
                    *packed,
                )
            ],
        ]

    return map_groups(
        rows.join(with_join_hint(assignments), ["id", "check"]),
        ["component", "block"],
        pack_block,
        _BLOCK_SCHEMA,
    )


def _verify_candidates(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Check exact similarity. Per tile and matched text, return its match counts and its lowest connected id."""

    def verify_tile(tile: pa.RecordBatch) -> list:
        sides = tile.to_pylist()
        if len(sides) == 1 and sides[0]["low"] != sides[0]["high"]:
            return [[]] * 4
        postings = [Postings.unpacked(side["keys"], side["gaps"]) for side in sides]
        intersection = count_shared_shingles(postings[0], postings[-1])
        union = postings[0].sizes()[:, None] + postings[-1].sizes() - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        left_idx, right_idx = np.nonzero(
            np.triu(is_match) if len(sides) == 1 else is_match
        )

        ids, copies = (
            np.concatenate([side[name] for side in sides]) for name in ("ids", "copies")
        )
        right_idx = right_idx + len(ids) - is_match.shape[1]
        src = np.concatenate([left_idx, right_idx])
        dst = np.concatenate([right_idx, left_idx])
        n_texts = np.bincount(src, minlength=len(ids))
        n_documents = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        sorted_ids, ranks = np.unique(ids, return_inverse=True)
        root_ids = sorted_ids[
            union_find(np.arange(len(ids)), ranks[left_idx], ranks[right_idx])[ranks]
        ]
        return [values[n_texts > 0] for values in (ids, root_ids, n_texts, n_documents)]

    schema = "id long, lowest long, n_texts long, n_documents long"
    return map_groups(
        _replicate_to_tiles(blocks), ["component", "low", "high"], verify_tile, schema
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row to every tile (`low`, `high`) that pairs its `block` with one of the first `n_partners`."""
    paired = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_cols).drop("partner", "n_partners")
