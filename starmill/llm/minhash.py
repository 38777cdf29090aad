"""Near-duplicate detection using MinHash LSH over word shingles.

Documents whose signatures match on an entire band share a bucket. Two members of a bucket are
linked if their signatures are similar enough and their exact Jaccard similarity confirms the match.

A skewed bucket can hold a third of the corpus, so its pairs are generated within tasks and never
shuffled. The first pass compares each member with the bucket's pivot (its smallest ID), which
clusters near duplicates in linear time. The second pass compares all pairs still in different
connected components, in tiles of bounded size. Pairs within a component cannot change the result,
so buckets are not capped and no edge that affects the components is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starmill.llm.components import connected_components
from starmill.llm.shuffles import (
    selective_join,
    salted_join,
    map_groups,
    with_group_aggregates,
)
from starmill.llm.texts import (
    unflatten_bytes,
    expand_ranges,
    flatten_bytes,
    select_id_and_text,
    map_texts,
    mix64,
    sorted_unique,
    split_by_size,
    split_words,
)
from starmill.operators.key_filters import KeyBloomFilter
from starmill.session import materialize

# Number of shingles or signature pairs processed per block, sized to fit in the CPU cache.
BLOCK_SHINGLES = 1 << 15
BLOCK_PAIRS = 1 << 12

# Pairs estimated at up to this many standard deviations below the threshold are still verified.
SIGNATURE_SLACK = 4.5

# Schema of a tile assignment ("seat"), which places a document in a tile. Side -1 is compared with
# side 1, and side 0 with itself.
_SEAT = (
    "tile long, side int, band int, doc_id long, component_id long, signature binary"
)
ANY_BAND = -1


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default 40 bands of 6 hashes, the false negative rate is about 1 in 100,000 at exactly
    80% Jaccard similarity, and 1 in 100 million at 85%. A lower threshold needs shorter bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    tile_size: int = 512
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        word_bytes = words.distinct.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
            words.codes
        ]
        word_counts = np.bincount(words.owners, minlength=len(texts))
        # Pad each text so that one shorter than the shingle size still yields a single shingle.
        padding = self.shingle_words - 1
        text_starts = np.cumsum(word_counts + padding) - (word_counts + padding)
        padded = np.zeros(len(word_hashes) + padding * len(texts), np.uint64)
        padded[expand_ranges(text_starts, word_counts)] = word_hashes
        sizes = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
        shingle_starts = expand_ranges(text_starts, sizes)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix64(hashes + padded[offset:][shingle_starts])
        return [
            sorted_unique(shingles)
            for shingles in np.split(hashes, np.cumsum(sizes)[:-1])
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, digest and MinHash signature of each text's shingle set.

        Uses the multiply-shift family of universal hash functions. The signature stores one
        byte of each rehashed minimum.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        num_hashes = self.bands * self.band_size
        multipliers = np.random.PCG64(self.seed).random_raw(num_hashes) | np.uint64(1)
        min_hashes = np.zeros((len(shingle_sets), num_hashes), np.uint64)
        non_empty_rows = np.flatnonzero(sizes)
        for block in split_by_size(sizes[non_empty_rows], BLOCK_SHINGLES):
            rows = non_empty_rows[block]
            shingles = np.concatenate([shingle_sets[row] for row in rows])
            starts = np.cumsum(sizes[rows]) - sizes[rows]
            hashed = np.empty_like(shingles)
            for hash_index, multiplier in enumerate(multipliers):
                np.multiply(shingles, multiplier, out=hashed)
                min_hashes[rows, hash_index] = np.minimum.reduceat(hashed, starts)
        signatures = (mix64(min_hashes.ravel()) >> np.uint64(56)).astype(np.uint8)
        fields = {
            "n_shingles": sizes,
            "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": unflatten_bytes(
                signatures, np.arange(len(shingle_sets) + 1) * num_hashes
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert signatures to a byte matrix with one row per signature."""
        return flatten_bytes(signatures)[0].reshape(-1, self.bands * self.band_size)

    def plausible(self, matches: np.ndarray) -> np.ndarray:
        """Return which pairs may reach the threshold, given element-wise signature matches."""
        threshold = self.min_percent / 100
        num_hashes = matches.shape[1]
        min_matches = num_hashes * threshold - SIGNATURE_SLACK * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        return matches.sum(axis=1, dtype=np.int32) >= min_matches

    def similar(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two full, non-empty shingle sets meet the Jaccard similarity threshold."""
        merged = np.sort(np.concatenate([shingles, other]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    method: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each integer ID.

    The full text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    the shingle size yields one shingle. Each component of near duplicates is identified by its
    smallest ID, and that document is kept. Shingles are compared by 64-bit hashes.

    Null texts and texts without words never match. Rows sharing an ID are treated as one document
    that can match on any of its texts. Rows with a null ID are dropped, and empty input gives
    empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col).dropna(subset="doc_id")
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    sketch = map_texts(
        method.sketch, "n_shingles long, digest binary, signature binary", "text"
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("of")).select("doc_id", "of.*")
    )

    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_edges = with_group_aggregates(
        non_empty.select("doc_id", "digest"),
        ["digest"],
        "doc_id",
        other=F.min("doc_id"),
    )
    deduplicated = non_empty.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    signatures = materialize(deduplicated.drop("digest"))
    members = materialize(_bucket_members(signatures, method))

    pivot_edges = _confirm(
        _build_pivot_candidates(members, signatures, method), texts, method
    )
    pivot_components = connected_components(pivot_edges)
    members = _with_components(members, pivot_components)
    remaining_edges = _confirm(
        _build_remaining_candidates(members, signatures, method), texts, method
    )
    components = connected_components(
        pivot_components.union(remaining_edges).union(exact_edges.drop("digest"))
    )

    all_docs = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    labelled = _with_components(all_docs, components)
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _block(count: Column) -> Column:
    """Return a document's block index when its bucket is hash-partitioned into ``count`` blocks."""
    return F.pmod(F.hash("doc_id"), count)


def _bucket_members(signatures: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the members of all non-singleton buckets, with the bucket's ``size`` and ``pivot``."""
    buckets = [
        F.xxhash64(F.lit(band), F.substring("signature", offset + 1, method.band_size))
        for band, offset in enumerate(
            range(0, method.bands * method.band_size, method.band_size)
        )
    ]
    banded = signatures.select(
        "doc_id", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    bucket_filter = KeyBloomFilter(
        banded.groupBy("bucket").count().filter(F.col("count") > 1).drop("count")
    )
    members = with_group_aggregates(
        bucket_filter.candidates(banded),
        ["bucket"],
        "doc_id",
        pivot=F.min("doc_id"),
        size=F.count("*"),
    )
    return members.filter(F.col("size") > 1)


def _build_pivot_candidates(
    members: DataFrame, signatures: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Build tile assignments for distinct (member, pivot) pairs with similar signatures."""

    @F.arrow_udf("boolean")
    def is_candidate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(method.plausible(method.matrix(left) == method.matrix(right)))

    tile = F.xxhash64("bucket", _block(F.ceil(F.col("size") / method.tile_size)))
    pairs = members.filter(F.col("doc_id") != F.col("pivot")).groupBy("doc_id", "pivot")
    pairs = pairs.agg(F.min(tile).alias("tile")).join(signatures, "doc_id")
    pivots = signatures.select(
        F.col("doc_id").alias("pivot"), F.col("signature").alias("theirs")
    )
    pairs = salted_join(pairs, pivots, "pivot", "doc_id").filter(
        is_candidate("signature", "theirs")
    )

    def build_assignment(side: int, id_col: str, signature_col: str) -> Column:
        values = "tile", F.lit(side), F.lit(ANY_BAND), id_col, id_col, signature_col
        return F.struct(*values).cast(f"struct<{_SEAT}>")

    assignments = F.array(
        build_assignment(-1, "pivot", "theirs"),
        build_assignment(1, "doc_id", "signature"),
    )
    return pairs.select(F.inline(assignments)).distinct()


def _build_remaining_candidates(
    members: DataFrame, signatures: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Build tile assignments for each bucket's cross-component pairs with similar signatures.

    A bucket's largest component and its other members are partitioned into separate blocks. A tile
    pairs two blocks, or one block with itself. Blocks of the largest component are never compared
    with each other.
    """
    component_counts = members.groupBy("bucket", "size", "component_id").count()
    component_counts = component_counts.filter(F.col("count") < F.col("size")).groupBy(
        "bucket"
    )
    unresolved_buckets = component_counts.agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    members = salted_join(members, unresolved_buckets, "bucket", "doc_id").join(
        signatures, "doc_id"
    )

    in_largest = F.col("component_id") == F.col("largest.component_id")
    num_largest_blocks = F.ceil(F.col("largest.count") / method.tile_size)
    num_other_blocks = F.ceil(
        (F.col("size") - F.col("largest.count")) / method.tile_size
    )
    block = F.when(in_largest, num_other_blocks + _block(num_largest_blocks)).otherwise(
        _block(num_other_blocks)
    )
    num_paired_blocks = F.when(in_largest, num_other_blocks).otherwise(
        num_other_blocks + num_largest_blocks
    )
    replicated = members.withColumn(
        "met", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    tiles = replicated.select(
        F.xxhash64("bucket", F.least(block, "met"), F.greatest(block, "met")).alias(
            "tile"
        ),
        F.sign(block - F.col("met")).cast("int").alias("side"),
        *("band", "doc_id", "component_id", "signature"),
    )
    return map_groups(
        tiles,
        "tile",
        ["side", "doc_id"],
        lambda batch: _filter_candidates(batch, method),
        _SEAT,
    )


def _iter_candidate_pairs(
    seats: pa.RecordBatch, method: MinHashConfig
) -> Iterator[np.ndarray]:
    """Yield blocks of row index pairs that have similar signatures but different components.

    ``seats`` must contain complete tiles.
    """
    tile, side, band, component = (
        seats[name].to_numpy() for name in ("tile", "side", "band", "component_id")
    )
    signatures = method.matrix(seats["signature"])
    row_index = np.arange(len(seats))
    ends = np.searchsorted(tile, tile, "right")
    next_right = np.minimum.accumulate(np.where(side > 0, row_index, len(seats))[::-1])[
        ::-1
    ]
    starts = np.select(
        [side < 0, side == 0], [np.minimum(next_right, ends), row_index + 1], ends
    )
    counts = ends - starts
    for block in split_by_size(counts, BLOCK_PAIRS):
        left = np.repeat(row_index[block], counts[block])
        right = expand_ranges(starts[block], counts[block])
        matches = signatures[left] == signatures[right]
        is_cross_component = component[left] != component[right]
        candidates = np.flatnonzero(is_cross_component & method.plausible(matches))
        # A pair can share many buckets, so deduplicate by keeping only its first matching band.
        band_matches = (
            matches[candidates].reshape(-1, method.bands, method.band_size).all(axis=2)
        )
        bands = band[left[candidates]]
        candidates = candidates[
            (bands == ANY_BAND) | (bands == band_matches.argmax(axis=1))
        ]
        yield np.stack([left[candidates], right[candidates]], axis=1)


def _filter_candidates(
    seats: pa.RecordBatch, method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that are in a candidate pair and therefore need their full shingle set."""
    is_candidate = np.zeros(len(seats), bool)
    for pairs in _iter_candidate_pairs(seats, method):
        is_candidate[pairs] = True
    yield seats.filter(is_candidate)


def _confirm(seats: DataFrame, texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Verify each tile's candidate pairs on full shingle sets and return spanning forest edges.

    Shingles are recomputed only for candidate documents, and each set is shuffled once per tile
    rather than once per pair.
    """

    def serialize_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in method.shingle_sets(texts)], pa.binary()
        )

    seats = materialize(seats)
    candidate_texts = selective_join(
        texts, materialize(seats.select("doc_id").distinct()), "doc_id"
    )
    shingle_sets = candidate_texts.select(
        "doc_id", map_texts(serialize_shingle_sets, "binary", "text").alias("shingles")
    )
    tiles = seats.join(shingle_sets.distinct().hint("merge"), "doc_id")
    schema = "doc_id long, other long"
    return map_groups(
        tiles,
        "tile",
        ["side", "doc_id"],
        lambda batch: _build_spanning_forest(batch, method),
        schema,
    )


def _build_spanning_forest(
    seats: pa.RecordBatch, method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Build a spanning forest of verified pairs by union-find, skipping pairs already connected."""
    data, offsets = flatten_bytes(seats["shingles"])
    shingle_sets = [chunk.view(np.uint64) for chunk in np.split(data, offsets[1:-1])]
    doc_ids, parents = seats["doc_id"].to_pylist(), {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for pairs in _iter_candidate_pairs(seats, method):
        for left, right in pairs.tolist():
            min_root, max_root = sorted(
                (find_root(doc_ids[left]), find_root(doc_ids[right]))
            )
            if min_root != max_root and method.similar(
                shingle_sets[left], shingle_sets[right]
            ):
                parents[max_root] = min_root
    endpoints = (
        pa.array(list(nodes), pa.int64()) for nodes in (parents, parents.values())
    )
    yield pa.record_batch(list(endpoints), ["doc_id", "other"])
