"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures (Zhang et al., 2013).

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment that differs in
at most one bit. Each segment is indexed once per bit, with that bit as a wildcard. An equi-join on these variants
finds every such pair, and a bit count verifies it. Only distinct fingerprints are indexed, so exact duplicates
add no indexing cost.
"""

from __future__ import annotations

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    getbit,
    lit,
    posexplode,
    struct,
)

from patronage.llm.rows import build_manifest, apply_dedup_decisions
from patronage.operators.components import connected_components
from patronage.operators.joins import join_lookup, probably_matching
from patronage.session import get_shuffle_partitions
from patronage.sources.scratch import stage

_FINGERPRINT_BITS = 64
_SEED = 42

# The graph is contracted across the cluster until at most this many edges remain for a single task.
_MAX_TASK_LINKS = 16_384


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Texts without words get no special
    handling, so they share a group. Duplicate rows are preserved. Null ids are ignored when choosing the
    ``component_id``, which is null only if every id in the group is null.
    """
    manifest = stage(
        _assign_components(docs, shingle_words, max_distance).drop("row_key")
    )
    groups = manifest.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("members")
    )
    duplicate_groups = stage(groups.filter("members > 1").drop("members"))
    joined = join_lookup(
        manifest, duplicate_groups, "component", "left", spread_by="row_no"
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on the id are broken by content hash, and identical rows are deduplicated. Only the keys of rows to drop
    are joined back to the documents, so documents without duplicates do not need to be shuffled.
    """
    manifest = stage(
        _assign_components(docs, shingle_words, max_distance).drop("fingerprint")
    )
    canonical_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))[
        "row_key"
    ]
    groups = manifest.groupBy("component").agg(
        canonical_key.alias("first"), count("*").alias("members")
    )
    members = join_lookup(
        manifest, stage(groups.filter("members > 1")), "component", spread_by="row_no"
    )
    decisions = members.groupBy("row_key", expr("row_key = first AS keep_one")).count()
    return apply_dedup_decisions(
        docs, decisions.filter("count > 1 OR NOT keep_one").drop("count")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Find pairs within Hamming distance ``max_distance`` in a staged table of distinct ``fingerprint`` values.

    Any two fingerprints within that distance are connected, either directly or transitively. Variants shared by
    more than ``max_bucket_size`` fingerprints skip the self-join, which would take quadratic time. Their members
    are linked through their midpoints instead, which is also exact.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits."
        )
    n_segments = max_distance // 2 + 1
    boundaries = [
        _FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    ]
    masks = [
        _to_signed(2**high - 2**low - 2**bit)
        for low, high in pairwise(boundaries)
        for bit in range(low, high)
    ]
    # Repartition first: fingerprints are so compact that one file split would explode into too many variants for a task.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    exploded = repartitioned.select(
        "fingerprint", posexplode(lit(masks)).alias("wildcard", "mask")
    )
    variants = exploded.selectExpr(
        "fingerprint", "wildcard", "xxhash64(wildcard, fingerprint & mask) AS variant"
    )

    buckets = stage(variants.groupBy("variant").count().filter("count > 1"))
    # Most variants belong to a single fingerprint, so prefilter them to avoid shuffling them again.
    candidates = stage(
        probably_matching(variants, buckets.select("variant")).join(buckets, "variant")
    )
    small_buckets = candidates.filter(f"count <= {max_bucket_size}")
    oversized_buckets = candidates.filter(f"count > {max_bucket_size}")

    differing_bits = expr("fingerprint ^ other")
    # A pair with an identical segment matches on every wildcard in that segment; keep only the first match.
    is_first_match = col("wildcard").isin(boundaries) | (
        getbit(differing_bits, "wildcard") == 1
    )
    is_valid_pair = (
        (col("fingerprint") < col("other"))
        & is_first_match
        & (bit_count(differing_bits) <= max_distance)
    )
    pairs = small_buckets.join(
        small_buckets.selectExpr("variant", "fingerprint AS other"), "variant"
    ).filter(is_valid_pair)
    return pairs.select("fingerprint", "other").union(
        _link_at_midpoints(oversized_buckets, max_distance)
    )


def _link_at_midpoints(oversized_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints by enumerating their Hamming neighbours within half of ``max_distance``, rounded up.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint. Those sharing one are linked
    to a single representative within ``max_distance // 2`` bits of it, which avoids generating all pairs.
    """
    neighbours = (
        oversized_buckets.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", "fingerprint AS point", "0 AS bit")
    )
    for _ in range(-(-max_distance // 2)):
        # Flip bits in ascending order. The index past the last bit is a sentinel for no further flips.
        flips = neighbours.selectExpr(
            "fingerprint",
            "point",
            f"explode(sequence(bit, {_FINGERPRINT_BITS})) AS bit",
        )
        flip_expr = (
            f"if(bit < {_FINGERPRINT_BITS}, point ^ shiftleft(1L, bit), point) AS point"
        )
        neighbours = flips.selectExpr(
            "fingerprint", flip_expr, f"least(bit + 1, {_FINGERPRINT_BITS}) AS bit"
        )
    representative = expr(
        f"min(fingerprint) FILTER (WHERE bit_count(fingerprint ^ point) <= {max_distance // 2}) AS other"
    )
    shared_midpoints = (
        neighbours.groupBy("point")
        .agg(representative, count("*").alias("visitors"))
        .filter("visitors > 1")
    )
    return (
        neighbours.join(shared_midpoints, "point")
        .filter("fingerprint <> other")
        .select("fingerprint", "other")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Build a manifest whose ``component`` column is a representative fingerprint of each row's group."""
    manifest = build_manifest(docs, fingerprint=simhash(col("text"), shingle_words))
    edges = link_fingerprints(
        stage(manifest.select("fingerprint").distinct()), max_distance
    )
    components = stage(
        connected_components(edges, _MAX_TASK_LINKS).toDF("fingerprint", "component")
    )
    joined = join_lookup(
        manifest, components, "fingerprint", "left", spread_by="row_no"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _to_signed(bits: int) -> int:
    return bits - 2**_FINGERPRINT_BITS if bits >= 2 ** (_FINGERPRINT_BITS - 1) else bits
