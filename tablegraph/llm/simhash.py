"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints differ in at most ``d`` bits if and only if some variant lies within half of ``d``
of both. Each distinct fingerprint therefore emits the variants in its Hamming ball, the variants
are shuffled, and collisions produce the edges.

A Hamming ball has 2,081 variants at distance 4, so variants are not shuffled individually. The
shuffle key is the variant XOR-folded to a few bits. Folding is linear, so a key and a fingerprint
determine exactly which of that fingerprint's variants map to the key, and one row represents them
all. All 64 bits contribute to the key, which spreads large near-duplicate clusters over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablegraph.analytics.components import connected_components
from tablegraph.errors import PlanError
from tablegraph.llm.arrays import (
    run_ids,
    concat_ranges,
    split_words,
    run_offsets,
    to_utf8_bytes,
)
from tablegraph.llm.bloom import split_by_bloom_filter
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.workers import Chunk, Columns, make_batch_udf, map_chunks
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.skew import fits_broadcast, partitions_for
from tablegraph.scratch import materialize, save

SEED = 42

# Approximate maximum number of variants per shuffle key. Keys get more bits as the corpus grows.
_KEY_VARIANTS = 1 << 20
_MIN_KEY_BITS = 10

_HASH_BLOCK_SIZE = 1 << 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprint(
    docs: DataFrame, text: ColumnOrName = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the full text, after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Text shorter than ``shingle_words`` is one shingle. Null or wordless text has fingerprint 0.
    """
    if shingle_words < 1:
        raise PlanError("a shingle needs at least one word")
    aliased = AliasedTable(docs, text=text)
    kernel = partial(_compute_fingerprints, shingle_words)
    fingerprint_udf = make_batch_udf(docs.sparkSession, kernel, "fingerprint bigint")
    return aliased.restore(
        aliased.rows, fingerprint=fingerprint_udf("text")["fingerprint"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. No match is missed, and exact duplicates are never
    compared pairwise. Null and wordless texts are grouped with any documents near fingerprint 0.
    Duplicate rows are preserved. A null id is used only if the group has no other id. Long texts
    are not truncated, and empty input returns no rows.
    """
    members = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    return members.selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`near_duplicate_groups`.

    Ties are broken by a hash of the text, then by the smallest hash of the entire row.
    """
    members = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    duplicates = save(
        members.filter("size > 1")
        .groupBy("row_key")
        .agg(F.expr("count_if(row_key = first.row_key) AS n_first")),
        tied=F.count_if(F.col("n_first") > 1),
    )
    aliased = AliasedTable(docs, row_key=_row_key(doc_id, text))

    deduped = _exclude_rows(
        aliased.rows, duplicates.rows.filter("n_first != 1"), duplicates.count, members
    )
    if duplicates.figures["tied"]:
        row = F.struct(*aliased.columns)
        min_hash_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
        tied_keys = duplicates.rows.filter("n_first > 1")
        like = members.select("row_key")
        tied_rows = lookup_join(
            aliased.rows, tied_keys, "row_key", "left_semi", like=like
        )
        tied_rows = tied_rows.groupBy("row_key").agg(min_hash_row)
        deduped = deduped.unionByName(tied_rows.select("row.*", "row_key"))
    return aliased.restore(deduped)


def fingerprint_links(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return ``src``/``dst`` edges between distinct fingerprints, preserving all connectivity."""
    if not 0 <= max_distance <= 6:
        raise PlanError(
            "max_distance must be from 0 to 6; a larger ball is too large to list"
        )
    n_variants = n_fingerprints * len(_hamming_ball_masks(max_distance))
    key_bits = max(
        _MIN_KEY_BITS, math.ceil(math.log2(max(n_variants / _KEY_VARIANTS, 1)))
    )
    folded_masks = np.unique(
        _fold_to_key(_hamming_ball_masks(max_distance), key_bits)
    ).tolist()
    segments = (
        F.shiftrightunsigned("fingerprint", offset) for offset in range(0, 64, key_bits)
    )
    folded = reduce(Column.bitwiseXOR, segments).bitwiseAND((1 << key_bits) - 1)
    n_partitions = partitions_for(
        fingerprints.sparkSession, n_fingerprints * len(folded_masks)
    )
    shuffled = (
        fingerprints.select("fingerprint", folded.alias("folded"))
        .withColumn("shift", F.explode(F.lit(folded_masks)))
        .selectExpr("folded ^ shift AS key", "fingerprint")
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key")
    )
    return map_chunks(
        shuffled, partial(_find_links, max_distance, key_bits), "src bigint, dst bigint"
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids."""
    id_json = F.to_json(F.array(column(doc_id)))
    return F.concat(id_json, F.hex(F.xxhash64(column(text))))


def _exclude_rows(
    df: DataFrame, excluded: DataFrame, n_excluded: int, like: DataFrame
) -> DataFrame:
    """Anti-join ``df`` with ``excluded`` on ``row_key``, shuffling only candidate matches.

    A size-bounded Bloom filter rules out most rows before the shuffle. The rest are joined, so an
    undersized filter affects performance but not correctness.
    """
    keys = excluded.select("row_key")
    like = like.select("row_key")
    if fits_broadcast(keys):
        return df.join(keys, "row_key", "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys, n_excluded)
    return unmatched.unionByName(
        lookup_join(candidates, keys, "row_key", "left_anti", like=like)
    )


def _assign_duplicate_groups(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``row_key``, and its group's ``first`` and ``size``."""
    keyed = docs.select(column(doc_id), _row_key(doc_id, text), column(text))
    keyed = keyed.toDF("doc_id", "row_key", "text")
    rows = materialize(with_fingerprint(keyed, "text", shingle_words).drop("text"))
    first_row = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"
    )
    distinct = save(
        rows.groupBy("fingerprint").agg(first_row, F.count("*").alias("size"))
    )
    edges = materialize(fingerprint_links(distinct.rows, distinct.count, max_distance))
    components = connected_components(
        edges, edges.selectExpr("explode(array(src, dst))")
    )
    labelled = materialize(
        distinct.rows.join(
            components.selectExpr("id AS fingerprint", "component_id"), "fingerprint"
        )
    )
    totals = labelled.groupBy("component_id").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    merged = lookup_join(
        labelled.select("fingerprint", "component_id"), totals, "component_id"
    )
    isolated = distinct.rows.join(labelled, "fingerprint", "left_anti")
    return lookup_join(
        rows, isolated.unionByName(merged.drop("component_id")), "fingerprint"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = split_words(pc.ascii_lower(texts))
    padded_vocab = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, lengths = to_utf8_bytes(padded_vocab.take(words.ids))
    content = data.tobytes()
    offsets = np.append(0, np.cumsum(lengths))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = words.counts - widths + (widths > 0)
    shingle_starts = concat_ranges(run_offsets(words.counts), n_shingles)
    shingle_docs = run_ids(n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for i in range(0, len(shingle_starts), _HASH_BLOCK_SIZE):
        starts = shingle_starts[i : i + _HASH_BLOCK_SIZE]
        doc_idx = shingle_docs[i : i + _HASH_BLOCK_SIZE]
        spans = map(
            slice,
            offsets[starts].tolist(),
            (offsets[starts + widths[doc_idx]] - 1).tolist(),
        )
        digests = map(xxh64_intdigest, map(content.__getitem__, spans), repeat(SEED))
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        low, high = doc_idx[0], doc_idx[-1] + 1
        for byte in range(8):
            histogram = np.bincount(
                (doc_idx - low << 8) + hash_bytes[:, byte], minlength=high - low << 8
            )
            bit_counts[low:high, byte] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


@cache
def _hamming_ball_masks(max_distance: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``ceil(max_distance / 2)`` bits."""
    counts = range((max_distance + 1) // 2 + 1)
    bit_positions = (
        bits for count in counts for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )


def _fold_to_key(values: np.ndarray, key_bits: int) -> np.ndarray:
    folded = reduce(xor, (values >> offset for offset in range(0, 64, key_bits)))
    return (folded & (1 << key_bits) - 1).astype(np.int64)


def _rechunk_by_key(chunks: Iterator[Chunk]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rechunk sorted rows so that no key spans two chunks."""
    keys = np.empty(0, np.int64)
    values = np.empty(0, np.int64)
    for chunk_keys, chunk_values in chunks:
        keys = np.append(keys, chunk_keys)
        values = np.append(values, chunk_values)
        boundary = np.searchsorted(keys, keys[-1])
        if boundary:
            yield keys[:boundary], values[:boundary]
            keys, values = keys[boundary:], values[boundary:]
    if len(keys):
        yield keys, values


def _find_links(
    max_distance: int, key_bits: int, chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    masks = _hamming_ball_masks(max_distance)
    masks = masks[np.argsort(_fold_to_key(masks, key_bits))]
    folded_masks, starts, counts = np.unique(
        _fold_to_key(masks, key_bits), return_index=True, return_counts=True
    )
    pairs = np.empty((0, 2), np.uint64)
    for keys, values in _rechunk_by_key(chunks):
        fingerprints = values.view(np.uint64)
        mask_group = np.searchsorted(
            folded_masks, keys ^ _fold_to_key(fingerprints, key_bits)
        )
        origins = np.repeat(fingerprints, counts[mask_group])
        variants = (
            origins ^ masks[concat_ranges(starts[mask_group], counts[mask_group])]
        )
        pairs = np.concatenate(
            [pairs, _find_colliding_pairs(variants, origins, max_distance)]
        )
        if len(pairs) > _KEY_VARIANTS:
            yield _to_edge_columns(_spanning_forest(pairs))
            pairs = pairs[:0]
    yield _to_edge_columns(_spanning_forest(pairs))


def _find_colliding_pairs(
    variants: np.ndarray, origins: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair fingerprints that share a variant with the one nearest to it, verifying the distance.

    If two fingerprints match through a variant, both also match the nearest one, so these pairs
    give the same connected components as an all-pairs comparison.
    """
    sorted_variants = np.sort(variants)
    collisions = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    has_collision = pc.is_in(pa.array(variants), pa.array(collisions)).to_numpy(
        zero_copy_only=False
    )
    variants = variants[has_collision]
    origins = origins[has_collision]
    order = np.lexsort((origins, np.bitwise_count(variants ^ origins), variants))
    variants = variants[order]
    origins = origins[order]
    nearest = origins[np.searchsorted(variants, variants)]
    distance = np.bitwise_count(origins ^ nearest)
    return np.column_stack([origins, nearest])[
        (distance > 0) & (distance <= max_distance)
    ]


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Remove redundant edges by linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    left, right = endpoints.reshape(-1, 2).T
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def _to_edge_columns(pairs: np.ndarray) -> Columns:
    src, dst = np.ascontiguousarray(pairs.T).view(np.int64)
    return {"src": src, "dst": dst}
