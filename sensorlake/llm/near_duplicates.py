"""Near-duplicate document detection with MinHash locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets to one representative, so exact duplicates add no further work.
2. Assign representatives to the same bucket when a band of their signatures matches.
3. Compare each representative with the anchor (the member with the smallest ID) of each of its buckets. This connects
   a near-duplicate group of any size with a few comparisons per member.
4. In buckets that still contain multiple components, compare all cross-component pairs so no candidate is missed.

Comparisons run in tiles of bounded size. Pairs are filtered on full signatures, then verified on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    signum,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from sensorlake.cluster import prepare_lookup
from sensorlake.llm.arrays import iter_document_chunks
from sensorlake.llm.components import connected_components, merge_labels, with_component
from sensorlake.llm.frames import select_id_and_text, materialize_parquet, clean_text
from sensorlake.llm.minhash import SIGNATURE_TYPE, MinHash

_TEXT_KEY = ["doc_id", "text_hash"]
# Within a tile, left-side rows are compared with right-side rows.
_LEFT, _BOTH, _RIGHT = -1, 0, 1
# The low bits of a bucket key store the band index.
_BAND_BITS = 8
# When sizing tiles, a long document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 2048
# Anchor tiles can be smaller by this factor, since only the few anchors are replicated across tiles.
_ANCHOR_TILE_DIVISOR = 8


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected ID) and ``kept`` for each document.

    Null texts and texts without words never match. Rows with the same ID are treated as one document, using the text
    with the smallest hash. Rows with a null ID cannot be identified and are dropped. Other columns are ignored.
    ``tile_rows`` controls the tile size and does not limit which pairs are compared.
    """
    return _groups(docs, minhash, tile_rows).drop("text_hash", "n_rows")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Rows with a null ID are always kept."""
    groups = materialize_parquet(
        _groups(docs, minhash, tile_rows).filter("NOT kept OR n_rows > 1")
    )
    keyed_df = docs.select(
        "doc_id", xxhash64(clean_text()).alias("text_hash"), struct("*").alias("row")
    )
    deduped_df = keyed_df.join(
        prepare_lookup(groups.select("doc_id")), "doc_id", "left_anti"
    )
    if not (duplicate_ids := groups.filter("kept")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(duplicate_ids, _TEXT_KEY, "left_semi").dropDuplicates(
                _TEXT_KEY
            )
        )
    return deduped_df.select("row.*")


def _groups(docs: DataFrame, minhash: MinHash, tile_rows: int) -> DataFrame:
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", xxhash64("text"))
    )
    sketches = materialize_parquet(_compute_signatures(texts, minhash))
    canonical_text = F.min(struct("text_hash", "set_digest", "n_shingles")).alias(
        "chosen"
    )
    documents = sketches.groupBy("doc_id").agg(
        canonical_text, count("*").alias("n_rows")
    )
    documents = materialize_parquet(documents.select("doc_id", "chosen.*", "n_rows"))
    first_doc = F.min(struct("doc_id", "text_hash")).alias("first")
    representatives = materialize_parquet(
        documents.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(first_doc)
        .select("set_digest", "first.*")
    )

    weight = least(ceil(col("n_shingles") / _SHINGLES_PER_ROW), lit(tile_rows)).alias(
        "weight"
    )
    signatures = sketches.select(*_TEXT_KEY, "signature", weight).join(
        representatives, _TEXT_KEY, "left_semi"
    )
    components = _cluster_representatives(
        materialize_parquet(signatures.dropDuplicates(_TEXT_KEY)),
        texts,
        minhash,
        tile_rows,
    )

    labels = with_component(representatives, "doc_id", components).select(
        "set_digest", "component"
    )
    component = coalesce("component", "doc_id")
    return documents.join(labels, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "text_hash",
        "n_rows",
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_document_chunks(batches):
            shingle_sets = list(minhash.shingle_sets(chunk))
            batch = batch.append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            batch = batch.append_column(
                "set_digest",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )
            yield batch.append_column(
                "signature",
                pa.array(map(bytes, minhash.signatures(shingle_sets)), pa.binary()),
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, text_hash long, n_shingles long, set_digest binary, signature binary",
    )


def _cluster_representatives(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return the connected components of the representatives."""
    members = materialize_parquet(_get_bucket_members(representatives, minhash))
    candidates = materialize_parquet(
        representatives.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # When the candidate keys are small enough to broadcast, non-candidate texts are not shuffled.
    candidate_keys = prepare_lookup(candidates.select(_TEXT_KEY))
    candidate_texts = materialize_parquet(
        texts.join(candidate_keys, _TEXT_KEY, "left_semi").dropDuplicates(_TEXT_KEY)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        pairs = _compare_signatures(
            tiles.join(candidates.select("doc_id", "signature"), "doc_id"), minhash
        )
        return _compare_shingle_sets(
            pairs.join(candidate_texts.drop("text_hash"), "doc_id"), minhash
        )

    components = connected_components(
        find_edges(_build_anchor_tiles(members, tile_rows))
    )
    non_anchors = members.filter("doc_id != anchor AND size > 2").select(
        "bucket", "doc_id", "weight"
    )
    extra_edges = materialize_parquet(
        find_edges(
            _build_mixed_bucket_tiles(
                materialize_parquet(with_component(non_anchors, "doc_id", components)),
                tile_rows,
            )
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _get_bucket_members(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``anchor`` and total weight (``size``)."""
    band_bytes = minhash.band_size * SIGNATURE_TYPE.itemsize
    bucket_keys = transform(
        sequence(lit(0), lit(minhash.bands - 1)),
        lambda band: shiftleft(
            xxhash64(substring("signature", band * band_bytes + 1, band_bytes)),
            _BAND_BITS,
        )
        + band,
    )
    members = representatives.select(
        "doc_id", "weight", explode(bucket_keys).alias("bucket")
    )
    agg_exprs = (
        F.min("doc_id").alias("anchor"),
        F.sum("weight").alias("size"),
        count("*").alias("count"),
    )
    return members.join(
        materialize_parquet(
            members.groupBy("bucket").agg(*agg_exprs).filter("count > 1").drop("count")
        ),
        "bucket",
    )


def _slice(n_slices: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_slices)


def _build_anchor_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair each member with all its anchors. Members with the same smallest anchor share tiles."""
    non_anchors = members.filter("doc_id != anchor").groupBy("doc_id")
    non_anchors = non_anchors.agg(
        collect_set("anchor").alias("anchors"), F.max("size").alias("size")
    )
    tile_id = xxhash64(
        array_min("anchors"),
        _slice(ceil(_ANCHOR_TILE_DIVISOR * col("size") / tile_rows)),
    )
    doc_ids = posexplode(array_prepend("anchors", col("doc_id"))).alias(
        "place", "doc_id"
    )
    side = when(col("place") == 0, _RIGHT).otherwise(_LEFT)
    tiles = (
        non_anchors.select(tile_id.alias("tile"), doc_ids)
        .select("tile", "doc_id", side.alias("side"))
        .distinct()
    )
    return tiles.withColumns({"component": col("doc_id"), "band": lit(0)})


def _build_mixed_bucket_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that cover every pair of members in the same bucket but different components.

    Each bucket is split into slices, and each pair of slices forms a tile. If the largest component exceeds one slice,
    it gets dedicated slices, which do not need to be compared with each other.
    """
    component_weights = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
    )
    buckets = component_weights.agg(
        F.sum("weight").alias("size"),
        F.max(struct("weight", "component")).alias("largest"),
    )
    main_size = when(
        col("largest.weight") > tile_rows, col("largest.weight")
    ).otherwise(0)
    mixed_buckets = buckets.filter("size > largest.weight").select(
        "bucket",
        when(main_size > 0, col("largest.component")).alias("main"),
        ceil(main_size / tile_rows).alias("main_slices"),
        ceil((col("size") - main_size) / tile_rows).alias("other_slices"),
    )

    in_main = col("component") == col("main")
    n_other_slices = col("other_slices")
    own_slice = when(in_main, n_other_slices + _slice(col("main_slices"))).otherwise(
        _slice(n_other_slices)
    )
    last_paired_slice = (
        when(in_main, n_other_slices).otherwise(n_other_slices + col("main_slices")) - 1
    )
    slice_pairs = members.join(materialize_parquet(mixed_buckets), "bucket").select(
        "bucket",
        "doc_id",
        "component",
        own_slice.alias("own"),
        explode(sequence(lit(0), last_paired_slice)).alias("met"),
    )
    return slice_pairs.select(
        xxhash64("bucket", least("own", "met"), greatest("own", "met")).alias("tile"),
        "doc_id",
        signum(col("own") - col("met")).cast("int").alias("side"),
        "component",
        pmod("bucket", lit(1 << _BAND_BITS)).alias("band"),
    )


def _compare_signatures(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return rows with a similar signature in the same tile. One row of each pair lists the other in ``partners``."""
    min_agreement = minhash.min_agreement()

    def find_candidate_pairs(tile: pa.Table) -> pa.Table:
        doc_ids, components, sides = (
            tile[name].to_numpy() for name in ("doc_id", "component", "side")
        )
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), SIGNATURE_TYPE
        ).reshape(len(doc_ids), -1)
        band = int(tile["band"].to_numpy().min())
        matches: dict[int, list[int]] = {}
        for row in np.flatnonzero(sides != _RIGHT):
            in_other_component = (
                components > components[row]
                if sides[row] == _BOTH
                else components != components[row]
            )
            other_rows = np.flatnonzero(in_other_component & (sides != _LEFT))
            is_equal = signatures[other_rows] == signatures[row]
            similar_indices = np.flatnonzero(
                np.count_nonzero(is_equal, axis=1) >= min_agreement
            )
            # A pair that matches in multiple bands is handled only in the first one.
            earlier_bands = is_equal[
                similar_indices, : band * minhash.band_size
            ].reshape(len(similar_indices), band, minhash.band_size)
            for other_row in other_rows[
                similar_indices[~earlier_bands.all(axis=2).any(axis=1)]
            ]:
                matches.setdefault(row, []).append(doc_ids[other_row])
                matches.setdefault(other_row, [])
        matched_rows = tile.select(["tile", "doc_id", "component"]).take(
            pa.array(list(matches), pa.int64())
        )
        return matched_rows.append_column(
            "partners", pa.array(list(matches.values()), pa.list_(pa.int64()))
        )

    return tiles.groupBy("tile").applyInArrow(
        find_candidate_pairs,
        "tile long, doc_id long, component long, partners array<long>",
    )


def _compare_shingle_sets(pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs and return edges that connect their components, at most one per component per tile."""

    def verify_pairs(tile: pa.Table) -> pa.Table:
        row_by_doc_id = {
            doc_id: row for row, doc_id in enumerate(tile["doc_id"].to_pylist())
        }
        shingle_sets = [
            shingles
            for texts in tile["text"].chunks
            for shingles in minhash.shingle_sets(texts)
        ]
        components, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        labels = np.arange(len(components))
        for row, match_ids in enumerate(tile["partners"].to_pylist()):
            for other_row in map(row_by_doc_id.get, match_ids):
                if labels[component_indices[row]] != labels[
                    component_indices[other_row]
                ] and minhash.are_linked(shingle_sets[row], shingle_sets[other_row]):
                    labels = merge_labels(
                        labels, component_indices[[row]], component_indices[[other_row]]
                    )
        is_merged = labels != np.arange(len(components))
        return pa.table(
            {"node": components[is_merged], "component": components[labels[is_merged]]}
        )

    return pairs.groupBy("tile").applyInArrow(verify_pairs, "node long, component long")
