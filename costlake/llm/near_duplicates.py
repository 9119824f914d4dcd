"""Near-duplicate detection: MinHash LSH candidates, pruned by a sequential Bayesian test and verified on full sets.

Texts with identical shingle sets are first collapsed into one node. Nodes that match in a band form a bucket. Buckets
are processed in tiles of bounded size, each emitting only the edges needed to connect its members:

1. A small bucket is a single tile. A large one is split into blocks that share a few pivots, which connects a large
   cluster of near-duplicates in linear time.
2. If a large bucket still spans several components, its blocks are compared pairwise, skipping pairs within its
   largest component. A candidate pair is therefore skipped only if it is already connected.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from costlake.llm.columns import document_key, null_to_empty
from costlake.llm.components import connected_components
from costlake.llm.joins import (
    SaltedGroups,
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from costlake.llm.minhash import SIGNATURE_TYPE, MinHash
from costlake.llm.tasks import (
    to_list_array,
    split_ranges_by_size,
    iter_chunks,
    expand_ranges,
    with_arrow_batch_limit,
    rebatch_by_group,
)
from costlake.sources.folders import materialize, create_scratch_folder, scratch_scope

BLOCK_NODES = 256
# A node's load grows by one per this many shingles, which bounds the memory used by a block of long texts.
SHINGLES_PER_NODE = 8_192
NUM_PIVOTS = 8

_PAIRS_PER_BATCH = 2**17
# Within a tile, ANY nodes are compared pairwise, and LEFT nodes are compared with RIGHT nodes.
_ANY, _LEFT, _RIGHT = range(3)


def find_components(
    documents: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null texts and texts without words match nothing. Rows are matched on text only, even if they share an id. A null
    id is used as ``component_id`` only if the component has no other id.
    """
    assignments = _assign_components(documents, minhash, block_nodes)
    rows = assignments.select(
        "document.doc_id",
        "n_shingles",
        col("keeper.document.doc_id").alias("component_id"),
    )
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Exact duplicates are kept once."""
    assignments = _assign_components(documents, minhash, block_nodes)
    duplicates = assignments.filter(col("row") != col("keeper.row"))
    rows = documents.select(struct("*").alias("row"), document_key().alias("document"))
    deduplicated = sparse_lookup_join(
        rows, duplicates.select("document").distinct(), ["document"], how="left_anti"
    )
    repeated_keys = duplicates.filter(col("document") == col("keeper.document")).select(
        "document"
    )
    if not repeated_keys.isEmpty():
        exact_duplicates = sparse_lookup_join(
            rows, repeated_keys.distinct(), ["document"], how="left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    documents: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return each row's unique ``row`` id, ``document`` key, ``n_shingles`` and canonical row (``keeper``)."""
    spark = documents.sparkSession
    output_path = f"{create_scratch_folder(spark)}/classes"
    with scratch_scope():
        texts = documents.select(
            document_key().alias("document"), null_to_empty("text").alias("text")
        )
        rank = struct(isnull("document.doc_id").alias("nameless"), "document", "row")
        sketches = materialize(_compute_sketches(texts, minhash)).withColumn(
            "rank", rank
        )
        digest_groups = SaltedGroups(
            sketches.filter("n_shingles > 0"), ["digest"], spread_by="row"
        )
        first_per_digest = digest_groups.aggregate(
            first=F.min(struct("rank", "n_shingles", "signature"))
        )
        nodes = materialize(
            first_per_digest.select(
                "digest", "_salts", col("first.rank.row").alias("node"), "first.*"
            )
        )

        edges = _SimilarityGraphBuilder(texts, nodes, minhash, block_nodes).components()
        components = SaltedGroups(
            _with_component(nodes, edges).drop("_salts"),
            ["component"],
            spread_by="node",
        )
        canonical_rows = components.attach(
            components.aggregate(keeper=F.min("rank"))
        ).select("node", "keeper")
        non_empty_rows = digest_groups.attach(
            nodes.join(canonical_rows, "node").select("digest", "_salts", "keeper")
        )
        empty_rows = sketches.filter("n_shingles = 0").withColumn("keeper", col("rank"))
        assignments = non_empty_rows.unionByName(empty_rows).select(
            "row", "document", "n_shingles", "keeper"
        )
        assignments.write.parquet(output_path)
    return spark.read.schema(assignments.schema).parquet(output_path)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "document": chunk["document"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in minhash.signatures(shingle_sets)
                    ],
                }
            )

    schema = "document struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, signature binary"
    return (
        with_arrow_batch_limit(texts)
        .mapInArrow(sketch_batches, schema)
        .withColumn("row", monotonically_increasing_id())
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        nodes.join(edges, "node", "left")
        .withColumn("component", coalesce("peer", "node"))
        .drop("peer")
    )


class _SimilarityGraphBuilder:
    """Builds the similarity graph over the distinct shingle sets of a corpus."""

    def __init__(
        self, texts: DataFrame, nodes: DataFrame, minhash: MinHash, block_nodes: int
    ):
        self.texts = texts
        self.minhash = minhash
        load = (1 + floor(col("n_shingles") / SHINGLES_PER_NODE)).alias("load")
        self.nodes = nodes.select("node", "rank.document", "signature", load)
        self.block_nodes = block_nodes

    def components(self) -> DataFrame:
        """Return each connected ``node`` with the smallest node in its component as ``peer``."""
        members = materialize(self._bucket_members())
        candidates = materialize(
            sparse_lookup_join(
                self.nodes, members.select("node").distinct(), ["node"], "left_semi"
            )
        )
        edges = connected_components(
            self._confirm(self._prune(self._tiles_within_blocks(members), candidates))
        )
        large_bucket_members = members.filter(col("bucket_load") > self.block_nodes)
        if large_bucket_members.isEmpty():
            return edges
        labelled_members = materialize(_with_component(large_bucket_members, edges))
        filtered_candidates = self._prune(
            self._tiles_across_blocks(labelled_members), candidates
        )
        return (
            edges
            if filtered_candidates.isEmpty()
            else connected_components(edges.union(self._confirm(filtered_candidates)))
        )

    def _bucket_members(self) -> DataFrame:
        """Return the members of multi-node buckets. Buckets with identical members are kept only in the first band."""
        band_bytes = self.minhash.band_width * SIGNATURE_TYPE.itemsize
        band = explode(sequence(lit(0), lit(self.minhash.bands - 1)))
        bucket = xxhash64(
            "band", substr("signature", col("band") * band_bytes + 1, lit(band_bytes))
        ).alias("bucket")
        banded = self.nodes.withColumn("band", band).select(
            "band", bucket, "node", "load"
        )
        buckets = SaltedGroups(banded, ["band", "bucket"], spread_by="node")
        bucket_stats = buckets.aggregate(
            size=count("*"), bucket_load=F.sum("load"), roster=bit_xor(xxhash64("node"))
        )
        band_rank = row_number().over(
            Window.partitionBy("roster", "size").orderBy("band")
        )
        return buckets.attach(
            bucket_stats.filter("size > 1")
            .withColumn("order", band_rank)
            .filter("order = 1")
            .drop("roster")
        )

    def _tiles_within_blocks(self, members: DataFrame) -> DataFrame:
        n_blocks = self._blocks(col("bucket_load"))
        is_pivot = pmod(xxhash64("node", "bucket"), col("size")) < NUM_PIVOTS
        block_ids = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
            array(_assign_block(n_blocks))
        )
        tiles = members.withColumn("block", explode(block_ids)).withColumn(
            "tile", xxhash64("bucket", "block")
        )
        return tiles.withColumns({"side": lit(_ANY), "component": col("node")})

    def _tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Build a tile per block pair (i, j), j >= i. Blocks of the largest component come last and are never i."""
        component_loads = members.groupBy("bucket", "component").agg(
            F.sum("load").alias("load")
        )
        largest = F.max(struct("load", "component")).alias("leader")
        bucket_stats = component_loads.groupBy("bucket").agg(
            largest, count("*").alias("components")
        )
        unresolved = lookup_join(
            members,
            bucket_stats.filter("components > 1"),
            ["bucket"],
            spread_by="node",
            how="inner",
        )
        n_minor_blocks = self._blocks(col("bucket_load") - col("leader.load"))
        n_major_blocks = self._blocks(col("leader.load"))
        in_largest = col("component") == col("leader.component")
        block = when(
            in_largest, n_minor_blocks + _assign_block(n_major_blocks)
        ).otherwise(_assign_block(n_minor_blocks))
        other_blocks = sequence(
            lit(0),
            when(in_largest, n_minor_blocks).otherwise(n_minor_blocks + n_major_blocks)
            - 1,
        )
        other_block = col("other")
        tile = xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        )
        side = (
            when(block == other_block, _ANY)
            .when(block < other_block, _LEFT)
            .otherwise(_RIGHT)
        )
        return unresolved.withColumn("other", explode(other_blocks)).withColumns(
            {"tile": tile, "side": side}
        )

    def _prune(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return tile members in a pair that passes the Bayesian test, with their ``partners`` later in the tile."""
        minhash = self.minhash
        with_signatures = tiles.select(
            "tile", "side", "band", "node", "component"
        ).join(candidates.drop("load"), "node")
        schema = "tile long, node long, component long, document struct<doc_id: long, text_hash: long>"
        return materialize(
            with_signatures.repartition("tile")
            .sortWithinPartitions("tile", "side", "node")
            .mapInArrow(
                lambda batches: (
                    _filter_candidate_pairs(batch, minhash)
                    for batch in rebatch_by_group(batches, "tile")
                ),
                f"{schema}, partners array<long>",
            )
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Return edges between components, verified on full shingle sets. Only the candidates' texts are fetched."""
        minhash = self.minhash
        candidate_texts = bloom_prefilter(
            self.texts, candidates, ["document"]
        ).dropDuplicates(["document"])
        return (
            candidates.join(candidate_texts, "document")
            .drop("document")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(
                lambda batches: (
                    _verify_candidate_pairs(batch, minhash)
                    for batch in rebatch_by_group(batches, "tile")
                ),
                "node long, peer long",
            )
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self.block_nodes)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_blocks)


def _filter_candidate_pairs(batch: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Apply the Bayesian test to a batch of tiles, testing each pair only in the first band where it collides."""
    columns = "tile", "side", "band", "node", "component"
    tile, side, band, node, component = (batch[name].to_numpy() for name in columns)
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(batch), -1)
    band_keys = minhash.band_keys(signatures)
    tile_end = np.searchsorted(tile, tile, side="right")
    side_keys = tile_end * (_RIGHT + 1) + side
    first_partner = np.where(
        side == _ANY,
        np.arange(len(batch)) + 1,
        np.searchsorted(side_keys, side_keys, side="right"),
    )
    pair_counts = tile_end - first_partner

    plausible_pairs = []
    for start, stop in split_ranges_by_size(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        pairs = np.stack(
            [left, expand_ranges(first_partner[start:stop], pair_counts[start:stop])]
        )
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[:, minhash.first_meet_in(band[pairs[0]], *pairs, band_keys)]
        plausible_pairs.append(pairs[:, minhash.plausible(*pairs, signatures)])
    pairs = np.concatenate(plausible_pairs, axis=1)
    partners = to_list_array(
        node[pairs[1]], np.bincount(pairs[0], minlength=len(batch))
    )
    members = batch.select(["tile", "node", "component", "document"]).append_column(
        "partners", partners
    )
    return members.take(np.unique(pairs))


def _verify_candidate_pairs(batch: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Verify the candidate pairs in a batch of tiles, skipping pairs already connected within their tile."""
    shingle_sets = [
        shingles
        for chunk in iter_chunks([batch])
        for shingles in minhash.shingle_sets(chunk["text"])
    ]
    tile, node, component = (
        batch[name].to_numpy() for name in ("tile", "node", "component")
    )
    partners = batch["partners"].to_numpy(zero_copy_only=False)
    edges = []
    for start, stop in pairwise(
        [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(batch)]
    ):
        labels = component[start:stop].copy()
        for i, candidates in enumerate(partners[start:stop]):
            candidate_indices = np.searchsorted(node[start:stop], candidates)
            candidate_indices = candidate_indices[
                labels[candidate_indices] != labels[i]
            ]
            if len(candidate_indices):
                is_similar = minhash.confirm(
                    shingle_sets[start + i],
                    [shingle_sets[start + j] for j in candidate_indices],
                )
                merged_labels = np.unique(labels[candidate_indices[is_similar]])
                edges += [(labels[i], label) for label in merged_labels]
                labels[np.isin(labels, merged_labels)] = labels[i]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "peer"]
    )
