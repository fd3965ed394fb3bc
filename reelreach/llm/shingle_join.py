"""Exact Jaccard similarity join of documents on their word shingles.

Identical texts are first collapsed into equivalence classes. `segment_index` generates candidates among the
distinct texts, which are then verified on their words rather than on hashes. Candidate pairs are never
materialised: texts that match the same leader in the index form a group (the ``family`` column), and groups
whose probes match each other are compared in `tiles`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from reelreach.llm.arrays import run_indices, sorted_unique_per_text, sliding_windows
from reelreach.llm.frames import unique_column_name, checkpoint_and_release
from reelreach.llm.segment_index import (
    build_index,
    text_fingerprint,
    select_cheapest_probes,
    shingle_set_summary,
    count_shared_segments,
)
from reelreach.llm.segments import SimilarityConfig
from reelreach.llm.tiles import (
    min_per_component,
    find_local_roots,
    map_tiles,
    get_tile_sides,
)
from reelreach.operators.joins import allow_skew_split

# Approximate target shingle count and maximum text count for each block of a tile.
_PART_SHINGLES, _PART_TEXTS = 2**18, 2**9
_COLUMNS_PER_PRODUCT = 2**12


class _Candidates(NamedTuple):
    # doc_id, digest and n_shingles of every input row.
    rows: DataFrame
    # digest, first_id and n_shingles of every distinct text.
    classes: DataFrame
    # node, identity, weight and text of the distinct texts that may have a match.
    texts: DataFrame
    index: DataFrame
    probes: DataFrame
    # node, weight and leader of the texts that have a candidate match in the index.
    followers: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component by its smallest id.

    The threshold is inclusive, and texts are compared in full regardless of length. A text that is null or has no
    words forms a singleton component. Clustering depends only on the text, so duplicate and null ids are safe;
    ``component_id`` is null if every id in the component is null. Other columns are ignored.
    """
    clustered = _find_representatives(_find_candidates(docs, config), config)
    return clustered.select(
        "doc_id", "n_shingles", col("first.id").alias("component_id")
    )


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each `cluster_near_duplicates` component, preserving all columns."""
    representative_keys = (
        _find_representatives(_find_candidates(docs, config), config)
        .select("first")
        .distinct()
    )
    return _select_one_row_per_key(
        docs, checkpoint_and_release(representative_keys, "representatives")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from documents to equivalence classes.

    Pairs have columns ``class_id, other_id, shared, union``, and the mapping has ``doc_id, class_id``. A class of
    identical texts is labelled by its smallest id, and ``class_id`` is the smaller id of a pair.
    n mutually similar texts produce about n**2 / 2 pairs; `cluster_near_duplicates` avoids materialising them.
    """
    candidates = _find_candidates(docs, config)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        intersection, union = _pairwise_overlaps(tile["text"], config.words)
        left, right, pair_mask = get_tile_sides(tile)
        left_idx, right_idx = np.nonzero(
            (100 * intersection >= config.percent * union)[np.ix_(left, right)]
            & pair_mask
        )
        pair_idx = left[left_idx], right[right_idx]
        ids = {
            "left": tile["id"].take(pair_idx[0]),
            "right": tile["id"].take(pair_idx[1]),
        }
        return pa.table(
            {**ids, "shared": intersection[pair_idx], "union": union[pair_idx]}
        )

    members = _build_comparison_cells(
        candidates, candidates.followers.withColumn("connected", lit(False))
    )
    payload = candidates.texts.select(
        "node", col("identity.id").cast("long").alias("id"), "text"
    )
    pairs = map_tiles(
        members,
        payload,
        _PART_SHINGLES,
        find_tile_pairs,
        "left long, right long, shared long, union long",
    )
    sorted_ids = array_sort(array("left", "right"))
    class_id = (
        when(col("n_shingles") > 0, col("first_id"))
        .otherwise(col("doc_id"))
        .alias("class_id")
    )
    membership = candidates.rows.join(
        candidates.classes.drop("n_shingles"), "digest"
    ).select("doc_id", class_id)
    return (
        pairs.select(
            sorted_ids[0].alias("class_id"),
            sorted_ids[1].alias("other_id"),
            "shared",
            "union",
        ),
        membership,
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _row_key(doc_id: str, digest: Column) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids by text. It sorts by id, nulls last."""
    return struct(
        isnull(doc_id).alias("unnamed"), col(doc_id).alias("id"), digest.alias("digest")
    )


def _select_one_row_per_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Select one row of ``docs`` for each of the distinct ``row_keys``, shuffling the documents only once."""
    key_col = unique_column_name(docs, "identity")
    deduplicated = docs.withColumn(
        key_col, _row_key("doc_id", _text_digest())
    ).dropDuplicates([key_col])
    return deduplicated.join(row_keys.toDF(key_col), key_col).drop(key_col)


def _find_candidates(docs: DataFrame, config: SimilarityConfig) -> _Candidates:
    docs = docs.select("doc_id", "text")
    text = col("text")
    summary_cols = [
        _text_digest().alias("digest"),
        text_fingerprint(text).alias("key"),
        shingle_set_summary(text, config).alias("set"),
    ]
    summaries = checkpoint_and_release(
        docs.select("doc_id", *summary_cols).select("doc_id", "digest", "key", "set.*"),
        "sets",
    )
    classes = summaries.groupBy("digest", "key", "n_shingles", "home", "away").agg(
        F.min("doc_id").alias("first_id")
    )

    shared_counts = count_shared_segments(
        docs, config, summaries.agg(F.sum("n_shingles")).first()[0] or 0
    )
    classes = checkpoint_and_release(
        classes.join(shared_counts, "key", "left").fillna(
            0, ["shared_home", "shared_away"]
        ),
        "classes",
    )
    candidate_classes = classes.filter(
        (col("shared_home") > col("home")) | (col("shared_away") > col("away"))
    )
    texts = _select_one_row_per_key(
        docs, candidate_classes.select(_row_key("first_id", col("digest")))
    ).select(
        monotonically_increasing_id().alias("node"),
        _row_key("doc_id", _text_digest()).alias("identity"),
        # Estimate the shingle count: it is under half the byte length, and about a sixth of it for prose.
        greatest(
            ceil(octet_length(text) / 6), lit(_PART_SHINGLES // _PART_TEXTS)
        ).alias("weight"),
        "text",
    )
    texts = checkpoint_and_release(texts, "texts")

    index = build_index(texts, config)
    probes = select_cheapest_probes(index)
    leader_counts = probes.groupBy("node", "first").count()
    leaders = leader_counts.groupBy("node").agg(
        min_by("first", struct(-col("count"), "first")).alias("leader")
    )
    followers = checkpoint_and_release(
        leaders.join(texts.select("node", "weight"), "node"), "followers"
    )
    projections = summaries.select("doc_id", "digest", "n_shingles"), classes.select(
        "digest", "first_id", "n_shingles"
    )
    return _Candidates(*projections, texts, index, probes, followers)


def _find_representatives(
    candidates: _Candidates, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, n_shingles, first`` for every row, where ``first`` is the smallest row key in its component.

    The first pass compares each text with its leader and the other followers in its tile. Texts connected to the
    leader need not be compared with each other, so the work stays linear for a large cluster of near-duplicates.
    The second pass compares all remaining candidates.
    """

    def find_tile_roots(tile: pa.Table) -> pa.Table:
        intersection, union = _pairwise_overlaps(tile["text"], config.words)
        nodes = tile["node"].to_numpy()
        roots = find_local_roots(
            nodes, *np.nonzero(np.triu(100 * intersection >= config.percent * union, 1))
        )
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    def compute_roots(members: DataFrame) -> DataFrame:
        payload = candidates.texts.select("node", "text")
        return checkpoint_and_release(
            map_tiles(
                members,
                payload,
                _PART_SHINGLES,
                find_tile_roots,
                "node long, root long",
            ),
            "roots",
        )

    followers = candidates.followers
    leader_edges = followers.filter(col("node") != col("leader"))
    probe_side = leader_edges.select(
        col("leader").alias("cell"), "node", lit(True).alias("guest"), "weight"
    )
    build_side = (
        leader_edges.select("leader")
        .distinct()
        .select("leader", "leader", lit(False), lit(1))
    )
    first_pass_roots = compute_roots(
        probe_side.union(build_side).withColumn("among_hosts", lit(False))
    )

    reachable = first_pass_roots.select(
        "node", col("root").alias("leader"), lit(True).alias("reached")
    )
    is_connected = col("reached").isNotNull() | (col("node") == col("leader"))
    followers = followers.join(reachable, ["node", "leader"], "left").withColumn(
        "connected", is_connected
    )
    roots = first_pass_roots.union(
        compute_roots(_build_comparison_cells(candidates, followers))
    )

    row_keys = candidates.texts.select("node", col("identity").alias("value"))
    min_keys = (
        min_per_component(roots, row_keys)
        .join(row_keys, "node")
        .select("value.digest", "smallest")
    )
    representative = coalesce("smallest", _row_key("first_id", col("digest"))).alias(
        "first"
    )
    representative_keys = allow_skew_split(
        candidates.classes.join(min_keys, "digest", "left").select(
            "digest", representative
        )
    )
    representative = when(col("n_shingles") > 0, col("first")).otherwise(
        _row_key("doc_id", col("digest"))
    )
    return candidates.rows.join(representative_keys, "digest").select(
        "doc_id", "n_shingles", representative.alias("first")
    )


def _build_comparison_cells(candidates: _Candidates, followers: DataFrame) -> DataFrame:
    """Build the `map_tiles` cells that cover all candidate pairs not yet known to be connected.

    Followers are grouped by leader and by whether they are ``connected`` to it. Each text's probes find all its
    matches, so two groups can contain a matching pair only if each finds the other. The larger is the build side.
    """
    members = checkpoint_and_release(
        followers.select(
            "node", "weight", struct("leader", "connected").alias("family")
        ),
        "families",
    )

    def get_group_postings(postings: DataFrame, group_col: str) -> DataFrame:
        return (
            postings.join(members, "node")
            .select("signature", "deleted", col("family").alias(group_col))
            .distinct()
        )

    probe_hits = get_group_postings(candidates.probes, "family").join(
        get_group_postings(candidates.index, "other"), ["signature", "deleted"]
    )
    group_pairs = (
        probe_hits.filter(col("family") != col("other"))
        .select("family", "other")
        .distinct()
    )
    group_sizes = members.groupBy("family").agg(
        F.sum("weight").alias("size"), count("*").alias("texts")
    )
    by_size = struct("size", "family")
    cross_group_cells = (
        group_pairs.join(allow_skew_split(group_sizes), "family")
        .groupBy(least("family", "other"), greatest("family", "other"))
        .agg(
            max_by("family", by_size).alias("cell"),
            min_by("family", by_size).alias("visitor"),
        )
        .filter(col("cell") != col("visitor"))
        .select("cell", explode(array("cell", "visitor")).alias("family"))
    )
    self_join_cells = group_sizes.filter(
        ~col("family.connected") & (col("texts") > 1)
    ).select("family", "family")
    cell_members = checkpoint_and_release(
        cross_group_cells.union(self_join_cells).distinct(), "visits"
    ).join(members, "family")
    flag_cols = {
        "guest": col("family") != col("cell"),
        "among_hosts": ~col("cell.connected"),
    }
    return cell_members.withColumns(flag_cols).drop("family")


def _pairwise_overlaps(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return square matrices of the pairwise intersection and union sizes of a tile's shingle sets."""
    word_lists = [
        text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    encoded_words = (
        pa.array(word_lists, pa.list_(pa.binary())).flatten().dictionary_encode()
    )
    word_ids = encoded_words.indices.to_numpy().astype(np.int64) + 1
    (shingles, *shifted_word_ids), counts = sliding_windows(
        word_ids, np.array([len(words) for words in word_lists]), width
    )
    for next_word_ids in shifted_word_ids:
        shingles = np.unique(
            shingles * (len(encoded_words.dictionary) + 1) + next_word_ids,
            return_inverse=True,
        )[1]
    shingles, set_sizes = sorted_unique_per_text(shingles, counts)

    is_shared = np.bincount(shingles) > 1
    text_idx = run_indices(set_sizes)[is_shared[shingles]]
    column_idx = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersection = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
        in_chunk = (start <= column_idx) & (column_idx < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(set_sizes), column_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[text_idx[in_chunk], column_idx[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection, set_sizes[:, None] + set_sizes - intersection
