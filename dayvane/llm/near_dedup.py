"""Group near-duplicate documents with an inverted index join on MinHash signature coordinates.

Documents are indexed by the coordinate-value pairs in their prefixes. Within a posting list, pairs
with enough collisions across their signatures become candidates, which are verified against their
full shingle sets. A list may hold a third of the corpus, so its pairs are never expanded into rows:

1. Documents with identical shingle sets are indexed once.
2. Each document is compared with a few neighbours in each list, and its two best candidates are
   verified. This connects a near-duplicate group of any size with a linear number of edges.
3. A second pass over the lists skips pairs that are already connected. The remaining pairs are
   compared exhaustively, in tiles of bounded size, so no edge between two groups is missed.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    nvl,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from dayvane.llm import documents
from dayvane.llm.arrays import (
    lengths_to_offsets,
    split_by_budget,
    concat_ranges,
    run_offsets,
)
from dayvane.llm.minhash import (
    SimilarityConfig,
    pairwise_intersection_sizes,
    profile_documents,
    shingle_sets,
)
from dayvane.llm.texts import Texts, iter_chunks
from dayvane.operators.components import (
    connected_components,
    local_connected_components,
)
from dayvane.operators.lookup import Lookup
from dayvane.sources.scratch import releasing_shuffles

NEIGHBOURS = 4
POSTINGS_PER_PART = 512
SHINGLES_PER_MEETING = 1 << 19

_PAIR_BATCH_SIZE = 1 << 14


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their shingle sets meet or exceed the ``similarity`` threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null text or text without words has an empty set and no edges. Text shorter than a shingle
    produces one shingle, and long text is not truncated. Rows with the same id are all returned,
    in the same component. A row with a null id has no edges and a null component, and is kept.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(documents.doc_id(), documents.text())
    with releasing_shuffles(docs.sparkSession):
        profiles = profile_documents(texts, similarity)
        unique_profiles, duplicate_edges = _deduplicate_shingle_sets(
            profiles.filter("size(tokens) > 0").dropna()
        )

        neighbour_edges = _verify_candidates(
            _best_candidate_neighbours(unique_profiles, similarity), texts, similarity
        )
        groups = Lookup(
            connected_components(neighbour_edges).toDF("doc_id", "group"), ["doc_id"]
        )
        grouped = groups.join_to(unique_profiles, "left").withColumn(
            "group", nvl("group", "doc_id")
        )
        cross_group_edges = _verify_candidates(
            _cross_group_candidates(grouped, similarity), texts, similarity
        )
        labels = _min_component_ids(
            duplicate_edges.union(groups.rows).union(cross_group_edges)
        )
    return labels.join_to(profiles.select("doc_id", "n_shingles"), "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(smallest, doc_id) AS component_id",
        "nvl(smallest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates`, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    status_counts = (
        group_near_duplicates(docs, similarity)
        .groupBy(documents.id_key(), "kept")
        .count()
    )
    duplicate_ids = Lookup(
        status_counts.filter("NOT kept OR count > 1").drop("count"), ["id_key"]
    )
    rows = documents.wrap_in_struct(docs, *documents.document_key_columns())
    deduplicated = duplicate_ids.join_to(rows, "left_anti").select("row")
    if not duplicate_ids.rows.filter("kept").isEmpty():
        repeated_rows = duplicate_ids.join_to(rows).filter("kept")
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(documents.DOCUMENT_KEY).select("row")
        )
    return deduplicated.select("row.*")


def _deduplicate_shingle_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with the smallest id per shingle set, and edges from their duplicates."""
    digest_counts = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = Lookup(digest_counts.filter("n > 1").drop("n"), ["digest"]).join_to(
        profiles, "left"
    )
    duplicate_edges = joined.filter("doc_id != first").selectExpr(
        "doc_id AS a", "first AS b"
    )
    return joined.filter("doc_id = nvl(first, doc_id)"), duplicate_edges


def _min_component_ids(edges: DataFrame) -> Lookup:
    nodes = connected_components(edges).withColumnRenamed("node", "doc_id")
    min_ids = nodes.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return Lookup(
        Lookup(min_ids, ["component"]).join_to(nodes).drop("component"), ["doc_id"]
    )


def _count_collisions(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    matches = sketches.take(left, axis=0) == sketches.take(right, axis=0)
    return matches.view(np.uint8).sum(axis=1, dtype=np.uint16)


def _sketch_matrix(postings: pa.RecordBatch) -> np.ndarray:
    return Texts.of(postings["sketch"]).data.reshape(len(postings), -1)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = run_offsets(keys)[-2]
        if last_run_start or pending and pending[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _best_candidate_neighbours(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with its best lower-id and higher-id neighbour, as ``members`` arrays."""
    min_collisions = similarity.min_collisions

    def compare_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in batches:
            tokens = postings["token"].to_numpy()
            ids = postings["doc_id"].to_numpy()
            sketches = _sketch_matrix(postings)
            max_collisions, best_ids = np.zeros((2, len(ids), 2), np.int64)
            for gap in range(1, NEIGHBOURS + 1):
                left = np.flatnonzero(
                    (tokens[gap:] == tokens[:-gap]) & (ids[gap:] != ids[:-gap])
                )
                collisions = _count_collisions(sketches, left, left + gap)
                for source, target in ((left, left + gap), (left + gap, left)):
                    side = (ids[target] > ids[source]).astype(np.int64)
                    is_better = collisions > max_collisions[source, side]
                    to_update = source[is_better], side[is_better]
                    max_collisions[to_update], best_ids[to_update] = (
                        collisions[is_better],
                        ids[target[is_better]],
                    )
            matches = np.nonzero(max_collisions >= min_collisions)
            yield pa.record_batch(
                {
                    "doc_id": ids[matches[0]],
                    "partner": best_ids[matches],
                    "collisions": max_collisions[matches],
                }
            )

    postings = profiles.select("doc_id", "sketch", explode("tokens").alias("token"))
    sort_keys = ["token", xxhash64("token", "doc_id")]
    sorted_postings = postings.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    candidates = sorted_postings.mapInArrow(
        compare_neighbours, "doc_id long, partner long, collisions long"
    )
    best_neighbour = max_by("partner", "collisions").alias("partner")
    best_pairs = candidates.groupBy("doc_id", col("partner") > col("doc_id")).agg(
        best_neighbour
    )
    return best_pairs.select(sort_array(array("doc_id", "partner")).alias("members"))


def _tile_postings(profiles: DataFrame) -> DataFrame:
    """Split posting lists that span multiple groups into tiles covering all unconnected pairs.

    A list's largest group and its remaining members are hashed into separate parts. A ``tile``
    pairs two parts, or one part with itself, but never takes both from the largest group.
    """
    postings = profiles.select(
        "*", posexplode("tokens").alias("rank", "token")
    ).selectExpr(
        "token",
        "doc_id",
        "group",
        "n_shingles",
        "sketch",
        "slice(tokens, 1, rank) AS rarer",
    )
    group_sizes = postings.groupBy("token", "group").count().groupBy("token")
    list_stats = group_sizes.agg(
        F.max(struct("count", "group")).alias("top"), F.sum("count").alias("total")
    )
    multi_group_lists = list_stats.filter("total > top.count").selectExpr(
        "token",
        "top.group AS largest",
        f"ceil(top.count / {POSTINGS_PER_PART}) AS n_inner",
        f"ceil((total - top.count) / {POSTINGS_PER_PART}) AS n_outer",
    )
    inner_part = "n_outer + pmod(hash(doc_id), n_inner)"
    outer_part = "pmod(hash(doc_id), n_outer)"
    multi_group_postings = Lookup(multi_group_lists, ["token"]).join_to(postings)
    replicated = multi_group_postings.selectExpr(
        *postings.columns,
        f"if(group = largest, {inner_part}, {outer_part}) AS part",
        "explode(sequence(0, n_outer + if(group = largest, 0, n_inner) - 1)) AS other",
    )
    tile = xxhash64("token", least("part", "other"), greatest("part", "other"))
    tiled = replicated.withColumn("tile", tile).drop("token")
    return tiled.repartition("tile").sortWithinPartitions("tile", "group")


def _cross_group_candidates(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``members`` arrays of document ids that cover every cross-group candidate pair."""
    min_collisions = similarity.min_collisions

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _rebatch_by_key(batches, "tile"):
            tile_offsets = run_offsets(postings["tile"].to_numpy())
            left, right = _find_candidate_pairs(postings, tile_offsets, min_collisions)
            pair_offsets = np.searchsorted(left, tile_offsets)
            candidate_batches = []
            for tile in np.flatnonzero(np.diff(pair_offsets)):
                (start, end), pair_slice = tile_offsets[tile : tile + 2], slice(
                    *pair_offsets[tile : tile + 2]
                )
                candidate_batches += _batch_candidates(
                    postings[start:end],
                    left[pair_slice] - start,
                    right[pair_slice] - start,
                )
            yield pa.record_batch(
                {"members": pa.array(candidate_batches, pa.list_(pa.int64()))}
            )

    return _tile_postings(profiles).mapInArrow(find_candidates, "members array<long>")


def _find_candidate_pairs(
    postings: pa.RecordBatch, tile_offsets: np.ndarray, min_collisions: int
) -> np.ndarray:
    """Return the left and right row indices of each tile's pairs that reach ``min_collisions``."""
    groups, parts, other_parts = (
        postings[name].to_numpy() for name in ("group", "part", "other")
    )
    # A tile is sorted by group, so each posting skips the rest of its own group in one step.
    runs = run_offsets(groups)
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    group_ends = np.minimum(np.repeat(runs[1:], np.diff(runs)), tile_ends)
    sketches = _sketch_matrix(postings)
    n_pairs = tile_ends - group_ends
    candidates = []
    for start, end in split_by_budget(n_pairs, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, end), n_pairs[start:end])
        right = concat_ranges(group_ends[start:end], n_pairs[start:end])
        pairs = np.stack([left, right], dtype=np.int32).compress(
            parts[right] == other_parts[left], 1
        )
        candidates.append(
            pairs.compress(
                _count_collisions(sketches, *pairs) >= min_collisions, axis=1
            )
        )
    return np.concatenate(candidates, axis=1)


def _batch_candidates(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate ids whose shingle sets fit in memory.

    Pairs that share a rarer token are skipped, because that token's posting list covers them.
    """
    rarer_tokens = tile["rarer"]
    ids = tile["doc_id"].to_numpy()
    rarer_overlap = pairwise_intersection_sizes(
        rarer_tokens.flatten().to_numpy(),
        lengths_to_offsets(rarer_tokens.value_lengths().to_numpy()),
    )
    needs_verification = np.zeros(rarer_overlap.shape, bool)
    needs_verification[left, right] = rarer_overlap[left, right] == 0
    row_ranges = split_by_budget(
        tile["n_shingles"].to_numpy(), SHINGLES_PER_MEETING // 2
    )
    for left_slice, right_slice in combinations_with_replacement(
        [slice(*bounds) for bounds in row_ranges], 2
    ):
        if (pairs := needs_verification[left_slice, right_slice]).any():
            yield np.union1d(
                ids[left_slice][pairs.any(axis=1)], ids[right_slice][pairs.any(axis=0)]
            )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting the ``members`` of each row that match on full sets."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_key(iter_chunks(batches), "meeting"):
            shingles, offsets = shingle_sets(rows["text"], similarity.shingle_words)
            edges = []
            for start, end in pairwise(
                run_offsets(rows["meeting"].to_numpy()).tolist()
            ):
                set_offsets = offsets[start : end + 1]
                intersection_sizes = pairwise_intersection_sizes(
                    shingles[set_offsets[0] : set_offsets[-1]], set_offsets
                )
                sizes = np.diff(set_offsets)
                union_sizes = np.maximum(sizes[:, None] + sizes - intersection_sizes, 1)
                edges.append(
                    start
                    + np.argwhere(
                        100 * intersection_sizes >= similarity.percent * union_sizes
                    )
                )
            ids = rows["doc_id"].to_numpy()
            root_ids = ids[
                local_connected_components(len(ids), *np.concatenate(edges).T)
            ]
            yield pa.record_batch(
                {"a": ids[root_ids != ids], "b": root_ids[root_ids != ids]}
            )

    candidate_ids = candidates.distinct().selectExpr(
        "xxhash64(members) AS meeting", "explode(members) AS doc_id"
    )
    candidate_texts = (
        Lookup(candidate_ids, ["doc_id"])
        .join_to(texts)
        .repartition("meeting")
        .distinct()
    )
    return candidate_texts.sortWithinPartitions("meeting").mapInArrow(
        build_edges, "a long, b long"
    )
