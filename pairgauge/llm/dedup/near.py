"""Near-duplicate clustering using Order MinHash buckets and banded alignment.

Every pair that shares a bucket is aligned, pruned by an exact bound, or connected transitively.
Document pairs are never materialized:

1. Documents with identical words are represented by the one with the smallest id.
2. Documents that share buckets are grouped by a blocking key (``home``), and each group is split
   into task-sized *blocks*. The group's most representative document (``centre``) is replicated to
   every block, and each block is clustered locally. This merges a cluster of any size in linear time.
3. A bucket is *unresolved* if it spans multiple clusters and blocks. A document is pruned from it if
   too many of its shingles occur in no other cluster, as when texts only share a long passage.
4. The remaining documents are blocked again. If there are many blocks, each is first compared with
   one block from each of its buckets, which merges clusters split across groups in linear time.
5. Two blocks are compared if they share an unresolved bucket and are not all one cluster. Only this
   step is quadratic, in the number of texts that fall just short of the similarity threshold.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.llm.common.rows import (
    join_results,
    disable_broadcast,
    select_with_id,
    deduplicate_by_id,
    valid_utf8_text,
    settle,
)
from pairgauge.llm.common.shared_keys import process_shared_keys
from pairgauge.llm.dedup.likeness import (
    ROUNDING_TOLERANCE,
    SKETCH_SCHEMA,
    NearDuplicateMatcher,
)
from pairgauge.operators.components import connected_components
from pairgauge.operators.skew import lookup_join
from pairgauge.session import shuffle_partitions

# When sizing blocks, a document's weight is 1 + n_shingles / SHINGLES_PER_PLACE.
SHINGLES_PER_PLACE = 1024
SMALL_BLOCK_SIZE = 64
# Up to this many blocks, comparing all block pairs is cheaper than a preliminary merge pass.
FEW_BLOCKS = 64
ASSIGNMENT_SCHEMA = (
    "doc_id long, n_shingles long, keys array<long>, centre long, load double, block long, "
    "class_id long"
)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest document id with the same words."""
    groups = sketches.groupBy("fingerprint").agg(
        *alias_columns(original=F.min("doc_id"), size=count("*"))
    )
    fingerprints = sketches.select("doc_id", "fingerprint")
    members = lookup_join(
        fingerprints, settle(groups.filter("size > 1")), ["fingerprint"]
    )
    return members.filter("doc_id != original").select("doc_id", "original")


def _explode_bucket_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", explode("keys")).drop("keys")


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another document.

    ``keys`` lists the shared buckets, ``home`` is the smallest document id in those buckets, and
    ``company`` is the sum of their sizes.
    """
    entries = _explode_bucket_keys(sketches.drop("fingerprint"))
    buckets = entries.groupBy("key").agg(
        *alias_columns(first=F.min("doc_id"), size=count("*"))
    )
    shared = lookup_join(entries, settle(buckets.filter("size > 1")), ["key"])
    return shared.groupBy("doc_id", "n_shingles").agg(
        *alias_columns(
            keys=collect_list("key"), home=F.min("first"), company=F.sum("size")
        )
    )


def _assign_slices(
    rows: DataFrame, group_cols: Sequence[str], block_size: int, **extra_aggs
) -> DataFrame:
    """Hash each row to a ``slice`` of its group, and add the group's ``n_slices`` and ``load``.

    Slices are smaller than ``block_size`` when needed to balance rows across tasks.
    """
    rows_per_partition = rows.count() // shuffle_partitions(rows.sparkSession)
    block_size = min(block_size, max(rows_per_partition, SMALL_BLOCK_SIZE))
    load = count("*") + F.sum("n_shingles") / SHINGLES_PER_PLACE
    n_slices = least(ceil(load / block_size), count("*"))
    groups = rows.groupBy(*group_cols).agg(
        *alias_columns(load=load, n_slices=n_slices, **extra_aggs)
    )
    with_stats = lookup_join(rows, settle(groups), group_cols)
    return with_stats.withColumn("slice", pmod(xxhash64("doc_id"), col("n_slices")))


def _cluster_block(likeness: NearDuplicateMatcher, block: pa.Table) -> pa.Table:
    """Cluster the documents in one block.

    The cluster containing the centre takes its id, so that label is consistent across blocks.
    Other clusters take their smallest document id.
    """
    docs = block.sort_by(
        [("is_centre", "descending"), ("doc_id", "ascending")]
    ).combine_chunks()
    root_indices = likeness.merge_classes(docs.to_batches()[0], np.arange(len(docs)))
    assignments = docs.select(
        ["doc_id", "n_shingles", "keys", "centre", "load", "block"]
    )
    return assignments.append_column(
        "class_id", docs["doc_id"].take(root_indices)
    ).filter(docs["is_own"])


def _cluster_within_blocks(
    candidates: DataFrame, likeness: NearDuplicateMatcher, block_size: int
) -> DataFrame:
    """Assign each candidate a ``block`` and a ``class_id`` from comparisons within that block."""
    centre = max_by("doc_id", struct("company", -col("doc_id")))
    sliced = _assign_slices(candidates, ["home"], block_size, centre=centre)
    is_centre = col("doc_id") == col("centre")
    all_slices = sequence(lit(0).cast("long"), col("n_slices") - 1)
    target_slice = explode(when(is_centre, all_slices).otherwise(array("slice")))
    blocked = sliced.withColumn("visited", target_slice).withColumns(
        {
            "block": xxhash64("home", "visited"),
            "is_centre": is_centre,
            "is_own": col("visited") == col("slice"),
        }
    )
    # Blocks are small but CPU-intensive, so repartition explicitly to prevent AQE coalescing.
    repartitioned = blocked.repartition(
        shuffle_partitions(blocked.sparkSession), "block"
    )
    return repartitioned.groupBy("block").applyInArrow(
        lambda block: _cluster_block(likeness, block), ASSIGNMENT_SCHEMA
    )


def _get_unresolved_entries(assignments: DataFrame) -> DataFrame:
    """Return the entries of unresolved buckets, each with its bucket's ``main_class``."""
    entries = _explode_bucket_keys(assignments)
    is_unresolved = (F.min("class_id") != F.max("class_id")) & (
        F.min("block") != F.max("block")
    )
    main_class = max_by("centre", struct("load", "centre"))
    buckets = entries.groupBy("key").agg(
        *alias_columns(is_open=is_unresolved, main_class=main_class)
    )
    return lookup_join(
        entries, settle(buckets.filter("is_open").drop("is_open")), ["key"]
    )


def _count_by_document(_: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(doc_ids, return_counts=True)), ["doc_id", "n_shared"]
    )


def _filter_by_shared_shingles(
    candidates: DataFrame, n_shingles: int, likeness: NearDuplicateMatcher
) -> DataFrame:
    """Keep documents that share enough shingles with other clusters for a match to be possible."""
    partial_counts = process_shared_keys(
        candidates.select("doc_id", "class_id", "text"),
        likeness.shingle_records,
        _count_by_document,
        "doc_id long, n_shared long",
        n_shingles,
    )
    counts = partial_counts.groupBy("doc_id").agg(F.sum("n_shared").alias("n_shared"))
    min_shared = col("n_shingles") * likeness.threshold - ROUNDING_TOLERANCE
    return (
        candidates.join(counts, "doc_id")
        .filter(col("n_shared") >= min_shared)
        .drop("n_shared")
    )


def _find_block_pairs(blocked: DataFrame, one_host: bool) -> DataFrame:
    """Return the block pairs (``first``, ``second``) that may contain an undiscovered match.

    With ``one_host``, each bucket's blocks are paired with only one block from that bucket.
    """
    is_other = bool_or(col("class_id") != col("main_class"))
    entries = _get_unresolved_entries(blocked.drop("text"))
    bucket_blocks = settle(
        entries.groupBy("key", "new_block").agg(is_other.alias("is_other"))
    )
    other_blocks = bucket_blocks.filter("is_other").select(
        "key", col("new_block").alias("other")
    )
    if one_host:
        other_blocks = other_blocks.groupBy("key").agg(F.min("other").alias("other"))
    pair_cols = alias_columns(
        first=least("new_block", "other"), second=greatest("new_block", "other")
    )
    return (
        lookup_join(bucket_blocks, other_blocks, ["key"]).select(*pair_cols).distinct()
    )


def _find_links_between_blocks(
    likeness: NearDuplicateMatcher, blocks: pa.Table
) -> pa.Table:
    """Return edges between matching clusters across two blocks or within a single block."""
    sides = sorted((members.values for members in blocks["members"]), key=len)
    docs = pa.RecordBatch.from_struct_array(pa.concat_arrays(sides))
    old_labels = docs["class_id"].to_numpy()
    new_labels = likeness.merge_classes(
        docs, old_labels, len(sides[0]) if sides[1:] else None
    )
    edges = np.unique(
        np.column_stack([old_labels, new_labels])[old_labels != new_labels], axis=0
    )
    return pa.table({"class_id": edges[:, 0], "joined": edges[:, 1]})


def _find_cluster_merges(
    candidates: DataFrame,
    likeness: NearDuplicateMatcher,
    block_size: int,
    one_host: bool = False,
) -> DataFrame:
    """Compare block pairs and map each linked ``class_id`` to its connected ``component``."""
    flagged = candidates.drop("load").withColumn(
        "is_main", col("class_id") == col("centre")
    )
    sliced = _assign_slices(flagged, ["centre", "is_main"], block_size)
    blocked = settle(
        sliced.withColumn("new_block", xxhash64("centre", "is_main", "slice"))
    )
    members = collect_list(struct("class_id", "keys", "text"))
    blocks = blocked.groupBy("new_block").agg(members.alias("members"))
    block_id = explode(array_distinct(array("first", "second")))
    exploded_pairs = settle(_find_block_pairs(blocked, one_host)).withColumn(
        "new_block", block_id
    )
    grouped_pairs = lookup_join(
        exploded_pairs, disable_broadcast(blocks), ["new_block"]
    ).groupBy("first", "second")
    edges = grouped_pairs.applyInArrow(
        lambda pair: _find_links_between_blocks(likeness, pair),
        "class_id long, joined long",
    )
    return connected_components(edges).toDF("class_id", "component")


def _apply_cluster_merges(rows: DataFrame, joined: DataFrame) -> DataFrame:
    merged = lookup_join(rows, joined, ["class_id"], "left")
    return merged.withColumn("class_id", coalesce("component", "class_id")).drop(
        "component"
    )


def _isolate_large_clusters(candidates: DataFrame, block_size: int) -> DataFrame:
    """Make each cluster that fills a block its own centre, so it gets dedicated blocks."""
    large = settle(
        candidates.groupBy("class_id").count().filter(col("count") >= block_size)
    )
    centre = when(isnotnull("count"), col("class_id")).otherwise(col("centre"))
    return (
        lookup_join(candidates, large, ["class_id"], "left")
        .withColumn("centre", centre)
        .drop("count")
    )


def _cluster_candidates(
    candidates: DataFrame, likeness: NearDuplicateMatcher, block_size: int
) -> DataFrame:
    """Return each candidate's ``class_id``, the id of an arbitrary member of its cluster."""
    assignments = settle(_cluster_within_blocks(candidates, likeness, block_size))
    clusters = assignments.select("doc_id", "class_id")
    unresolved = assignments.join(
        _get_unresolved_entries(assignments), "doc_id", "left_semi"
    )
    unresolved_docs = settle(
        unresolved.join(candidates.select("doc_id", "text"), "doc_id")
    )
    n_shingles = unresolved_docs.agg(F.sum("n_shingles")).first()[0]
    if not n_shingles:
        return clusters
    remaining = settle(
        _filter_by_shared_shingles(unresolved_docs, n_shingles, likeness)
    )
    if not (n_remaining := remaining.count()):
        return clusters
    if n_remaining > FEW_BLOCKS * block_size:
        merges = _find_cluster_merges(remaining, likeness, block_size, one_host=True)
        clusters = _apply_cluster_merges(clusters, merges)
        remaining = settle(
            _isolate_large_clusters(
                _apply_cluster_merges(remaining, merges), block_size
            )
        )
    return _apply_cluster_merges(
        clusters, _find_cluster_merges(remaining, likeness, block_size)
    )


def _assign_groups(classes: DataFrame, copies: DataFrame) -> DataFrame:
    """Assign a ``group`` to all candidates, exact duplicates and their originals."""
    originals = copies.select(col("original").alias("doc_id")).distinct()
    distinct_docs = classes.join(originals, "doc_id", "full")
    groups = settle(
        distinct_docs.select("doc_id", coalesce("class_id", "doc_id").alias("group"))
    )
    duplicate_groups = lookup_join(
        copies, groups.toDF("original", "group"), ["original"]
    )
    return groups.unionByName(duplicate_groups.drop("original"))


def group_near_copies(
    docs: DataFrame,
    likeness: NearDuplicateMatcher = NearDuplicateMatcher(),
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents that are transitively connected by near-duplicate matches.

    Adds ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` (true for the
    document with that id). Case, ASCII punctuation and spacing are ignored. A text shorter than a
    shingle only matches texts with the same words, and a text with no words only matches identical
    texts. Null text is treated as empty. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are preserved unless an output column has the same name.
    Empty input produces an empty result.

    ``block_size`` is roughly how many documents a task compares at once. It does not affect results.
    """
    docs = deduplicate_by_id(docs)
    texts = select_with_id(docs, text=valid_utf8_text())
    sketches = settle(
        texts.mapInArrow(partial(NearDuplicateMatcher.sketch, likeness), SKETCH_SCHEMA)
    )
    duplicates = settle(_find_exact_duplicates(sketches))
    distinct_sketches = settle(sketches.join(duplicates, "doc_id", "left_anti"))
    candidates = settle(texts.join(_find_candidates(distinct_sketches), "doc_id"))
    members = _assign_groups(
        _cluster_candidates(candidates, likeness, block_size), duplicates
    )
    groups = members.groupBy("group").agg(
        *alias_columns(class_id=F.min("doc_id"), class_size=count("*"))
    )
    class_id = coalesce("class_id", "doc_id")
    return join_results(
        docs, lookup_join(members, settle(groups), ["group"]).drop("group")
    ).withColumns(
        {
            "class_id": class_id,
            "class_size": coalesce("class_size", lit(1)),
            "kept": class_id == col("doc_id"),
        }
    )
