"""Exact deduplication using composable polynomial fingerprints.

The hash of bytes b is the sum of b[i] * x**i modulo a prime, so hash(ab) = hash(a) +
x**len(a) * hash(b). Chunks of a large document are hashed in separate tasks and combined with this
identity. Fingerprints can collide, so candidate duplicates are then verified chunk by chunk.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    octet_length,
    replace,
    sort_array,
    struct,
)

from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.llm.common.arrays import (
    to_list_array,
    flatten_bytes,
    generate_odd_multipliers,
)
from pairgauge.llm.common.rows import (
    WHITESPACE,
    join_results,
    split_into_byte_chunks,
    disable_broadcast,
    select_with_id,
    deduplicate_by_id,
    settle,
    text_or_empty,
)
from pairgauge.operators.skew import lookup_join

# The three largest primes below 2**31; a product of two residues fits in a signed 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
# Up to this size, a chunk's sum cannot overflow int64 before the modulo is applied.
MAX_CHUNK_BYTES = 1 << 24
CHUNK_HASH_SCHEMA = (
    "doc_id long, n_chars int, offset int, hash array<long>, shift array<long>"
)


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def _compute_powers(primes: np.ndarray, max_exponent: int) -> np.ndarray:
    """Compute x**0 through at least x**max_exponent modulo each prime."""
    bases = (generate_odd_multipliers(len(primes)) >> 1).view(np.int64) % (
        primes - 2
    ) + 2
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] <= max_exponent:
        step = powers[:, -1] * bases % primes
        powers = np.hstack([powers, powers * step[:, None] % primes[:, None]])
    return powers


def _hash_chunks(
    primes: np.ndarray, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's hash and shift (x**length) for every prime."""
    powers = _compute_powers(primes, chunk_bytes)
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        sums = [
            powers[:, : len(chunk)] @ chunk for chunk in np.split(data, offsets[1:-1])
        ]
        row_offsets = np.arange(len(batch) + 1) * len(primes)
        yield (
            batch.select(["doc_id", "n_chars", "offset"])
            .append_column(
                "hash", to_list_array((np.array(sums) % primes).ravel(), row_offsets)
            )
            .append_column(
                "shift",
                to_list_array(powers[:, np.diff(offsets)].T.ravel(), row_offsets),
            )
        )


def _combine_hashes(primes: Sequence[int], left: Column, right: Column) -> Column:
    """Return the hash and shift of the concatenation of two adjacent byte ranges."""
    moduli = list(enumerate(primes))
    return build_struct(
        hash=array(
            *[(left.hash[i] + left.shift[i] * right.hash[i]) % p for i, p in moduli]
        ),
        shift=array(*[left.shift[i] * right.shift[i] % p for i, p in moduli]),
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    normalized = remove_whitespace(col("text")).cast("binary")
    return split_into_byte_chunks(
        texts.withColumn("data", normalized).drop("text"), chunk_bytes
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute each document's ``n_chars`` and ``fingerprint``, independent of the chunk size."""
    texts = select_with_id(docs, text=text_or_empty(), n_chars=length(text_or_empty()))
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    hashed = (
        _split_into_chunks(texts.filter(~is_large), chunk_bytes)
        .unionByName(large_doc_chunks)
        .mapInArrow(
            partial(_hash_chunks, np.array(primes), chunk_bytes), CHUNK_HASH_SCHEMA
        )
    )
    sorted_hashes = sort_array(collect_list(struct("offset", "hash", "shift")))
    identity = build_struct(hash=[0] * len(primes), shift=[1] * len(primes)).cast(
        "struct<hash: array<long>, shift: array<long>>"
    )
    fingerprint = aggregate(
        sorted_hashes,
        identity,
        lambda left, right: _combine_hashes(primes, left, right),
    )
    return hashed.groupBy("doc_id", "n_chars").agg(fingerprint.alias("fingerprint"))


def _find_candidate_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, each with its unverified ``keep_id``."""
    keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
    groups = fingerprints.groupBy("fingerprint").agg(
        *alias_columns(keep_id=keep_id, size=count("*"))
    )
    return lookup_join(
        fingerprints, settle(groups.filter("size > 1").drop("size")), ["fingerprint"]
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ids of candidates that differ from their ``keep_id`` document in any chunk."""
    candidate_ids = disable_broadcast(candidates.select("doc_id", "keep_id"))
    texts = select_with_id(docs, text=text_or_empty()).join(candidate_ids, "doc_id")
    # A one-byte overlap shows whether a text continues, so a strict prefix differs in its last chunk.
    normalized = texts.withColumn("data", remove_whitespace(col("text")).cast("binary"))
    chunks = settle(
        split_into_byte_chunks(normalized.drop("text"), chunk_bytes, overlap=1)
    )
    is_canonical = col("doc_id") == col("keep_id")
    originals = chunks.filter(is_canonical).select(
        "keep_id", "offset", col("data").alias("original")
    )
    chunk_pairs = lookup_join(
        chunks.filter(~is_canonical), originals, ["keep_id", "offset"]
    )
    return (
        chunk_pairs.filter(col("data") != col("original")).select("doc_id").distinct()
    )


def _find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Return verified ``keep_id`` assignments, regrouping hash collisions until none remain."""
    pending = settle(compute_fingerprints(docs, chunk_bytes, primes))
    verified = []
    while True:
        candidates = settle(_find_candidate_duplicates(pending))
        collisions = settle(_find_hash_collisions(docs, candidates, chunk_bytes))
        verified.append(
            candidates.select("doc_id", "keep_id").join(
                collisions, "doc_id", "left_anti"
            )
        )
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, verified)
        pending = candidates.drop("keep_id").join(collisions, "doc_id", "left_semi")


def group_exact_copies(
    docs: DataFrame, chunk_bytes: int = 1 << 16, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII whitespace.

    Adds ``keep_id`` (the group's document with the most code points, ties broken by smallest id),
    ``group_size`` and ``kept``. Null, empty and blank texts form one group. Rows with a null id are
    dropped and the rest are deduplicated by id. Other columns are preserved unless an output column
    has the same name. Empty input produces an empty result.

    The result is exact for any ``primes`` from 3 to 2**31; smaller or fewer primes only cost more
    comparisons. Groups of any size are verified across tasks, ``chunk_bytes`` at a time.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {MAX_CHUNK_BYTES}.")
    docs = deduplicate_by_id(docs)
    members = _find_exact_duplicates(docs, chunk_bytes, primes)
    sizes = settle(members.groupBy("keep_id").agg(count("*").alias("group_size")))
    keep_id = coalesce("keep_id", "doc_id")
    return join_results(docs, lookup_join(members, sizes, ["keep_id"])).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id == col("doc_id"),
        }
    )
