"""SentencePiece encoding using a max-plus parallel scan, and the corresponding decoding.

Long texts are split into chunks at fixed offsets, possibly mid-word. Tasks compute the chunks'
transfer matrices in parallel (see ``lattice``), a scan over these small matrices selects the piece
at each chunk boundary, and each chunk is then backtracked independently. A shorter text is a single
chunk with known start and end states, so it skips to the last step and is never shuffled.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    get,
    length,
    sort_array,
    struct,
    substr,
    zeroifnull,
)

from pairgauge.llm.common.arrays import split_batches, split_text_arrays
from pairgauge.llm.common.rows import (
    join_results,
    select_with_id,
    deduplicate_by_id,
    valid_utf8_text,
    settle,
    text_or_empty,
)
from pairgauge.llm.tokens.lattice import Lattice, find_best_states
from pairgauge.llm.tokens.piece_model import PieceDecoder, PieceModel
from pairgauge.llm.tokens.vocabulary import LOOKUP_BYTES, WordCache

Batches = Iterator[pa.RecordBatch]

CHUNK_KEYS = ["doc_id", "number"]
CHUNK_SCHEMA = "doc_id long, number long, before string, chunk string, after string"
MATRIX_SCHEMA = (
    "doc_id long, number long, matrix array<array<double>>, juts array<long>"
)


def _split_into_chunks(serialised: bytes, size: int, batches: Batches) -> Batches:
    """Normalise each text and split it into chunks. The last chunk includes the remainder."""
    model = None
    for batch in split_batches(batches, "text", LOOKUP_BYTES):
        model = model or PieceModel(serialised)
        chunks = []
        for row in batch.to_pylist():
            text = model.normalise(row["text"])
            boundaries = [*range(0, max(len(text) - size, 0) + 1, size), len(text)]
            chunks += [
                {
                    "doc_id": row["doc_id"],
                    "number": chunk_index,
                    "before": text[max(start - model.longest, 0) : start],
                    "chunk": text[start:end],
                    "after": text[end : end + model.longest],
                }
                for chunk_index, (start, end) in enumerate(pairwise(boundaries))
            ]
        yield pa.RecordBatch.from_pylist(chunks)


def _compute_transfer_matrices(serialised: bytes, batches: Batches) -> Batches:
    transfer = None
    for batch in split_batches(batches, "chunk", LOOKUP_BYTES):
        # Cache results: chunks from a long run of one pattern are the most expensive, and recur.
        transfer = transfer or lru_cache(Lattice(PieceModel(serialised)).transfer)
        texts = zip(*(batch[name].to_pylist() for name in ("before", "chunk", "after")))
        matrices, overhangs = zip(*(transfer(*parts) for parts in texts))
        yield (
            batch.select(CHUNK_KEYS)
            .append_column("matrix", pa.array([matrix.tolist() for matrix in matrices]))
            .append_column("juts", pa.array(overhangs))
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute how far the best path's pieces extend ``into`` and ``out`` of a text's chunks."""
    chunks = chunks.sort_by("number")
    states = find_best_states(
        [np.array(matrix) for matrix in chunks["matrix"].to_pylist()]
    )
    outgoing = [
        overhangs[state] for overhangs, state in zip(chunks["juts"].to_pylist(), states)
    ]
    incoming = [0, *outgoing[:-1]]
    return (
        chunks.select(CHUNK_KEYS)
        .append_column("into", [incoming])
        .append_column("out", [outgoing])
    )


def _encode_column(
    serialised: bytes, text: Column, is_chunk: bool, check: bool = False
) -> Column:
    """Encode a raw text, or a normalised chunk aligned to piece boundaries, into ``ids``.

    If ``check`` is set, ``round_trip`` indicates whether the ids decode back to the text.
    """

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = cache = decoder = None
        for texts in split_text_arrays(arrays, LOOKUP_BYTES):
            model = model or PieceModel(serialised)
            cache = cache or WordCache(Lattice(model).encode)
            normalised = (
                texts if is_chunk else pa.array(map(model.normalise, texts.to_pylist()))
            )
            ids = cache.encode(*model.split(normalised))
            round_trip = pa.nulls(len(texts), pa.bool_())
            if check:
                decoder = decoder or PieceDecoder(model)
                round_trip = pc.equal(decoder.decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the result.
    return encode.asNondeterministic()(text)


def _encode_long_texts(
    long_docs: DataFrame, serialised: bytes, chunk_size: int
) -> DataFrame:
    raw_chunks = select_with_id(long_docs, text=valid_utf8_text()).mapInArrow(
        partial(_split_into_chunks, serialised, chunk_size), CHUNK_SCHEMA
    )
    chunks = settle(raw_chunks).repartition(*CHUNK_KEYS)
    # A text that fits in one chunk after normalisation has no boundaries to resolve.
    boundary_chunks = chunks.filter("before != '' or after != ''")
    matrices = boundary_chunks.mapInArrow(
        partial(_compute_transfer_matrices, serialised), MATRIX_SCHEMA
    )
    boundaries = matrices.groupBy("doc_id").applyInArrow(
        _resolve_chunk_boundaries, "doc_id long, number long, into long, out long"
    )
    overhang_in = zeroifnull("into")
    overhang_out = zeroifnull("out")
    aligned_text = substr(
        concat("chunk", "after"),
        overhang_in + 1,
        length("chunk") - overhang_in + overhang_out,
    )
    encoded_chunks = chunks.join(settle(boundaries), CHUNK_KEYS, "left").select(
        *CHUNK_KEYS,
        _encode_column(serialised, aligned_text, is_chunk=True)["ids"].alias("ids"),
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    return encoded_chunks.groupBy("doc_id").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )


def _collapse_unknown_runs(ids: Column, unk_id: int) -> Column:
    """Collapse consecutive unknown ids into one, including across word and chunk boundaries."""
    return F.filter(ids, lambda x, i: (x != unk_id) | ~get(ids, i - 1).eqNullSafe(x))


def encode_pieces(
    docs: DataFrame, model: bytes, chunk_size: int = 1 << 14, check: bool = False
) -> DataFrame:
    """Encode each full text with a serialised SentencePiece model and add an ``ids`` column.

    The ids match the SentencePiece library for unigram and BPE models, although ties between
    unigram paths may be broken either way. Out-of-vocabulary characters are encoded as bytes, or
    as one unknown id per run if the model has no byte fallback. Texts of at least twice
    ``chunk_size`` characters are split across tasks. Null or empty texts produce no ids. Rows with
    a null id are dropped and the rest are deduplicated by id. Other columns pass through unless an
    output column has the same name. Empty input produces an empty result.

    If ``check`` is set, ``round_trip`` indicates whether the ids decode back to the text.
    """
    piece_model = PieceModel(model)
    if chunk_size < (min_chunk_size := 2 * piece_model.longest):
        raise ValueError(
            f"chunk_size must be at least {min_chunk_size} for this model."
        )
    output_cols = ["ids", "round_trip"] if check else ["ids"]
    docs = deduplicate_by_id(docs).drop(*output_cols)
    text = valid_utf8_text()
    is_long = length(text_or_empty()) >= 2 * chunk_size
    long_docs = join_results(
        docs.filter(is_long),
        _encode_long_texts(docs.filter(is_long), model, chunk_size),
    )
    if check:
        long_docs = long_docs.withColumn(
            "round_trip", decode_pieces(col("ids"), model) == text
        )
    short_docs = docs.filter(~is_long).withColumn(
        "ids", _encode_column(model, text, False, check)
    )
    encoded = short_docs.withColumns(
        {name: col("ids")[name] for name in output_cols}
    ).unionByName(long_docs)
    if piece_model.has_bytes:
        return encoded
    return encoded.withColumn(
        "ids", _collapse_unknown_runs(col("ids"), piece_model.unknown)
    )


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Decode an array of token ids into normalised text.

    Control ids and null arrays produce no text. Null or out-of-vocabulary ids decode to the
    model's unknown symbol, and invalid UTF-8 bytes decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for id_lists in arrays:
            decoder = decoder or PieceDecoder(PieceModel(model))
            yield decoder.decode(id_lists)

    return decode(ids)
