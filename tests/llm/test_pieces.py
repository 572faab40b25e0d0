"""Tests comparing the max-plus scan tokenizer with the reference SentencePiece library."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pairgauge.llm.tokens.lattice import find_best_states
from pairgauge.llm.tokens.pieces import decode_pieces, encode_pieces
from pairgauge.llm.tokens.vocabulary import read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text


def bpe_model() -> bytes:
    return read_tokenizer_file("piece_bpe_32k.model")


def bpe_model_without_bytes() -> bytes:
    model = sentencepiece_model_pb2.ModelProto.FromString(bpe_model())
    piece_types = [piece.type for piece in model.pieces]
    first_byte_id = piece_types.index(model.SentencePiece.BYTE)
    del model.pieces[first_byte_id : first_byte_id + 256]
    model.trainer_spec.byte_fallback = False
    return model.SerializeToString()


def unigram_model(byte_fallback: bool = True) -> bytes:
    """Build a serialized unigram model over a three-letter alphabet with synthetic scores."""
    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(2)
    piece_types = model.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    ngrams = [
        "".join(chars) for size in (1, 2, 3, 4) for chars in product("abc", repeat=size)
    ]
    for piece in ["▁", "▁a", "▁bc", *ngrams]:
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    return model.SerializeToString()


def test_scan_finds_highest_scoring_state_sequence():
    rng = np.random.default_rng(6)
    sizes = [1, 3, 2, 4, 3, 1, 3, 2]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states) -> float:
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, (0, *states), states))

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes[1:])), key=score_path
    )


@pytest.mark.parametrize("chunk_size", [37, 1 << 14])
def test_bpe_ids_match_reference_and_round_trip(spark, chance, chunk_size):
    model = bpe_model()
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        random_text(chance, 7000),
        "The internationalization of it all. " * 20,
    ]
    texts += [
        "=" * 333,
        " " * 150 + "x  y   ",
        random_text(chance, 150).replace(" ", ""),
        "𝔘\n梦" * 70,
    ]
    encoded = encode_pieces(documents(spark, texts), model, chunk_size)
    decoded = encoded.withColumn("again", decode_pieces(col("ids"), model))
    reference = SentencePieceProcessor(model_proto=model)
    expected = [(reference.encode(text or ""), text or "") for text in texts]
    assert collect_sorted(decoded, "ids", "again") == expected


@pytest.mark.parametrize("chunk_size", [37, 1 << 14])
def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(
    spark, chance, chunk_size
):
    model = bpe_model_without_bytes()
    in_vocab = ["", "plain words " * 20]
    out_of_vocab = [
        "𝔘",
        "𝔘𝔙 a𝔘\n𝔙b 𝔘",
        "𝔘𝔙" * 100,
        "".join(chance.choices("the 𝔘𝔙\n", k=900)),
    ]
    encoded = encode_pieces(
        documents(spark, in_vocab + out_of_vocab), model, chunk_size, check=True
    )
    reference = SentencePieceProcessor(model_proto=model)
    expected = [
        (reference.encode(text), text in in_vocab) for text in in_vocab + out_of_vocab
    ]
    decoded = encoded.withColumn("again", decode_pieces(col("ids"), model))
    assert collect_sorted(decoded, "ids", "round_trip", "again") == [
        (ids, round_trip, reference.decode(ids)) for ids, round_trip in expected
    ]


def test_round_trip_check_detects_lossy_encoding(spark):
    texts = [None, "a b", "a▁b", "a b " * 30, "a▁b " * 30]
    encoded = encode_pieces(
        documents(spark, texts), bpe_model(), chunk_size=32, check=True
    )
    assert collect_sorted(encoded, "round_trip") == [True, True, False, True, False]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_path_scores_match_reference(spark, chance, byte_fallback):
    model = unigram_model(byte_fallback)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(chance.choices("aaabbbccc é", k=size)) for size in range(0, 300, 7)
    ]
    texts += ["".join(chance.choices("abc", k=500)), " " * 40, "a" + " " * 40]
    actual = collect_sorted(
        encode_pieces(documents(spark, texts), model, chunk_size=8), "ids"
    )
    for ids, expected_ids in zip(actual, reference.encode(texts), strict=True):
        assert reference.decode(ids) == reference.decode(expected_ids)
        score, expected_score = (
            sum(map(reference.get_score, path)) for path in (ids, expected_ids)
        )
        assert score == pytest.approx(expected_score)


def test_decode_handles_control_ids_invalid_bytes_and_out_of_range_ids(spark):
    model = bpe_model()
    reference = SentencePieceProcessor(model_proto=model)
    hello_ids = reference.encode("hello there")
    invalid_byte_id = reference.piece_to_id("<0xFF>")
    id_lists = [
        [1, *hello_ids, 2],
        [invalid_byte_id, *hello_ids],
        [],
        [1],
        None,
        [None],
        [99_999],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)
    actual = collect_sorted(
        ids_df.withColumn("text", decode_pieces(col("ids"), model)), "text"
    )
    assert actual == [
        *map(reference.decode, id_lists[:4]),
        "",
        *[reference.decode([0])] * 2,
    ]


def test_rejects_unsupported_model_and_undersized_chunks(spark):
    docs = documents(spark, ["a"])
    model = sentencepiece_model_pb2.ModelProto.FromString(unigram_model())
    model.pieces.add(piece="<sep>", type=model.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(docs, model.SerializeToString())
    with pytest.raises(ValueError, match="chunk_size"):
        encode_pieces(docs, bpe_model(), chunk_size=8)
