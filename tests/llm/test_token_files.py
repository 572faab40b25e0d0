"""Tests for directly addressable codes (DAC) and the token files that use them."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairgauge.llm.tokens.direct_codes import CHUNK_BITS, CodeFileReader, write_codes
from pairgauge.llm.tokens.token_files import (
    Encoding,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from pairgauge.llm.tokens.vocabulary import read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text

TRICKY_TEXTS = ["It's 1984, ΟΔΟΣ İ!", "e ́é x y", "a<|endoftext|>b <|ENDOFTEXT|>"]


class CountingReader:
    """An in-memory file reader that counts the bytes requested."""

    def __init__(self, content: pa.Buffer):
        self.file = pa.BufferReader(content)
        self.n_read = 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.n_read += size
        return self.file.read_at(size, offset)


def write_to_buffer(ids: np.ndarray, chunk_bits=CHUNK_BITS) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    write_codes(sink, np.array([7]), ids, np.array([0, len(ids)]), chunk_bits)
    return sink.getvalue()


@pytest.fixture(scope="module")
def skewed_ids() -> np.ndarray:
    return np.random.default_rng(1).zipf(1.15, 300_000) % 200_000


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, [1, 2, 4, 8] * 3, [8] * 4])
def test_token_ranges_round_trip(skewed_ids, chunk_bits):
    codes = CodeFileReader(pa.BufferReader(write_to_buffer(skewed_ids, chunk_bits)))
    positions = [0, 511, 512, 513, len(skewed_ids) - 1, *range(3, len(skewed_ids), 997)]
    assert [codes.tokens(n, n + 1)[0] for n in positions] == skewed_ids[
        positions
    ].tolist()
    for start, stop in [(0, len(skewed_ids)), (1021, 7777), (5, 5)]:
        assert codes.tokens(start, stop).tolist() == skewed_ids[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.tokens(0, len(skewed_ids) + 1)


def test_rarest_token_lookup_reads_few_bytes_and_file_is_compact(skewed_ids):
    content = write_to_buffer(skewed_ids)
    codes = CodeFileReader(reader := CountingReader(content))
    position, reader.n_read = int(np.bincount(skewed_ids)[skewed_ids].argmin()), 0
    assert codes.tokens(position, position + 1)[0] == skewed_ids[position]
    assert reader.n_read < 300
    # A fixed-width encoding would need three bytes per id.
    assert content.size < 3 * len(skewed_ids)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_files_match_tokenizer_output(
    spark, chance, tmp_path, small_batches, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *(random_text(chance, count) for count in range(120)),
    ]
    tokenizer_json = read_tokenizer_file(f"{name}.json")
    output_dir = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    docs_df = documents(spark, texts).repartition(5)
    manifest_df = write_token_files(
        docs_df, output_dir, Encoding(tokenizer_json, 2, by_word), file_tokens=300
    )
    assert manifest_df.count() > 8

    # Simulate a partial file left by an unfinished task.
    (tmp_path / "token files" / "tokens-0-unfinished.dac").write_bytes(b"DAC1")
    offsets = accumulate(map(len, ids), initial=0)
    assert collect_sorted(read_token_files(spark, output_dir), "start", "ids") == list(
        zip(offsets, ids)
    )
    all_tokens = [token for doc_tokens in ids for token in doc_tokens]
    positions_df = spark.range(-13, len(all_tokens) + 50, 13).toDF("position")
    assert dict(read_tokens_at(positions_df, output_dir).collect()) == dict(
        list(enumerate(all_tokens))[::13]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, Encoding(tokenizer_json, 2))


def test_by_word_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        Encoding(read_tokenizer_file("byte_bpe_50k.json"), 2, by_word=True)
