"""Store a tokenized corpus in random-access binary files (see ``direct_codes``).

Each task attempt writes uniquely named files. Spark then commits a manifest listing the files from
successful attempts, and readers rely only on that manifest. At worst, a lost executor leaves an
orphaned file. The folder can be on any file system supported by both Spark and Arrow.
"""

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr
from tokenizers import Tokenizer

from pairgauge.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    coalesce_batches,
    iter_bounded_slices,
)
from pairgauge.llm.common.rows import (
    WHITESPACE,
    select_with_id,
    deduplicate_by_id,
    valid_utf8_text,
    settle,
)
from pairgauge.llm.tokens.direct_codes import (
    CHUNK_BITS,
    CodeFileReader,
    check_chunk_bits,
    write_codes,
)
from pairgauge.llm.tokens.vocabulary import LOOKUP_BYTES, WordCache
from pairgauge.operators.ordered import with_running_total
from pairgauge.operators.skew import estimate_size_bytes, lookup_join
from pairgauge.session import shuffle_partitions
from pairgauge.sources import files

Batches = Iterator[pa.RecordBatch]

MANIFEST = "manifest.parquet"
FILE_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
# Target bytes of stored input per task. Larger tasks get more word cache hits.
TASK_BYTES = 48 << 20
# Tokens per page. The page number is the join key between positions and files.
PAGE_TOKENS = 1 << 20
TRAILING_PUNCTUATION = ".,;:!?"
SPACING_PROBE = " One  two,\tthree's\nfour: 56. Why? It is; so be it!! U.S."


@dataclass(frozen=True)
class Encoding:
    """A JSON tokenizer definition for the ``tokenizers`` library, plus the end-of-document id.

    Set ``by_word`` for tokenizers that discard whitespace and split on whitespace and punctuation.
    It encodes each distinct word once, producing the same ids several times faster.
    """

    definition: bytes
    end_id: int
    by_word: bool = False

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __post_init__(self):
        if self.by_word:
            tokenizer = self._tokenizer()
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            probe = [" ".join([SPACING_PROBE, *added_tokens])]
            words = _split_words(pa.array(probe))[0].cast(pa.string()).to_pylist()
            if (
                _encode_texts(tokenizer, words).values
                != _encode_texts(tokenizer, probe).values
            ):
                raise ValueError(
                    "This tokenizer encodes white space or joins marks to words."
                )

    def encode(self, batches: Batches) -> Batches:
        """Encode each document into ``ids`` and append the end-of-document id."""
        # Each task has one core, so tokenizer threads would only add time and memory overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = None
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            cache = cache or WordCache(partial(_encode_texts, self._tokenizer()))
            texts = batch["text"]
            segments = (
                _split_words(texts)
                if self.by_word
                else (texts, np.arange(len(texts) + 1))
            )
            ids, offsets = flatten_lists(cache.encode(*segments))
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            id_lists = to_list_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between a letter and trailing punctuation.

    Returns the words and each text's offset into them.
    """
    data, text_offsets = flatten_bytes(texts)
    class_table = np.zeros(256, np.uint8)
    for char_class, characters in enumerate(
        [WHITESPACE, ascii_letters, TRAILING_PUNCTUATION], 1
    ):
        class_table[list(characters.encode())] = char_class
    char_class = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    is_space, is_letter, is_punctuation = (
        np.pad(char_class == class_id, 1) for class_id in (1, 2, 3)
    )
    is_boundary = (is_space[:-1] != is_space[1:]) | is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_space[boundaries[:-1] + 1]
    return to_binary_array(data, boundaries).filter(is_word), np.searchsorted(
        boundaries[:-1][is_word], text_offsets
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(folder)
    return file_system, f"{path}/{name}"


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


def _write_files(
    encoding: Encoding,
    folder: str,
    file_tokens: int,
    chunk_bits: Sequence[int],
    batches: Batches,
) -> Batches:
    for docs in coalesce_batches(encoding.encode(batches), 4 * file_tokens):
        doc_ids, (ids, offsets) = docs["doc_id"].to_numpy(), flatten_lists(docs["ids"])
        name = f"tokens-{doc_ids[0]:020d}-{uuid.uuid4().hex}.dac"
        file_system, path = _resolve_path(folder, name)
        with file_system.open_output_stream(path) as sink:
            write_codes(sink, doc_ids, ids, offsets, chunk_bits)
        yield pa.record_batch(
            [[name], doc_ids[:1], [len(doc_ids)], [len(ids)]],
            ["file", "first_doc_id", "n_documents", "n_tokens"],
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    file_tokens: int = 4 << 20,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> DataFrame:
    """Encode all texts and write their token ids to a new folder in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with ``first_doc_id``, ``n_documents``, ``n_tokens``
    and ``start``, its token offset in the corpus. Files contain whole documents and roll over at
    about ``file_tokens`` tokens. A null or empty text is stored as just the end-of-document id, and
    empty input produces an empty manifest. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are not stored.
    """
    check_chunk_bits(chunk_bits)
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files.")
    files.make_folder(spark, folder)
    partitions_by_size = min(
        math.ceil(estimate_size_bytes(docs) / TASK_BYTES), shuffle_partitions(spark)
    )
    texts = select_with_id(deduplicate_by_id(docs), text=valid_utf8_text())
    partitioned = texts.repartitionByRange(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), "doc_id"
    )
    write_partition = partial(
        _write_files,
        encoding,
        files.get_qualified_uri(spark, folder),
        file_tokens,
        chunk_bits,
    )
    written_files = settle(
        partitioned.sortWithinPartitions("doc_id").mapInArrow(
            write_partition, FILE_SCHEMA
        )
    )
    manifest = with_running_total(written_files, [], ["first_doc_id"], "n_tokens")
    manifest.withColumnRenamed("n_tokens_before", "start").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return _read_manifest(spark, folder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{FILE_SCHEMA}, start long").parquet(
        f"{folder}/{MANIFEST}"
    )


def _read_files(folder: str, packed: bool, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _open(folder, entry["file"]) as file:
            reader = CodeFileReader(file)
            doc_ids, offsets = reader.documents()
            for doc_slice in iter_bounded_slices(np.diff(offsets), PAGE_TOKENS):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                ids, relative_offsets = (
                    reader.tokens(int(bounds[0]), int(bounds[-1])),
                    bounds - bounds[0],
                )
                id_lists = (
                    to_binary_array(ids, 4 * relative_offsets)
                    if packed
                    else to_list_array(ids, relative_offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": id_lists.cast(pa.binary()) if packed else id_lists,
                    }
                )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set.
    """
    ids_type = "binary" if packed else "array<int>"
    manifest = _read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(
        partial(_read_files, files.get_qualified_uri(spark, folder), packed),
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _look_up_tokens(folder: str, lookups: pa.Table) -> pa.Table:
    offsets = pc.subtract(lookups["position"], lookups["start"]).to_pylist()
    with _open(folder, lookups["file"][0].as_py()) as file:
        reader = CodeFileReader(file)
        ids = np.concatenate([reader.tokens(offset, offset + 1) for offset in offsets])
    return pa.table({"position": lookups["position"], "token_id": ids})


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct in-range ``position`` using random access."""
    spark = positions.sparkSession
    position = col("position")
    pages = expr(
        f"sequence(start div {PAGE_TOKENS}, (start + n_tokens) div {PAGE_TOKENS})"
    )
    file_pages = _read_manifest(spark, folder).withColumn("page", explode(pages))
    lookups = positions.select(position.cast("long")).distinct()
    candidates = lookup_join(
        lookups.withColumn("page", expr(f"position div {PAGE_TOKENS}")),
        file_pages,
        ["page"],
    )
    matched = candidates.filter(
        (position - col("start")).between(0, col("n_tokens") - 1)
    )
    folder_uri = files.get_qualified_uri(spark, folder)
    return matched.groupBy("file", "page").applyInArrow(
        lambda rows: _look_up_tokens(folder_uri, rows), "position long, token_id int"
    )
