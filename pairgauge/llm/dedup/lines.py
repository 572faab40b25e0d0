"""Removing lines that recur across documents, with built-in functions alone."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.llm.common.rows import (
    WHITESPACE,
    join_results,
    deduplicate_by_id,
    settle,
    text_or_empty,
)
from pairgauge.operators.skew import lookup_join

# Two 64-bit hashes stand for a line; one alone would collide among a trillion lines.
LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. On pure ASCII ``lower`` does just that, and much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """The ``position`` and hash of each line whose key is long enough."""
    lines = docs.select("doc_id", posexplode(_split_lines()).alias("position", "line"))
    stripped = btrim("line", lit(WHITESPACE))
    keyed = lines.filter(length(stripped) >= min_length).withColumn("line", stripped)
    return keyed.withColumn("key", _ascii_lower(col("line"))).select(
        "doc_id",
        "position",
        *alias_columns(hash_a=xxhash64("key"), hash_b=xxhash64(lit(1), "key"))
    )


def _find_lines_to_drop(
    hashed: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Per document, the ascending positions of its lines that enough documents hold."""
    holders = hashed.groupBy(*LINE_HASH_COLUMNS).agg(
        *alias_columns(n_documents=count_distinct("doc_id"), first_id=F.min("doc_id"))
    )
    repeated = settle(
        holders.filter(col("n_documents") >= min_documents).drop("n_documents")
    )
    dropped = lookup_join(hashed, repeated, LINE_HASH_COLUMNS)
    if keep_first:
        dropped = dropped.filter(col("doc_id") != col("first_id"))
    positions = sort_array(collect_list("position"))
    return dropped.groupBy("doc_id").agg(positions.alias("dropped_lines"))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove from each ``text`` the lines that at least ``min_documents`` documents hold.

    Lines end at line feeds. They are compared by their key: without outer ASCII white space, and
    with A to Z in lower case. Keys under ``min_length`` code points always stay, and so do lines
    that recur only within one document. With ``keep_first``, the document of the smallest id keeps
    all its lines of a key.

    Adds ``n_lines`` (before), ``n_dropped`` and ``dropped_lines`` (positions from 0). A null or
    empty text is one empty line, and a document that loses every line stays with an empty text.
    Rows without an id are left out, and one row stands for a repeated id. Other columns are passed
    on unless a result takes their name. An empty table gives an empty result.

    Only hashes and positions are counted and joined; the texts are shuffled once.
    """
    docs = deduplicate_by_id(docs)
    hashed = settle(_hash_lines(docs, min_length))
    marked = join_results(
        docs, settle(_find_lines_to_drop(hashed, min_documents, keep_first))
    )
    dropped = coalesce("dropped_lines", array().cast("array<int>"))
    split = marked.withColumns({"text": _split_lines(), "dropped_lines": dropped})
    lines = col("text")
    kept = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
    return split.withColumns(
        {
            "text": array_join(transform(kept, lambda position: lines[position]), "\n"),
            "n_lines": size(lines).cast("long"),
            "n_dropped": size("dropped_lines").cast("long"),
        }
    )
