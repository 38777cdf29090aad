"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

import hashlib
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.shuffles import with_group_aggregates
from starmill.llm.texts import select_id_and_text, map_texts
from starmill.operators.key_filters import KeyBloomFilter
from starmill.session import materialize

PREFIX_CHARS = 128


def find_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    The largest id in each duplicate group is kept. ``fold_case`` ignores case for ASCII letters
    only. Documents with a unique length, or a unique length and prefix, are pruned early. Only the
    remaining candidates are case-folded and hashed in full, and no text is shuffled.

    Null text is treated as empty, and long text is never truncated. Duplicate rows count as one
    document, an id with several texts gets one row per text, rows with a null id are dropped, and
    empty input gives empty output.
    """
    prefix = F.substring("text", 1, prefix_chars)
    if fold_case:
        prefix = F.translate(prefix, string.ascii_uppercase, string.ascii_lowercase)
    texts_df = select_id_and_text(docs_df, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    texts_df = texts_df.withColumns(
        {"length": F.octet_length("text"), "prefix": F.xxhash64(prefix)}
    )
    fingerprints_df = materialize(texts_df.drop("text"))

    same_length_df = _build_duplicate_key_filter(fingerprints_df, "length").candidates(
        fingerprints_df
    )
    prefix_filter = _build_duplicate_key_filter(same_length_df, "length", "prefix")
    _, unique_df = prefix_filter.split(fingerprints_df)
    candidates_df = prefix_filter.candidates(texts_df)
    digests_df = materialize(
        candidates_df.select(
            "doc_id", text_sha256("text", fold_case).alias("digest")
        ).distinct()
    )

    grouped_df = with_group_aggregates(
        digests_df,
        ["digest"],
        "doc_id",
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    singletons_df = unique_df.select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    result_df = singletons_df.unionByName(grouped_df.drop("digest"))
    return result_df.withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def _build_duplicate_key_filter(df: DataFrame, *keys: str) -> KeyBloomFilter:
    """Build a Bloom filter of the keys that occur in more than one row."""
    return KeyBloomFilter(
        df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    )


def text_sha256(text: Column | str, fold_case: bool = True) -> Column:
    """Return the 32-byte SHA-256 digest used to compare texts. Null text is treated as empty.

    Arrow folds ASCII case on raw bytes, whereas Spark's ``translate`` looks up each character.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        texts = pc.ascii_lower(texts) if fold_case else texts
        return pa.array(
            [hashlib.sha256(text.as_buffer()).digest() for text in texts], pa.binary()
        )

    return map_texts(hash_batch, "binary", text)
