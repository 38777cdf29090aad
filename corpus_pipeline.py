"""Corpus pipeline that turns raw documents into a packed training sequence layout.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The two
classifiers are trained on the tables in ``sf_dir``. The four filters return retained rows
unchanged, including extra columns, and empty input yields empty output. Any stage may be the first
to run in a session, so each one limits the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.exact_dedup import find_exact_duplicates
from starmill.llm.minhash import find_near_duplicates
from starmill.llm.shuffles import deduplicate_by_key
from starmill.llm.texts import limit_arrow_batch_size
from starmill.operators.key_filters import KeySet
from starmill.session import materialize

MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language."""
    limit_arrow_batch_size(spark)
    prediction = queries.language_model(spark, sf_dir).identify("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    limit_arrow_batch_size(spark)
    return docs.filter(
        queries.toxicity_model(spark, sf_dir).score("text") < queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id, then by text, keeping the largest id. Rows with a null id are kept."""
    limit_arrow_batch_size(spark)
    docs = deduplicate_by_key(docs, "doc_id", prefer="text")
    return _filter_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with a null id or no words are kept.
    """
    limit_arrow_batch_size(spark)
    return _filter_kept_docs(docs, find_near_duplicates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    return queries.sequence_layout(docs)


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return KeySet(
        materialize(dedup_results.filter(~F.col("kept")).select("doc_id"))
    ).others(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
