"""Queries that apply each operator to a full table of a dataset (a directory of Parquet tables).

Where an operator returns token ids or payloads, its query returns digests instead, so that results
over a whole corpus stay small and can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import warc
from starmill.llm.byte_bpe import ByteBpe
from starmill.llm.embedding_dedup import find_embedding_duplicates
from starmill.llm.exact_dedup import find_exact_duplicates, text_sha256
from starmill.llm.html_text import extract_text
from starmill.llm.language import LanguageModel, train_language_model
from starmill.llm.licenses import scan_licenses
from starmill.llm.minhash import MinHashConfig, find_near_duplicates
from starmill.llm.packing import pack_pieces
from starmill.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from starmill.llm.toxicity import ToxicityModel, train_toxicity_model
from starmill.queries.dataset import RUN_TIME, table_path
from starmill.session import materialize, create_temp_dir

MAX_SEQUENCE_LENGTH = 4096
EOD_TOKEN_ID = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
COSINE_THRESHOLD = 0.93

# Small segments keep every record of a web crawl cheap to fetch by its offset.
ARCHIVE_LAYOUT = warc.WarcLayout(segment_bytes=16 << 10)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a dataset table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_language_holdout() -> Column:
    return _assign_fold(5) == 0


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train language identification filters on the documents, holding out 20% for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    return train_language_model(docs_df.filter(~_is_language_holdout()))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the dataset's labels, holding out 25% for evaluation."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def sequence_layout(docs_df: DataFrame) -> DataFrame:
    """Return each document piece's placement in the training sequences and its token checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY)
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_path, MAX_SEQUENCE_LENGTH, EOD_TOKEN_ID, by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        MAX_SEQUENCE_LENGTH,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, splitting only those that are longer."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the multilingual byte-level vocabulary, then decode the token ids.

    ``n_chars`` is the end offset of the last token.
    """
    codec = ByteBpe(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    return codec.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1))).cast("long").alias("n_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    held_out = _is_toxicity_holdout().alias("held_out")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their 4-word shingles, keeping the first per cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs_df, method=MinHashConfig(shingle_words=4))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93, keeping the first per cluster."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(embeddings_df, COSINE_THRESHOLD, group_col="label")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case and keeping the last document per group."""
    docs_df = read_table(spark, data_dir, "documents")
    digests_df = docs_df.select(
        "doc_id", text_sha256("text").alias("digest")
    ).distinct()
    duplicates_df = find_exact_duplicates(docs_df).join(digests_df, "doc_id")
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = create_temp_dir(spark)
    warc.write_archives(pages_df, archive_dir, RUN_TIME, layout=ARCHIVE_LAYOUT)
    records_df = warc.read_archives(spark, archive_dir).filter(
        ~F.col("record_type").eqNullSafe("warcinfo")
    )
    page_id = F.col("fields")[warc.PAGE_ID_FIELD.lower()].cast("long")
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
        "payload_page": page_id,
    }
    metadata_df = records_df.withColumns({"page_id": page_id, **payload_cols}).drop(
        "payload", "fields"
    )
    return warc.resolve_revisits(materialize(metadata_df), *payload_cols).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("payload_page")).alias(
            "refers_to"
        ),
        "error",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those in the holdout set."""
    prediction = language_model(spark, data_dir).identify("text")
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )
