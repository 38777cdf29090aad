"""Command-line interface for the corpus operators. Each command reads one input and writes its full result.

Inputs and outputs are Parquet unless a command says otherwise. A command fails if its Parquet
output already exists, rather than overwriting it.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmill.errors import StarmillError
from starmill.llm import warc
from starmill.llm.byte_bpe import ByteBpe
from starmill.llm.embedding_dedup import find_embedding_duplicates
from starmill.llm.exact_dedup import find_exact_duplicates
from starmill.llm.html_text import extract_text
from starmill.llm.language import train_language_model
from starmill.llm.licenses import scan_licenses
from starmill.llm.minhash import MinHashConfig, find_near_duplicates
from starmill.llm.packing import assemble_sequences, pack_pieces
from starmill.llm.tokens import tokenize_and_split
from starmill.llm.toxicity import train_toxicity_model
from starmill.session import build_session

logger = logging.getLogger("starmill")

OPTIONS = {
    "input": {"required": True, "help": "table or folder to read"},
    "output": {"required": True, "help": "new folder for the result"},
    "train": {"required": True, "help": "documents to learn from"},
    "labels": {"required": True, "help": "table of doc_id and toxic, which is 0 or 1"},
    "match-case": {"action": "store_true", "help": "tell upper from lower case"},
    "shingle-words": {
        "type": int,
        "default": MinHashConfig.shingle_words,
        "help": "words in a shingle",
    },
    "cosine": {
        "type": float,
        "required": True,
        "help": "least cosine that links two vectors",
    },
    "within": {"help": "column whose value two vectors must share to be compared"},
    "ranks": {"required": True, "help": "rank file of a byte-level vocabulary"},
    "tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "tokens": {"type": int, "required": True, "help": "most tokens in a sequence"},
    "end-id": {"type": int, "required": True, "help": "token that ends every document"},
}

Job = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a job as a subcommand. Its docstring is the help text, and its result is the output."""

    def register(job: Job) -> Job:
        COMMANDS[name] = (job, ("input", "output", *options))
        return job

    return register


@command("write-warc")
def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Append pages (page_id, url, html) to a directory as new WARC files."""
    warc.write_archives(spark.read.parquet(args.input), args.output, datetime.now(UTC))


@command("read-warc")
def _read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a directory of WARC files, reassembling segmented records and reporting corruption."""
    return warc.read_archives(spark, args.input)


@command("page-text")
def _page_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the title and visible text from pages (page_id, html)."""
    return extract_text(spark.read.parquet(args.input))


@command("licenses")
def _licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect the licenses declared in documents (doc_id, text)."""
    return scan_licenses(spark.read.parquet(args.input))


@command("languages", "train")
def _languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Identify each document's language with a model trained on documents with a lang column."""
    prediction = (
        train_language_model(spark.read.parquet(args.train))
        .identify("text")
        .alias("found")
    )
    return (
        spark.read.parquet(args.input)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


@command("toxicity", "train", "labels")
def _toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents for toxicity with a model trained on labeled documents."""
    model = train_toxicity_model(
        spark.read.parquet(args.train), spark.read.parquet(args.labels)
    )
    return spark.read.parquet(args.input).select(
        "doc_id", model.score("text").alias("score")
    )


@command("exact-copies", "match-case")
def _exact_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group exact duplicate documents and flag the one to keep."""
    return find_exact_duplicates(
        spark.read.parquet(args.input), fold_case=not args.match_case
    )


@command("near-copies", "shingle-words")
def _near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group near-duplicate documents (shingle similarity of at least 0.8) and flag the one to keep."""
    return find_near_duplicates(
        spark.read.parquet(args.input), method=MinHashConfig(args.shingle_words)
    )


@command("near-vectors", "cosine", "within")
def _near_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group near-duplicate vectors (vec_id, embedding) and flag the one to keep."""
    return find_embedding_duplicates(
        spark.read.parquet(args.input), args.cosine, group_col=args.within
    )


@command("encode", "ranks")
def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode documents as byte-level token ids, with the characters each token covers."""
    return ByteBpe(spark, args.ranks).encode(spark.read.parquet(args.input))


@command("decode", "ranks")
def _decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a column of byte-level token ids with the decoded bytes and text."""
    return ByteBpe(spark, args.ranks).decode(spark.read.parquet(args.input))


@command("pack", "tokenizer", "tokens", "end-id")
def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack their token ids into training sequences."""
    chunks_df = tokenize_and_split(
        spark.read.parquet(args.input), args.tokenizer, args.tokens, args.end_id
    )
    return assemble_sequences(pack_pieces(chunks_df, args.tokens))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser("python -m starmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        if (result_df := args.job(build_session(), args)) is not None:
            result_df.write.parquet(args.output)
    except (StarmillError, AnalysisException, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0
