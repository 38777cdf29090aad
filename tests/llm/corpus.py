"""Small test corpora and simple reference implementations. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.queries.dataset import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash row block bucket count size item length ids score kept keep_id offset piece"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's   Ünïcödé\u00a0 \u2003spaced , isn't it?!  \n\n x'll 12345 e\u0301 \u0301a",
    "日本語のテキスト 😀😀 ΟΔΟΣ İstanbul \x00\x1c\x85 \ufeff end. ",
    "<|endoftext|> a<|startoftext|>b.",
    "z" * 5000,
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, adding columns to expose name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(list(map(list, zip(*rows))) or [[] for _ in names], names)
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS.split()
        if name not in names
    }
    return spark.createDataFrame(table, schema).coalesce(3).withColumns(extra_cols)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of texts with IDs starting at 0, plus any extra (doc_id, text) rows."""
    return make_df(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def make_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to occur in another text."""
    return [f"w{rng.getrandbits(30):x}" for _ in range(num_words)]


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
