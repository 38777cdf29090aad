"""End-to-end corpus pipeline tests. The toxic text used here is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmill.session import materialize
from tests.llm.corpus import documents, stored
from tests.llm.test_packing import assert_contiguous_and_count_sequences
from tests.support import values


def test_each_stage_drops_only_the_expected_documents(spark, sample_dir):
    labels = stored(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    clean_texts = list(
        {
            texts[n][:200]: texts[n] for n in sorted(clean_ids) if len(texts[n]) > 2000
        }.values()
    )
    expected_drops = {
        "language_id": [
            (9, ""),
            (10, None),
            (11, "12 34"),
            (12, "Это текст на другом языке"),
        ],
        "toxicity": [
            (
                20,
                clean_texts[5] + " you stupid worthless idiot, pathetic scum and trash",
            )
        ],
        "exact_dedup": [
            (-1, clean_texts[0].encode().upper().decode()),
            (1, clean_texts[1]),
        ],
        "minhash_near_dedup": [
            (30, clean_texts[2] + " and of the"),
            (31, "The and " + clean_texts[2]),
        ],
    }
    edge_cases = [(5, "\n".join(clean_texts[7:9]) * 40), (None, clean_texts[6])]
    docs = documents(
        spark,
        clean_texts[:5],
        *edge_cases,
        *(row for rows in expected_drops.values() for row in rows),
    )
    columns = docs.columns
    remaining_ids = values(docs, "doc_id")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        for doc_id, _ in expected_drops[name]:
            remaining_ids.remove(doc_id)
        assert (name, docs.columns, values(docs, "doc_id")) == (
            name,
            columns,
            remaining_ids,
        )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).toArrow()
    assert set(packed["doc_id"].to_pylist()) == {*range(6), None}
    assert assert_contiguous_and_count_sequences(packed, 4096) < len(packed)


@pytest.mark.parametrize("own, megabytes", [(False, 7), (True, 12)])
def test_stage_limits_arrow_batch_size_unless_already_configured(
    spark, setting, own, megabytes
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    setting(config_key, "12m")
    if not own:
        spark.conf.unset(config_key)
    text = F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    docs = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), text)
    deduplicated_df = corpus_pipeline.drop_exact_copies(spark, docs, "")

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    max_batch_bytes = values(
        deduplicated_df.mapInArrow(get_batch_sizes, "bytes long"), "bytes"
    )[-1]
    assert round(max_batch_bytes / (1 << 20)) == megabytes
