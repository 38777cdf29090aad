"""Audit reports on the lines that a load does not write to silver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.paths import feed_name
from starmill.operators.dedup import keep_latest
from starmill.operators.incremental import is_after_watermark
from starmill.operators.joins import join_skewed
from starmill.operators.keys import count_by
from starmill.plans import feed
from starmill.session import materialize, task_count

COPIES_PER_SLICE = 10_000


def find_late_orders(lines: DataFrame, silver: DataFrame, watermark: date) -> DataFrame:
    """Return the deduplicated orders dated on or before the watermark.

    An incremental load drops these as late. ``is_correction`` distinguishes an update to an
    existing order from an order that never reached silver.
    """
    late_orders = feed.get_latest_valid_orders(
        lines, names=feed.BASIC_RULES.columns
    ).filter(~is_after_watermark("order_date", watermark))
    existing_ids = (
        silver.select("order_id").distinct().withColumn("stored", F.lit(True))
    )
    return late_orders.join(existing_ids, "order_id", "left").select(
        "order_id",
        "order_date",
        "units_sold",
        "source_file",
        "line_number",
        "ingested_at",
        F.datediff(F.lit(watermark), "order_date").alias("days_late"),
        F.isnotnull("stored").alias("is_correction"),
    )


def line_outcomes(lines: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Classify raw lines as ``rejected``, ``superseded`` or ``current`` (joined to their order)."""
    join_keys = ["source_file", "ingested_at", "line_number"]
    validated = feed.validate_lines(lines).select(*lines.columns, "rejection_reason")
    outcome = F.when(F.isnotnull("rejection_reason"), "rejected")
    outcome = outcome.when(F.isnull("order_id"), "superseded").otherwise("current")
    with_orders = validated.join(current_orders.drop("raw_line"), join_keys, "left")
    return with_orders.select(
        *lines.columns, outcome.alias("outcome"), *schemas.ORDER.names
    )


def find_superseded_lines(lines: DataFrame) -> DataFrame:
    """Return each valid line dropped by deduplication, with the line that superseded it.

    Exact duplicates of an order's latest line are indistinguishable from it, so they are counted
    and all but one are returned.
    """
    valid_lines = feed.valid_lines(lines).select("order_id", *feed.RECENCY_COLUMNS)
    line_struct = F.struct(*feed.RECENCY_COLUMNS)
    latest_lines = keep_latest(
        valid_lines, ["order_id"], feed.RECENCY_COLUMNS, count_as="row_count"
    )
    duplicated_orders = materialize(
        latest_lines.filter(F.col("row_count") > 1).select(
            "order_id", "row_count", line_struct.alias("winner")
        )
    )
    candidates = materialize(
        join_skewed(
            valid_lines,
            duplicated_orders,
            "order_id",
            duplicated_orders,
            feed.RECENCY_COLUMNS,
        ).select(
            "order_id",
            "source_file",
            "line_number",
            "ingested_at",
            F.col("winner.source_file").alias("winner_file"),
            F.col("winner.line_number").alias("winner_line"),
            F.col("winner.ingested_at").alias("winner_ingested_at"),
            (F.col("raw_line") == F.col("winner.raw_line")).alias("same_text"),
            (line_struct == F.col("winner")).alias("wins"),
        )
    )
    superseded = candidates.filter("NOT wins").drop("wins")
    latest_copies = candidates.filter("wins").drop("wins")
    duplicate_counts = count_by(
        latest_copies, latest_copies.columns, "copies"
    ).withColumn("copies", F.col("copies") - 1)
    return superseded.unionByName(
        _replicate_rows(duplicate_counts.filter(F.col("copies") > 0))
    )


def reconcile_files(lines: DataFrame, watermark: date) -> DataFrame:
    """Count the rejected, superseded, late and loaded lines in each file.

    Lines and deduplicated orders are counted separately, and the superseded count is the remainder.
    This avoids joining every line to its order's latest line.
    """
    is_loaded = is_after_watermark("order_date", watermark)
    line_counts = (
        feed.validate_lines(lines)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count("rejection_reason").alias("rejected"),
        )
    )
    order_counts = (
        feed.get_latest_valid_orders(lines, names=["order_date"])
        .groupBy("source_file")
        .agg(
            F.count_if(~is_loaded).alias("late"), F.count_if(is_loaded).alias("loaded")
        )
    )
    combined = line_counts.unionByName(order_counts, allowMissingColumns=True).fillna(0)
    totals = combined.groupBy("source_file").agg(
        *(F.sum(c).alias(c) for c in combined.columns[1:])
    )
    superseded = (
        F.col("line_count") - F.col("rejected") - F.col("late") - F.col("loaded")
    )
    return totals.select(
        "source_file",
        "line_count",
        "rejected",
        superseded.alias("superseded"),
        "late",
        "loaded",
    )


def profile_casts(lines: DataFrame) -> DataFrame:
    """Count the parsed, empty and unparseable values for each feed and non-string field."""
    profiles = []
    for staged_name, name in feed.FIELDS.items():
        if schemas.ORDER[name].dataType != schemas.STRING:
            parsed_count = F.count(feed.typed_field(staged_name))
            non_empty_count = F.count_if(F.trim(staged_name) != "")
            profiles.append(
                F.struct(
                    F.lit(name).alias("field_name"),
                    parsed_count.alias("parsed_count"),
                    (F.count("*") - non_empty_count).alias("empty_count"),
                    (non_empty_count - parsed_count).alias("failed_count"),
                )
            )
    by_feed = feed.stage_lines(lines).groupBy(
        feed_name("source_file").alias("source_name")
    )
    feed_profiles = by_feed.agg(F.array(*profiles).alias("fields"))
    return feed_profiles.select("source_name", F.inline("fields"))


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, slicing large counts to distribute them across tasks."""
    offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_SLICE))
    slices = df.withColumn("start", F.explode(offsets))
    repartitioned = slices.repartition(task_count(df.sparkSession), *slices.columns)
    slice_size = F.least(F.col("copies") - F.col("start"), F.lit(COPIES_PER_SLICE))
    replicated = repartitioned.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), slice_size))
    )
    return replicated.drop("copies", "start", "copy")
