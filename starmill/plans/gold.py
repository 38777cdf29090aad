"""Build the gold star schema: six dimensions from the master lists and the sales fact from silver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.errors import RunFailedError
from starmill.functions import amounts
from starmill.functions.keys import UNKNOWN_KEY
from starmill.operators.dimensions import (
    build_dimensions,
    dimension_rows,
    select_dimension,
    resolve_by_name,
)
from starmill.operators.fields import union_all
from starmill.operators.joins import as_lookup, look_up
from starmill.operators.keys import count_by
from starmill.operators.ordering import with_row_numbers
from starmill.plans import data_tests, silver
from starmill.plans.bronze import Bookmark
from starmill.schemas import BIGINT, STRING, columns
from starmill.session import create_literal_df, run_concurrently
from starmill.sources.tables import WriteMetrics, TableVersion, current, publish
from starmill.warehouse import ORDER_MONTH_SPEC, Warehouse

# Maps each dimension to the silver column used to look up its members by name.
LOOKUPS = {
    "country": "country_raw",
    "region": "region_raw",
    "branch": "branch_raw",
    "product": "item_type_raw",
    "category": "category_raw",
    "channel": "sales_channel",
}

MISS_TEST_PREFIX = "lookup_misses_"
MISS_TESTS = {name: MISS_TEST_PREFIX + name for name in LOOKUPS}
_MISSES = columns(test_name=STRING, failure_count=BIGINT, details=STRING)

# Sort by load time first so that later loads do not change existing keys.
FACT_KEY_ORDER = (
    "loaded_at",
    "order_id",
    "order_date",
    "units_sold",
    "unit_price",
    "unit_cost",
)


@dataclass(frozen=True)
class GoldTables:
    """Versions of the star schema tables, either published or drafts not yet visible to readers.

    The fact table's ``lookups`` metadata is a fingerprint of the dimensions used to resolve its keys.
    """

    dimensions: Mapping[str, TableVersion]
    fact: TableVersion

    @property
    def versions(self) -> list[TableVersion]:
        """The versions of the six dimension tables and the fact table."""
        return [*self.dimensions.values(), self.fact]

    @property
    def dimension_rows(self) -> DataFrame:
        """The union of all dimension tables, with ``dimension`` as the discriminator column."""
        return union_all(
            dimension_rows(self.dimensions[name].rows, name) for name in LOOKUPS
        )

    def publish(self) -> None:
        """Publish all seven drafts atomically so that readers never see an orphaned foreign key."""
        publish(*self.versions)


def get_published_gold(warehouse: Warehouse) -> GoldTables:
    """Return a consistent snapshot of the published gold tables."""
    *dimensions, fact = current(*warehouse.dimensions.values(), warehouse.fact)
    return GoldTables(dict(zip(warehouse.dimensions, dimensions)), fact)


def dimensions_of(members: DataFrame) -> DataFrame:
    """Build each of the six dimensions from the master list of the same name."""
    return build_dimensions(members, schemas.DIMENSIONS)


def draft_with_dimensions(gold_tables: GoldTables, dimensions: DataFrame) -> GoldTables:
    """Create gold drafts with the given dimensions, remapping fact foreign keys by member name."""
    fingerprint = _compute_fingerprint(dimensions)
    if gold_tables.fact.progress.get("lookups") == fingerprint:
        return gold_tables
    fact = gold_tables.fact
    if fact.parts:
        old_dimensions = as_lookup(gold_tables.dimension_rows)
        lookups = {}
        for name, column in LOOKUPS.items():
            name_lookup = select_dimension(old_dimensions, name).selectExpr(
                f"{name}_key", f"{name}_name AS {column}"
            )
            lookups[f"{name}_key"] = name_lookup.filter(
                F.col(f"{name}_key") != UNKNOWN_KEY
            )
        sales = look_up(fact.rows, old_dimensions, lookups.items()).drop(*lookups)
        fact = fact.swap(fact, fact_rows(sales, dimensions))
    return GoldTables(
        _draft_dimensions(gold_tables, dimensions), fact.noting(lookups=fingerprint)
    )


def rebuild_dimensions(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Overwrite the six dimensions without keeping member history, and return them."""
    gold_tables = draft_with_dimensions(
        get_published_gold(warehouse), dimensions_of(members)
    )
    gold_tables.publish()
    return gold_tables.dimension_rows


def with_totals(sales: DataFrame) -> DataFrame:
    """Add ``total_revenue`` and ``total_cost``. Values that overflow their type become null."""
    return sales.withColumns(
        {
            "total_revenue": amounts.revenue().try_cast(schemas.ORDER_AMOUNT),
            "total_cost": amounts.cost().try_cast(schemas.ORDER_AMOUNT),
        }
    )


def join_dimensions(
    orders: DataFrame,
    dimensions: DataFrame,
    names: Sequence[str] = schemas.DIMENSIONS,
    inline: bool = False,
) -> DataFrame:
    """Add each order's member key and member name for the dimensions in ``names``."""
    return resolve_by_name(
        orders, dimensions, {name: LOOKUPS[name] for name in names}, inline
    )


def fact_rows(orders: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Build exactly one fact row for each silver row."""
    return with_totals(join_dimensions(orders, dimensions, inline=True)).select(
        *schemas.FACT.names
    )


def rebuild_gold(
    warehouse: Warehouse,
    orders: DataFrame | TableVersion,
    members: DataFrame,
    run_time: datetime,
) -> GoldTables:
    """Fully rebuild the star schema. Nothing is published until all seven tables are written.

    Pass ``orders`` as a silver ``TableVersion`` when one is available to avoid a shuffle.
    """
    gold_tables = _draft_full_rebuild(
        warehouse, orders, dimensions_of(members), run_time
    )
    gold_tables.publish()
    return gold_tables


def draft_gold_update(
    warehouse: Warehouse, members: DataFrame, run_time: datetime, rebuild: bool = False
) -> GoldTables:
    """Write gold drafts equivalent to a full rebuild from silver, without publishing them.

    If the dimensions are unchanged and silver has only received newer incremental loads since the
    last update, only the orders from those loads are upserted into the fact table.
    """
    dimensions = dimensions_of(members)
    orders = warehouse.silver.current()
    gold_tables = get_published_gold(warehouse)
    reuse_dimensions = not rebuild and gold_tables.fact.progress.get(
        "lookups"
    ) == _compute_fingerprint(dimensions)
    changes = (
        _get_orders_merged_since(gold_tables.fact, orders) if reuse_dimensions else None
    )
    if changes is None:
        gold_tables = _draft_full_rebuild(warehouse, orders, dimensions, run_time)
        fact = gold_tables.fact
    else:
        (changed_orders, matched_partitions), metrics = changes, _create_fact_metrics()
        fact, _ = gold_tables.fact.upsert(
            fact_rows(changed_orders, dimensions),
            ["order_id"],
            metrics,
            matched_partitions,
        )
        latest_load = max(
            _log_lookup_misses(warehouse, metrics, run_time),
            fact.progress["latest_load"],
        )
        fact = fact.noting(latest_load=latest_load)
    synced_versions = {"silver_version": orders.number, "fact_version": fact.number + 1}
    return replace(
        gold_tables, fact=fact.noting(bronze=Bookmark.of(orders), **synced_versions)
    )


def filter_by_date_range(sales: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to order dates from ``first`` to ``last`` inclusive, pruning partitions when possible."""
    if ORDER_MONTH_SPEC.column in sales.columns:
        sales = sales.filter(
            F.col(ORDER_MONTH_SPEC.column).between(first.replace(day=1), last)
        )
    return sales.filter(F.col("order_date").between(first, last))


def read_fact(
    warehouse: Warehouse, first: date, last: date, **keys: Sequence[str]
) -> DataFrame:
    """Read fact rows in an order date range that match one of the given values in each key column.

    Month partitions outside the range are pruned, and the filters are pushed down to the Parquet reader.
    """
    rows = filter_by_date_range(warehouse.fact.current().prunable_rows, first, last)
    for key_column, key_values in keys.items():
        rows = rows.filter(F.col(key_column).isin(list(key_values)))
    return rows.select(*schemas.FACT.names)


def with_fact_keys(df: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive ``fact_key`` surrogate keys, in an order independent of file layout."""
    return with_row_numbers(df, "fact_key", FACT_KEY_ORDER, start)


def count_lookup_values(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Count orders per ``dimension`` and lookup ``value``, flagging unmatched values as ``missed``."""
    lookup_values = orders.select(
        *(F.col(column).alias(name) for name, column in LOOKUPS.items())
    )
    join_keys = ["dimension", "value"]
    counts = count_by(lookup_values.unpivot([], list(LOOKUPS), *join_keys), join_keys)
    member_lookup = (
        dimensions_of(members)
        .filter("owns_name")
        .withColumnRenamed("member_name", "value")
    )
    is_unmatched = F.isnull("member_key").alias("missed")
    return counts.join(member_lookup, join_keys, "left").select(
        *join_keys, "row_count", is_unmatched
    )


def record_lookup_misses(
    warehouse: Warehouse, orders: DataFrame, members: DataFrame, run_time: datetime
) -> DataFrame:
    """Count and log the unmatched orders and distinct unmatched values for each dimension."""
    is_unmatched = F.col("missed")
    counts = (
        count_lookup_values(orders, members)
        .groupBy("dimension")
        .agg(
            F.sum("row_count").alias("fact_rows"),
            F.sum(F.when(is_unmatched, F.col("row_count")).otherwise(0)).alias(
                "missed_rows"
            ),
            F.count(F.when(is_unmatched, F.col("value"))).alias("missed_values"),
        )
    )
    counts_by_dimension = {row.dimension: row for row in counts.collect()}
    rows = (counts_by_dimension.get(name, (name, 0, 0, 0)) for name in LOOKUPS)
    report = create_literal_df(warehouse.spark, rows, counts.schema)
    failure_counts = report.select(
        F.concat(F.lit(MISS_TEST_PREFIX), "dimension").alias("test_name"),
        F.col("missed_rows").alias("failure_count"),
        F.to_json(F.struct("fact_rows", "missed_values")).alias("details"),
    )
    data_tests.log_test_results(
        warehouse, failure_counts, run_time, warn_only=MISS_TESTS.values()
    )
    return report


def _compute_fingerprint(dimensions: DataFrame) -> int:
    return dimensions.agg(F.bit_xor(F.xxhash64(*dimensions.columns))).first()[0]


def _draft_dimensions(
    gold_tables: GoldTables, dimensions: DataFrame
) -> dict[str, TableVersion]:
    """Write drafts of the six dimension tables and validate that their keys are non-null and unique."""

    def write_dimension(name: str) -> TableVersion:
        rows = select_dimension(dimensions, name)
        compacted = rows.coalesce(1) if dimensions.isLocal() else rows.hint("rebalance")
        return gold_tables.dimensions[name].emptied().add(compacted)[0]

    key_counts = count_by(dimensions, ["dimension", "member_key"])
    invalid_keys = key_counts.filter(F.isnull("member_key") | (F.col("row_count") > 1))
    write_tasks = (partial(write_dimension, name) for name in LOOKUPS)
    violation, *drafts = run_concurrently(
        dimensions.sparkSession, invalid_keys.first, *write_tasks
    )
    if violation:
        raise RunFailedError(
            f"dimension {violation.dimension} has a bad key: {violation.member_key}"
        )
    return dict(zip(LOOKUPS, drafts))


def _draft_fact(
    fact: TableVersion,
    orders: DataFrame | TableVersion,
    dimensions: DataFrame,
    tally: WriteMetrics,
) -> TableVersion:
    """Write the full fact table, mapping each silver file to one fact file to avoid a shuffle.

    This does not apply to adopted silver data, which is not partitioned by month, or when the
    dimensions are too large to broadcast, since the join would mix the month partitions.
    """
    preserve_layout = (
        isinstance(orders, TableVersion) and orders.is_laid_out and dimensions.isLocal()
    )
    if isinstance(orders, TableVersion):
        orders = orders.rows_by_file() if preserve_layout else orders.rows
    return fact.emptied().add(
        fact_rows(orders, dimensions), tally=tally, distributed=preserve_layout
    )[0]


def _draft_full_rebuild(
    warehouse: Warehouse,
    orders: DataFrame | TableVersion,
    dimensions: DataFrame,
    run_time: datetime,
) -> GoldTables:
    gold_tables = get_published_gold(warehouse)
    metrics = _create_fact_metrics()
    dimension_drafts, fingerprint, fact = run_concurrently(
        warehouse.spark,
        lambda: _draft_dimensions(gold_tables, dimensions),
        lambda: _compute_fingerprint(dimensions),
        lambda: _draft_fact(gold_tables.fact, orders, dimensions, metrics),
    )
    latest_load = _log_lookup_misses(warehouse, metrics, run_time)
    return GoldTables(
        dimension_drafts, fact.noting(lookups=fingerprint, latest_load=latest_load)
    )


def _get_orders_merged_since(
    fact: TableVersion, orders: TableVersion
) -> tuple[DataFrame, Sequence[str] | None] | None:
    """Return the orders merged into silver since the fact table was built, or None if unknown.

    After a single load, only that load's folders are read. The month partitions in which it replaced
    orders are then also returned, since the fact table stores those orders in the same partitions.
    """
    if fact.progress.get("fact_version") != fact.number:
        return None
    run_times = silver.get_merge_times_since(orders, fact.progress["silver_version"])
    latest_load = fact.progress["latest_load"]
    if run_times is None or any(
        run_time.timestamp() < latest_load + 1 for run_time in run_times
    ):
        return None
    matched_partitions = None
    if len(run_times) == 1 and (upsert := orders.last_upsert):
        orders = orders.only(lambda part: part.folder in upsert.folders)
        matched_partitions = upsert.held_in
    return orders.rows.filter(F.col("loaded_at").isin(run_times)), matched_partitions


def _create_fact_metrics() -> WriteMetrics:
    miss_counts = {
        name: F.count_if(F.col(f"{name}_key") == UNKNOWN_KEY) for name in MISS_TESTS
    }
    return WriteMetrics(latest_load=F.unix_seconds(F.max("loaded_at")), **miss_counts)


def _log_lookup_misses(
    warehouse: Warehouse, metrics: WriteMetrics, run_time: datetime
) -> int:
    """Log lookup misses for newly written fact rows and return their latest load time in Unix seconds."""
    rows = [(test_name, metrics[name], None) for name, test_name in MISS_TESTS.items()]
    failure_counts = create_literal_df(warehouse.spark, rows, _MISSES).coalesce(1)
    data_tests.log_test_results(
        warehouse, failure_counts, run_time, warn_only=MISS_TESTS.values()
    )
    return metrics["latest_load"] or 0
