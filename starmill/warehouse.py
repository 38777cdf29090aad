"""Warehouse table definitions: locations, partitioning and shared commit logs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.functions.times import utc_date
from starmill.sources.folders import HadoopFolder
from starmill.sources.tables import (
    PartitionSpec,
    PartitionedTable,
    CommitLog,
    Table,
    current,
)

ORDER_MONTH_SPEC = PartitionSpec("order_month", lambda: F.trunc("order_date", "month"))
# Sort within each month so that key lookups can skip unrelated row groups and pages.
FACT_MONTH_SPEC = ORDER_MONTH_SPEC._replace(
    sort_by=("country_key", "product_key", "channel_key")
)
RUN_DAY_SPEC = PartitionSpec(
    "run_day", lambda: utc_date(F.coalesce("started_at", "finished_at"))
)
ATTEMPT_DAY_SPEC = PartitionSpec("attempt_day", lambda: utc_date("seen_at"))
REJECT_DAY_SPEC = PartitionSpec("reject_day", lambda: utc_date("rejected_at"))


class Warehouse:
    """A catalog of all tables under one root folder. Jobs take a warehouse and are stateless.

    Tables that must stay consistent share a commit log, so a job can commit them atomically.
    Delivered files are archived under ``archive_root``, which is inside the root by default.
    """

    def __init__(self, spark: SparkSession, root: str, archive_root: str | None = None):
        self.spark = spark
        self.root = HadoopFolder(spark, root).uri
        self.archive_root = HadoopFolder(
            spark, archive_root or self.path("archive")
        ).uri
        table = self.table

        bronze_log = self._pointer("bronze")
        self.bronze = table("bronze/raw_sales_records", schemas.BRONZE, bronze_log)
        self.loaded_files = table(
            "audit/loaded_files", schemas.LOADED_FILES, bronze_log
        )

        silver_log = self._pointer("silver")
        self.silver = table(
            "silver/sales_records", schemas.SILVER, silver_log, ORDER_MONTH_SPEC
        )
        self.rejection_log = table("silver/rejection_log", schemas.REJECTS, silver_log)
        self.held_lines = table("silver/held_lines", schemas.BRONZE, silver_log)
        self.feed_loads = table("audit/feed_loads", schemas.FEED_LOADS, silver_log)
        self.replay_log = table("audit/replay_log", schemas.REPLAY_LOG, silver_log)

        master_log = self._pointer("master")
        self.master_lists = {
            name: table(f"master/{name}", schemas.MASTER_LIST, master_log)
            for name in schemas.DIMENSIONS
        }

        gold_log = self._pointer("gold")
        self.dimensions = {
            name: table(f"gold/dim_{name}", schemas.dimension(name), gold_log)
            for name in schemas.DIMENSIONS
        }
        self.fact = table("gold/fact_sales", schemas.FACT, gold_log, FACT_MONTH_SPEC)
        self.watermarks = table("audit/watermarks", schemas.WATERMARKS, gold_log)
        self.feed_watermarks = table(
            "audit/feed_watermarks", schemas.WATERMARKS, gold_log
        )
        self.load_log = table("audit/load_log", schemas.LOAD_LOG, gold_log)

        live_log = self._pointer("live")
        self.live_orders = table(
            "silver/live_orders", schemas.LIVE_ORDERS, live_log, ORDER_MONTH_SPEC
        )
        self.live_rejects = table(
            "silver/live_rejection_log", schemas.REJECTS, live_log, REJECT_DAY_SPEC
        )
        self.live_totals = table(
            "gold/live_monthly_totals", schemas.MONTHLY_TOTALS, live_log
        )
        self.live_revenue = table(
            "gold/live_monthly_revenue", schemas.MONTHLY_REVENUE, live_log
        )

        failures_log = self._pointer("failures")
        self.failure_alerts = table(
            "observability/failure_alerts", schemas.FAILURE_ALERTS, failures_log
        )
        self.failed_attempts = table(
            "observability/failed_attempts",
            schemas.FAILED_ATTEMPTS,
            failures_log,
            ATTEMPT_DAY_SPEC,
        )

        self.file_log = table("audit/file_ingestion_log", schemas.FILE_LOG)
        self.reject_history = table("silver/reject_history", schemas.REJECT_HISTORY)
        self.quarantine = table("silver/quarantine", schemas.REJECTS)
        self.nameless_members = table("master/nameless_members", schemas.MASTER_MEMBERS)
        self.fact_history = table(
            "gold/fact_sales_history", schemas.SALE, layout=FACT_MONTH_SPEC
        )
        self.dashboard_rollup = table("gold/dashboard_rollup", schemas.DASHBOARD_ROLLUP)
        self.task_runs = table(
            "observability/task_runs", schemas.TASK_RUNS, layout=RUN_DAY_SPEC
        )
        self.test_results = table("observability/test_results", schemas.TEST_RESULTS)
        self.row_counts = table("observability/layer_row_counts", schemas.ROW_COUNTS)
        self.freshness = table("observability/freshness", schemas.FRESHNESS)
        self.line_outcomes = table("observability/line_outcomes", schemas.LINE_OUTCOMES)
        self.alerts = table("observability/alerts", schemas.ALERTS)

    @property
    def tables(self) -> dict[str, Table]:
        """The predefined tables keyed by name, such as ``gold/fact_sales``."""
        candidates = [
            *vars(self).values(),
            *self.master_lists.values(),
            *self.dimensions.values(),
        ]
        tables = (table for table in candidates if isinstance(table, Table))
        return {table.path.removeprefix(f"{self.root}/"): table for table in tables}

    def create_views(self, layer: str = "") -> None:
        """Register temporary views, such as ``gold_fact_sales``, for all tables or one layer.

        Each view is a snapshot of the current version and includes any partition column for pruning.
        """
        table_names = {
            table: name for name, table in self.tables.items() if name.startswith(layer)
        }
        for commit_log in {table.pointer for table in table_names}:
            for version in current(
                *(table for table in table_names if table.pointer is commit_log)
            ):
                view_name = table_names[version.table].replace("/", "_")
                version.prunable_rows.createOrReplaceTempView(view_name)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        commit_log: CommitLog | None = None,
        layout: PartitionSpec | None = None,
    ) -> Table:
        """Return the named warehouse table, partitioned if ``layout`` is given."""
        if layout:
            return PartitionedTable(
                self.spark, self.path(name), schema, layout, commit_log
            )
        return Table(self.spark, self.path(name), schema, commit_log)

    def _pointer(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(f"pointers/{name}"))
