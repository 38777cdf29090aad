"""Record each task of a run in the run log."""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target

from starmill import schemas
from starmill.errors import RunStoppedError
from starmill.functions.times import to_utc
from starmill.session import create_literal_df
from starmill.warehouse import Warehouse


@dataclass
class Attempt:
    """A single task attempt. The task may set ``records_processed``."""

    task_id: str
    status: str
    started_at: datetime | None = None
    finished_at: datetime | None = None
    error_message: str | None = None
    records_processed: int | None = None


class TaskLog:
    """Logs each task when it ends. Tasks that never start due to a failure are logged as skipped.

    Entries are written in a background thread, so logging does not block the next task.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        run_time: datetime,
        tasks: Sequence[str],
        stop_after: str | None = None,
    ):
        if stop_after is not None and stop_after not in tasks:
            raise ValueError(f"{stop_after} is not one of {', '.join(tasks)}")
        self._warehouse = warehouse
        self._run = (f"{source}__{to_utc(run_time):%Y-%m-%dT%H:%M:%S}", source)
        self._waiting = list(tasks)
        self._stop_after = stop_after
        self._stopping = False
        self._writer = ThreadPoolExecutor(1)
        self._writes: list[Future] = []

    def close(self) -> None:
        """Log unstarted tasks as skipped and wait for all pending writes."""
        if self._waiting:
            self._write([Attempt(task, "skipped") for task in self._waiting])
        self._writer.shutdown()
        for future in self._writes:
            future.result()

    @contextmanager
    def task(self, name: str) -> Iterator[Attempt]:
        """Time the enclosed block and log it as the named task."""
        self._waiting.remove(name)
        attempt = Attempt(name, "failed", started_at=datetime.now(UTC))
        try:
            if self._stopping:
                raise RunStoppedError(f"the run was stopped after {self._stop_after}")
            yield attempt
            attempt.status = "success"
            self._stopping = name == self._stop_after
        except BaseException as error:
            attempt.error_message = f"{type(error).__name__}: {error}"
            raise
        finally:
            attempt.finished_at = datetime.now(UTC)
            self._write([attempt])

    def _write(self, attempts: list[Attempt]) -> None:
        spark = self._warehouse.spark
        rows = [
            (str(uuid.uuid4()), *self._run, *vars(attempt).values())
            for attempt in attempts
        ]

        @inheritable_thread_target(spark)
        def append_rows() -> None:
            self._warehouse.task_runs.append(
                create_literal_df(spark, rows, schemas.TASK_RUNS)
            )

        self._writes.append(self._writer.submit(append_rows))
