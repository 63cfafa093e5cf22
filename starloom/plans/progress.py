"""Track completed refresh steps in the target so that a restarted run can skip them."""

from threading import Lock

from pyspark.sql import functions as F

from starloom.sources.stores import TableStore


class RefreshLog:
    """Log of the steps completed by the latest run with a `run_id` on a target.

    A run without an ID records nothing. Every run invalidates the steps of other runs when it
    starts, because it is about to overwrite their tables.
    """

    TABLE = "refresh_log"

    def __init__(self, store: TableStore, run_id: str | None = None):
        self._store = store
        self._run_id = run_id
        self._lock = Lock()
        entries = store.read(self.TABLE).collect() if store.exists(self.TABLE) else []
        self._finished = [entry.step for entry in entries]
        if any(entry.run_id != run_id for entry in entries):
            self.forget()

    def has_finished(self, step: str) -> bool:
        """Return whether any attempt of this run has already completed the step."""
        return step in self._finished

    def finish(self, step: str) -> None:
        """Record that a step's tables have been fully written."""
        if self._run_id is not None:
            with self._lock:
                self._record([*self._finished, step])

    def forget(self) -> None:
        """Clear all recorded steps."""
        if self._finished:
            self._record([])

    def _record(self, steps: list[str]) -> None:
        entries = self._store.spark.tvf.explode(
            F.lit(steps).cast("array<string>")
        ).toDF("step")
        run_id = F.lit(self._run_id).cast("string")
        self._store.write(self.TABLE, entries.withColumn("run_id", run_id))
        self._finished = steps
