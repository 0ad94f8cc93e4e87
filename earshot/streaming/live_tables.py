"""Keyed tables that are updated by a stream and can be read concurrently by dashboards."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.operators.ranking import keep_max_per_key
from earshot.schemas import ColumnTypes
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import Table, write_noop

FULL, CHANGES = "full", "changes"


class UpsertTable:
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    Every ``compact_after`` batches, a full snapshot is written instead to bound the merge cost. Commits are keyed by
    batch ID, so replays are idempotent. With ``by_value``, the row with the greatest values is treated as the latest,
    regardless of which batch wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: ColumnTypes,
        value_schema: ColumnTypes,
        compact_after: int = 50,
        by_value: bool = False,
    ) -> None:
        self.keys = list(key_schema)
        self.values = list(value_schema)
        self._order = (
            [*value_schema, "batch_id"] if by_value else ["batch_id", *value_schema]
        )
        self._log = Table(
            spark, path, {**key_schema, **value_schema, "batch_id": "bigint"}
        )
        self._compact_after = compact_after
        self._made: dict[str, ManagedDirectory] = {}

    def has_rows_before(self, batch_id: int) -> bool:
        return bool(self._current_loads(batch_id))

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a batch ID. ``narrow`` can filter keys before the merge."""
        loads = self._current_loads(before)
        log_df = self._log.read_loads(loads)
        log_df = narrow(log_df) if narrow else log_df
        return (self._newest(log_df) if len(loads) > 1 else log_df).select(
            *self.keys, *self.values
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows by key."""
        previous_loads = self._current_loads(batch_id)
        updates_df = df.select(
            *self.keys, *self.values, lit(batch_id).alias("batch_id")
        )
        if len(previous_loads) >= self._compact_after:
            self._commit(
                self._newest(
                    self._log.read_loads(previous_loads).unionByName(updates_df)
                ),
                batch_id,
                FULL,
            )
        else:
            self._commit(updates_df, batch_id, CHANGES if previous_loads else FULL)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df.withColumn("batch_id", lit(batch_id)), batch_id, FULL)

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_max_per_key(df, self.keys, self._order)

    def _current_loads(self, before: int | None) -> list[str]:
        """Return the names of the latest full snapshot and the incremental loads after it."""
        loads = [
            name
            for name in self._log.loads()
            if before is None or int(name.split("-")[0]) < before
        ]
        return loads[
            max(
                (index for index, name in enumerate(loads) if name.endswith(FULL)),
                default=0,
            ) :
        ]

    def _commit(self, df: DataFrame, batch_id: int, load_type: str) -> None:
        name = f"{batch_id:012d}-{load_type}"
        if max(self._log.loads(), default=name) > name:
            raise ValueError(
                f"{self._log.path} is ahead of this stream; a new checkpoint needs a new table"
            )
        load_dir = self._log.append(df, name)
        if load_dir is None:
            # A replayed batch must still be evaluated for the stream's state store to advance.
            write_noop(df)
            return
        self._made[name] = load_dir
        # Delete this run's loads that predate the previous version's snapshot. Even in-flight readers do not need them.
        oldest_needed = min(self._current_loads(batch_id), default=name)
        for expired_load in [
            load_name for load_name in self._made if load_name < oldest_needed
        ]:
            self._made.pop(expired_load).remove()
