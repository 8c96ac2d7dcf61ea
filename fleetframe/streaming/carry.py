"""Ordered per-vehicle stream processing that avoids skew from keying state by vehicle.

A stateful function keyed by VIN would send all rows for a high-volume vehicle to one task. Instead,
the state store is keyed by vehicle and time, and only buffers samples until the watermark passes
them. Each micro-batch then runs through the time-sliced batch operators, together with a few state
rows per vehicle carried over from earlier batches (the *carry*).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetframe.sources.tables import Table, empty_dataframe
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.event_time import with_settling_time, with_settling_watermark
from fleetframe.streaming.runtime import Streams, run_with_noop_sink

_STATE_COMPACTION_INTERVAL = (
    8  # state is read on every commit, so it is compacted more often than other tables
)


@dataclass(frozen=True)
class StatefulLogic:
    """A stateful transformation from frames to the table ``name``.

    events: aggregates frames by ``vin`` and ``settles_at``.
    results: computes a batch's output from its finalized events and the previous state. The output is
        upserted if ``key`` is set and appended otherwise.
    next_carry: computes the full new state from the batch, previous state and output. With ``carry_by_vehicle``,
        the state has one row per VIN, and only rows for vehicles in the batch are passed in and replaced.
    """

    name: str
    events: Callable[[DataFrame], DataFrame]
    carry_schema: str
    results: Callable[[DataFrame, DataFrame], DataFrame]
    next_carry: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    key: tuple[str, ...] = ()
    carry_by_vehicle: bool = False

    def _carries(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"carries/{self.name}")

    def _carry_for(
        self, batch_df: DataFrame, state_table: Table, batch_id: int
    ) -> DataFrame:
        # Empty batches write no state, so find the most recent batch that did.
        last_commit_id = next(
            filter(state_table.has_seen, reversed(range(batch_id))), None
        )
        if last_commit_id is None:
            return empty_dataframe(batch_df.sparkSession, self.carry_schema)
        return (
            state_table.read_keys(batch_df.select("vin").distinct())
            if self.carry_by_vehicle
            else state_table.read_commit(last_commit_id)
        )

    def start(self, streams: Streams, frames: DataFrame) -> None:
        """Start the query that updates the table from a stream of frames in arrival order.

        Output and state are both committed under the batch ID, state last. A batch that fails
        between the two commits is retried from the same state without writing duplicates.
        """
        events_df = self.events(with_settling_watermark(streams, frames, self.name))
        empty_batch = empty_dataframe(streams.spark, events_df.schema)
        empty_state = empty_dataframe(streams.spark, self.carry_schema)
        output_table = streams.warehouse.table(self.name).create(
            self.results(empty_batch, empty_state).schema, self.key
        )
        state_table = self._carries(streams.warehouse).create(
            empty_state.schema, ["vin"] if self.carry_by_vehicle else []
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if state_table.has_seen(batch_id):
                run_with_noop_sink(batch_df)
                return
            try:
                if batch_df.persist().count():
                    state_df = self._carry_for(batch_df, state_table, batch_id)
                    output_table.commit(self.results(batch_df, state_df), batch_id)
                    state_table.commit(
                        self.next_carry(
                            batch_df, state_df, output_table.read_commit(batch_id)
                        ),
                        batch_id,
                    )
            finally:
                batch_df.unpersist()
            streams.compact_if_due(output_table, batch_id)
            if self.carry_by_vehicle:
                streams.compact_if_due(
                    state_table, batch_id, _STATE_COMPACTION_INTERVAL
                )

        streams.each_commit(events_df, self.name, process_batch)

    def read_with_open(
        self, warehouse: Warehouse, pending_frames: DataFrame
    ) -> DataFrame:
        """Return the table merged with provisional results for ``pending_frames``, without writing anything."""
        batch_df = self.events(with_settling_time(pending_frames))
        state_table = self._carries(warehouse)
        committed_df = warehouse.read(self.name)
        provisional_df = self.results(
            batch_df,
            self._carry_for(
                batch_df, state_table, max(state_table.commits(), default=-1) + 1
            ),
        )
        return (
            committed_df.join(provisional_df, list(self.key), "left_anti")
            if self.key
            else committed_df
        ).unionByName(provisional_df)
