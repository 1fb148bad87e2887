"""Driver loops over DataFrames that keep plans short.

A round's new state refers to the previous state more than once (a join of
the state with itself through the adjacency table), so an unbroken plan would
double in size every round. Each state is therefore checkpointed to the
session's checkpoint folder (by default every round): the plan of the next
round starts from the written state, and a lost machine costs one round.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from linkwise.session import checkpoint_dir, new_run_id, workspace_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the session's work folder and read back, so that the planner knows its true size.

    A checkpoint hands on the size that was estimated for its plan. Where a
    round joins its state with something made from that state, the estimate is at least
    squared, and after some rounds the planner multiplies numbers of millions of digits.
    """
    path = workspace_dir(df.sparkSession, "rounds", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StateKeeper:
    """Holds the current state of an iteration and releases the previous one."""

    def __init__(self, df: DataFrame, checkpoint_every: int = 1):
        checkpoint_dir(df.sparkSession)
        self.every = max(1, checkpoint_every)
        self.round = 0
        self._persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._previous = None
        self.current = self._persisted

    def advance(self, new: DataFrame, written: bool = False) -> DataFrame:
        """Make ``new`` the state; it is checkpointed on every ``checkpoint_every``-th round.

        ``written``: the caller has already checkpointed ``new``.
        """
        self.round += 1
        if not written and self.round % self.every == 0:
            new = new.checkpoint(eager=True)
        persisted = new.persist(StorageLevel.MEMORY_AND_DISK)
        self._previous, self._persisted = self._persisted, persisted
        self.current = persisted
        return persisted

    def release_previous(self) -> None:
        """Drop the previous state once the new one has been materialised."""
        if self._previous is not None:
            self._previous.unpersist()
            self._previous = None


@contextmanager
def static_plans(spark, partitions: int | None = None):
    """Run the rounds of an iteration with plans fixed before they start.

    Adaptive execution re-optimises the remaining plan after every stage. A
    block of chained rounds has a stage per round, so that work grows with
    the square of the block length (eight rounds of label propagation took
    ten times longer with it). Iterations do not need it: their joins meet a
    pre-partitioned adjacency table, and hub vertices are split up front (see
    :func:`linkwise.operators.centrality.index_graph`). The previous setting
    is restored afterwards. ``partitions`` sets the shuffle partitions of the
    rounds to match the adjacency table's partitioning, so a round shuffles
    only the state and the messages, never the adjacency. The settings are
    session-wide while the loop runs: jobs started meanwhile from other
    threads of the same session see them too.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
