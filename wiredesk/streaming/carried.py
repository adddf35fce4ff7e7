"""Table-backed stateful processing for logic that Spark's streaming aggregations can't express.

``applyInPandasWithState`` sends all rows for a key to one task. Here each step is an ordinary batch plan over the
micro-batch and the stored state, so it can pre-aggregate and split hot keys to handle skew.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wiredesk.storage.scratch import MaterializeFn, scratch_tables
from wiredesk.storage.tables import Table
from wiredesk.streaming.runtime import BatchHandler, Job, LiveResult


class StepResult(NamedTuple):
    emitted: DataFrame
    state: DataFrame


def _start_stateful_query(
    job: Job,
    stream: DataFrame,
    step: Callable[[DataFrame, MaterializeFn], StepResult],
    results: Table,
    state: Table,
    write_state: BatchHandler,
) -> LiveResult:
    """Start a query that runs ``step`` on each micro-batch, writing the results first and the state last.

    Both writes are versioned by batch ID, so a batch replayed after a crash sees the same state and is idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not state.versions.has(batch_id):
            with scratch_tables(stream.sparkSession) as materialize:
                step_result = step(batch, materialize)
                results.add(step_result.emitted, batch_id)
                write_state(step_result.state, batch_id)

    return LiveResult(job.on_batches(stream, process_batch), results.read)


def start_stateful_append(
    job: Job,
    stream: DataFrame,
    step: Callable[[DataFrame, DataFrame, MaterializeFn], StepResult],
    schema: str,
    state_schema: str,
) -> LiveResult:
    """Append the output of ``step(batch, state, materialize)`` and overwrite the state, which must stay small."""
    spark = stream.sparkSession
    results = Table(spark, job.table_path, schema)
    state = Table(spark, job.state_path, state_schema)

    def step_with_state(batch: DataFrame, materialize: MaterializeFn) -> StepResult:
        return step(batch, state.read(), materialize)

    return _start_stateful_query(
        job, stream, step_with_state, results, state, state.replace
    )


def start_stateful_upsert(
    job: Job,
    stream: DataFrame,
    step: Callable[[DataFrame, MaterializeFn], StepResult],
    results: Table,
    state: Table,
) -> LiveResult:
    """Upsert into unbounded state: ``step(batch, materialize)`` looks up its keys and returns only changed rows."""
    return _start_stateful_query(job, stream, step, results, state, state.add)


def start_stateful_summary(
    job: Job,
    stream: DataFrame,
    update_state: Callable[[DataFrame, DataFrame, MaterializeFn], DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    state_schema: str,
) -> LiveResult:
    """Maintain a summary with ``update_state(batch, state, materialize)`` and publish ``build_report(state)``."""
    spark = stream.sparkSession
    state = Table(spark, job.state_path, state_schema)
    results = Table(spark, job.table_path, build_report(state.read()).schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not state.versions.has(batch_id):
            with scratch_tables(spark) as materialize:
                state.replace(update_state(batch, state.read(), materialize), batch_id)
        results.replace(build_report(state.read()), batch_id)

    return LiveResult(job.on_batches(stream, process_batch), results.read)
