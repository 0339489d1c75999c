"""The state of each job just before each of its commands.

A command is a small map from a job's state to its next one, and commands in a
row make up such a map together. So a job's commands need not be in one task.
They are sorted by job and order of arrival over all partitions. Each
partition first works out where its last job ends, for each state in which
its first one may begin. Chaining those few rows gives every partition its
true start, and a second pass gives each command the state it meets.

A status only moves forward, from pending over assigned and in progress to
completed, or to cancelled. It changes at the first command, after the change
before, that leads on from it. So a batch of rows is worked out by a few array
operations for all its jobs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crewflow.operators.ordering import PARTITION, sorted_by_range

OTHER, PENDING, ASSIGNED, IN_PROGRESS, COMPLETED, CANCELLED = range(-1, 5)
TO_ASSIGNED, CANCEL, START, COMPLETE, REASSIGN = range(1, 6)
# The status after each kind of command, by its number.
_LEADS_TO = np.array([OTHER, ASSIGNED, CANCELLED, IN_PROGRESS, COMPLETED, ASSIGNED])
# Stand for no id, and for the technician that the job had before.
_NONE, _KEPT = -(2 ** 63), -(2 ** 63) + 1
_COLUMNS = ["job_id", "_kind", "_to_tech", "_s0", "_tech0"]


class JobState(NamedTuple):
    job: int
    status: int
    technician: int


def states_before(job: np.ndarray, kind: np.ndarray, to_technician: np.ndarray, status: np.ndarray,
                  technician: np.ndarray, carried: JobState | None) -> tuple[np.ndarray, np.ndarray, JobState]:
    """Status and technician before each row, and the state after the last one.

    Rows are sorted by job and arrival. ``kind`` is 0 for a command that can
    never be accepted. ``status`` and ``technician`` are those of the snapshot;
    ``carried`` replaces them for the first job if it began in rows before these.
    """
    count = len(job)
    starts = np.flatnonzero(np.append(True, job[1:] != job[:-1]))
    own, row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, count))), np.arange(count)
    status, technician = status[starts], technician[starts]
    if carried and carried.job == job[0]:
        status[0], technician[0] = carried.status, carried.technician

    def first(kinds: tuple[int, int], since: np.ndarray) -> np.ndarray:
        """Per job, the first row of these kinds after the given one; the number of rows if there is none."""
        return np.minimum.reduceat(np.where(np.isin(kind, kinds) & (row > since[own]), row, count), starts)

    kinds = np.append(kind, 0)
    left_pending = first((TO_ASSIGNED, CANCEL), np.where(status == PENDING, -1, count))
    assigned = np.where(status == ASSIGNED, -1, np.where(kinds[left_pending] == TO_ASSIGNED, left_pending, count))
    left_assigned = first((START, CANCEL), assigned)
    working = np.where(status == IN_PROGRESS, -1, np.where(kinds[left_assigned] == START, left_assigned, count))
    left_working = first((COMPLETE, CANCEL), working)

    before, after = status[own], status[-1]
    for change in (left_pending, left_assigned, left_working):
        before = np.where(row > change[own], _LEADS_TO[kinds[change]][own], before)
        after = _LEADS_TO[kinds[change[-1]]] if change[-1] < count else after
    names = ((row == left_pending[own]) & (kind == TO_ASSIGNED)
             | (kind == REASSIGN) & (row > assigned[own]) & (row < left_assigned[own]))
    # The last row so far that named a technician, if it is one of the same job.
    named = np.append(-1, np.maximum.accumulate(np.where(names, row, -1)))
    held = np.where(named[:-1] >= starts[own], to_technician[named[:-1]], technician[own])
    last = to_technician[named[-1]] if named[-1] >= starts[-1] else technician[-1]
    return before, held, JobState(int(job[-1]), int(after), int(last))


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    defaults = [_NONE, 0, _NONE, OTHER, _NONE]
    return [batch.column(name).fill_null(default).to_numpy(zero_copy_only=False).astype(np.int64)
            for name, default in zip(_COLUMNS, defaults)]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where a partition's last job ends, if its first one begins as in the snapshot or in each state that can change."""
    assumed, ends, part, first = [OTHER, PENDING, ASSIGNED, IN_PROGRESS], [], None, None
    for batch in batches:
        if batch.num_rows:
            columns = _arrays(batch)
            if not ends:
                part, first = batch.column(PARTITION)[0].as_py(), int(columns[0][0])
                ends = [None] + [JobState(first, status, _KEPT) for status in assumed[1:]]
            ends = [states_before(*columns, carried)[2] for carried in ends]
    if ends:
        yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "assumed": status, **end._asdict()}
                                          for status, end in zip(assumed, ends)])


def _carried_over(summaries: list) -> dict[int, JobState]:
    """The state in which the first job of a partition goes on, for those where it began in an earlier one."""
    ways: dict[tuple[int, int], dict[int, JobState]] = {}
    for row in summaries:
        ways.setdefault((row.part, row.first), {})[row.assumed] = JobState(row.job, row.status, row.technician)
    carried, state = {}, None
    for (part, first), ends in sorted(ways.items()):
        if state is None or state.job != first:
            state = ends[OTHER]
            continue
        carried[part] = state
        end = ends.get(state.status, ends[OTHER])
        if end.job != first:
            state = end
        elif state.status in (PENDING, ASSIGNED, IN_PROGRESS):
            state = end._replace(technician=state.technician if end.technician == _KEPT else end.technician)
    return carried


def with_states(commands: DataFrame) -> DataFrame:
    """Adds ``_before`` and ``_held``: the job's status and technician as each command finds them.

    ``commands`` has ``seq`` and, as numbers, ``job_id``, ``_kind``, ``_to_tech`` (the technician that an
    accepted command sets), and ``_s0`` and ``_tech0``, the job's status and technician at the start.
    """
    ordered = sorted_by_range(commands, ["job_id", "seq"])
    carried = _carried_over(ordered.select(PARTITION, *_COLUMNS).mapInArrow(
        _summarise, "part long, first long, assumed long, job long, status long, technician long").collect())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if not batch.num_rows:
                continue
            state = state or carried.get(batch.column(PARTITION)[0].as_py())
            before, held, state = states_before(*_arrays(batch), state)
            yield (batch.append_column("_before", pa.array(before.astype(np.int32)))
                   .append_column("_held", pa.array(held, mask=held == _NONE)))

    schema = T.StructType(ordered.schema.fields + [T.StructField("_before", T.IntegerType()), T.StructField("_held", T.LongType())])
    return ordered.mapInArrow(apply, schema).drop(PARTITION)
