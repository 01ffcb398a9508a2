"""Keyed running state on streams: one output per input, kept per key across
micro-batches with `applyInPandasWithState`.

Within a micro-batch the rows of a key may come in several pandas chunks and
in any order, so each function gathers them and sorts by the key's order
column before folding them into the state. Across batches, inputs are taken
in arrival (offset) order; the moving average instead waits for the
watermark and emits in event-time order.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# State functions ship by value, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gather(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(chunks)
    rows = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
    return rows.sort_values(order, kind="stable") if len(rows) else rows


CHANGELOG_SCHEMA = "kafka_offset long, is_add boolean, id string, cnt long, avg_temp double"


def _changelog(key, chunks, state: GroupState):
    rows = _gather(chunks, ["kafka_offset"])
    cnt, total = state.get if state.exists else (0, 0.0)
    out = []
    for off, temp in zip(rows["kafka_offset"], rows["temperature"]):
        if cnt > 0:
            out.append((int(off), False, key[0], cnt, total / cnt))
        cnt, total = cnt + 1, total + float(temp)
        out.append((int(off), True, key[0], cnt, total / cnt))
    state.update((cnt, total))
    yield pd.DataFrame(out, columns=["kafka_offset", "is_add", "id", "cnt", "avg_temp"])


def changelog_stream(readings: DataFrame) -> DataFrame:
    """Retraction/insertion pairs of the per-sensor count and mean."""
    return readings.groupBy("id").applyInPandasWithState(
        _changelog, CHANGELOG_SCHEMA, "cnt long, total double", "append",
        GroupStateTimeout.NoTimeout)


ROLLING_MAX_SCHEMA = "kafka_offset long, id string, max_ts long, max_temperature double"


def _rolling_max(key, chunks, state: GroupState):
    rows = _gather(chunks, ["kafka_offset"])
    best = state.get if state.exists else None
    out = []
    for off, ts, temp in zip(rows["kafka_offset"], rows["ts"], rows["temperature"]):
        if best is None or float(temp) > best[0]:
            best = (float(temp), int(ts))
        out.append((int(off), key[0], best[1], best[0]))
    if best is not None:
        state.update(best)
    yield pd.DataFrame(out, columns=["kafka_offset", "id", "max_ts", "max_temperature"])


def rolling_max_stream(readings: DataFrame) -> DataFrame:
    """For every reading, the hottest reading of its sensor so far (the
    earliest wins a tie)."""
    return readings.groupBy("id").applyInPandasWithState(
        _rolling_max, ROLLING_MAX_SCHEMA, "temp double, ts long", "append",
        GroupStateTimeout.NoTimeout)


def _word_updates(key, chunks, state: GroupState):
    n_new = sum(len(c) for c in chunks)
    seen = state.get[0] if state.exists else 0
    state.update((seen + n_new,))
    yield pd.DataFrame({"word": [key[0]] * n_new,
                        "running_cnt": list(range(seen + 1, seen + n_new + 1))})


def word_updates_stream(words: DataFrame) -> DataFrame:
    """One running-count update per word occurrence."""
    return words.groupBy("word").applyInPandasWithState(
        _word_updates, "word string, running_cnt long", "cnt long", "append",
        GroupStateTimeout.NoTimeout)


MOVING_SCHEMA = "kafka_offset long, id string, event_time timestamp, cnt long, avg_temp double"


def _moving(rows_back: int):
    def run(key, chunks, state: GroupState):
        pending, recent = ([], []) if not state.exists else (
            [tuple(p) for p in json.loads(state.get[0])], json.loads(state.get[1]))
        for chunk in chunks:
            for off, t, temp in zip(chunk["kafka_offset"], chunk["event_time"], chunk["temperature"]):
                pending.append((pd.Timestamp(t).value // 1000, int(off), float(temp)))
        wm = state.getCurrentWatermarkMs() * 1000
        pending.sort()
        due = [p for p in pending if p[0] <= wm]
        pending = [p for p in pending if p[0] > wm]
        out = []
        for t_us, off, temp in due:
            recent = (recent + [temp])[-(rows_back + 1):]
            out.append((off, key[0], pd.Timestamp(t_us, unit="us", tz="UTC"), len(recent),
                        sum(recent) / len(recent)))
        if pending:
            state.update((json.dumps(pending), json.dumps(recent)))
            state.setTimeoutTimestamp(pending[0][0] // 1000 + 1)
        else:
            state.update((json.dumps([]), json.dumps(recent)))
        yield pd.DataFrame(out, columns=["kafka_offset", "id", "event_time", "cnt", "avg_temp"])
    return run


def moving_avg_stream(readings: DataFrame, delay: str = "2 seconds", rows_back: int = 2
                      ) -> DataFrame:
    """Count and mean over each reading and up to `rows_back` before it in
    event-time order, emitted once the watermark passes the reading."""
    return (readings.withWatermark("event_time", delay).groupBy("id")
            .applyInPandasWithState(_moving(rows_back), MOVING_SCHEMA,
                                    "pending string, recent string", "append",
                                    GroupStateTimeout.EventTimeTimeout))
