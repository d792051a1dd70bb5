"""What a key holds at each moment when its intervals overlap.

Of all intervals that are live at a moment, the one that started last counts. When
it ends, an earlier one that is still live counts again.

The time line is cut into spans, and each (key, span) is worked out on its own, so a
key with very many intervals is spread over many tasks. A span needs the intervals
that start or end in it, and of those that outlast it only the latest.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 7 * 86400
# The end of an interval that has none.
NEVER = 1 << 52


class _Holder:
    """Follows one key through one span, given its intervals in the order of their starts."""

    def __init__(self, span: int, span_seconds: int):
        self.low, self.high = span * span_seconds, (span + 1) * span_seconds - 1
        self.live: list[tuple] = []  # latest start first
        self.at, self.held = None, None

    def _tell(self, at: int, held: tuple | None) -> Iterator[tuple]:
        """Give out the state before ``at``, once nothing can replace it any more."""
        if self.at is not None and at > self.at:
            yield self.at, self.held
        self.at, self.held = at, held

    def until(self, at: int) -> Iterator[tuple]:
        while self.live and self.live[0][2] <= at:
            end = heappop(self.live)[2]
            while self.live and self.live[0][2] <= end:
                heappop(self.live)
            yield from self._tell(max(self.low, end), self.live[0] if self.live else None)

    def add(self, start: int, end: int, ident: int, value: object) -> Iterator[tuple]:
        at = max(self.low, start)
        yield from self.until(at)
        heappush(self.live, (-start, -ident, end, ident, value))
        yield from self._tell(at, self.live[0])
        yield from self.until(at)

    def finish(self) -> Iterator[tuple]:
        yield from self.until(self.high)
        yield from self._tell(self.high + 1, None)


def held_intervals(intervals: DataFrame, last_second: int | None = None, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Follow each key of ``intervals`` (key, id, value, start, end) through time.

    Times are whole seconds; an interval is live from start until just before end,
    or for ever if end is null. Of intervals with one start, that with the larger
    id counts. Returns key, span, at, id and value: what the key holds from ``at``
    on, until the next row of the same key and span or the span's end. Nulls stand
    for nothing; a span without rows, or the time before its first row, holds
    nothing. What lasts is followed up to ``last_second``, by default the last start or
    end of any interval, which is what ``held_periods`` needs.
    """
    value_type = intervals.schema["value"].dataType.simpleString()
    key_type = intervals.schema["key"].dataType.simpleString()
    span = lambda c: F.floor(F.col(c) / span_seconds).cast("long")
    live = intervals.select(
        "key", F.col("id").cast("long"), "value", "start", F.coalesce("end", F.lit(NEVER)).cast("long").alias("end")
    ).where(F.col("start") < F.col("end"))
    if last_second is None:
        last_second = live.agg(F.max(F.greatest("start", F.when(F.col("end") < NEVER, F.col("end"))))).first()[0] or 0
    own = live.withColumn("span", span("start"))
    ending = live.where((F.col("end") < NEVER) & (span("end") > span("start"))).withColumn("span", span("end"))
    last = F.least(span("end") - 1, F.lit(last_second // span_seconds))
    lasting = (
        live.withColumn("first", span("start") + 1)
        .where(F.col("first") <= last)
        .withColumn("span", F.explode(F.sequence("first", last)))
        .groupBy("key", "span")
        .agg(F.max(F.struct("start", "id", "end", "value")).alias("latest"))
        .select("key", "latest.id", "latest.value", "latest.start", "latest.end", "span")
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holder, group, rows = None, None, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["key", "span", "at", "id", "value"]
            )

        def note(states: Iterator[tuple]) -> None:
            rows.extend((*group, at, *(held[3:] if held else (None, None))) for at, held in states)

        types = None
        for batch in batches:
            types = [batch.schema.field(n).type for n in ("key", "span", "start", "id", "value")]
            for key, at_span, start, ident, end, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, at_span) != group:
                    if holder:
                        note(holder.finish())
                    holder, group = _Holder(at_span, span_seconds), (key, at_span)
                note(holder.add(start, end, ident, value))
            yield flush()
        if holder:
            note(holder.finish())
            yield flush()

    return (
        own.unionByName(ending)
        .unionByName(lasting)
        .select("key", "span", "start", "id", "end", "value")
        .repartition("key", "span")
        .sortWithinPartitions("key", "span", "start", "id")
        .mapInArrow(follow, f"key {key_type}, span long, at long, id long, value {value_type}")
    )


def held_at(events: DataFrame, held: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add ``id`` and ``value``: what each event's ``key`` held at its second ``at``.

    ``held`` comes from ``held_intervals`` with the same spans. Both are sorted
    together by key and span, so no event is compared with all intervals of its key.
    An event with a null key or time gets nulls.
    """
    columns = events.columns
    own = events.select(F.struct(*columns).alias("event"), "key", "at", F.floor(F.col("at") / span_seconds).cast("long").alias("span"))
    timed = F.col("key").isNotNull() & F.col("at").isNotNull()
    states = held.select(
        F.lit(None).cast(own.schema["event"].dataType).alias("event"), "key", "at", "span", F.struct("id", "value").alias("held")
    )
    none = F.lit(None).cast(states.schema["held"].dataType)
    # At the same second the change comes first.
    order = Window.partitionBy("key", "span").orderBy("at", F.col("event").isNotNull())
    latest = F.last("held", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = own.where(timed).withColumn("held", none).unionByName(states).withColumn("held", latest)
    return (
        found.where(F.col("event").isNotNull())
        .unionByName(own.where(~timed).withColumn("held", none))
        .select("event.*", "held.id", "held.value")
    )


def held_periods(held: DataFrame) -> DataFrame:
    """Longest periods in which a key's value stays the same: key, valid_from, valid_to, value.

    ``held`` comes from ``held_intervals``. A key's first period begins when it first
    holds something; from then on there are no gaps, and the last period has a null
    valid_to. Spans are put together by their first and last rows only.
    """
    in_span = Window.partitionBy("key", "span").orderBy("at")
    before = held.groupBy("key", "span").agg(F.max(F.struct("at", "value")).alias("last")).select(
        "key", (F.col("span") + 1).alias("span"), F.col("last.value").alias("before")
    )
    rows = held.withColumn("number", F.row_number().over(in_span)).withColumn("previous", F.lag("value").over(in_span))
    rows = rows.join(before, ["key", "span"], "left").withColumn(
        "previous", F.when(F.col("number") == 1, F.col("before")).otherwise(F.col("previous"))
    )
    changes = rows.where(~F.col("value").eqNullSafe(F.col("previous"))).select("key", "span", "at", "value")
    # One row for each span with a change, however many intervals the key has.
    firsts = changes.groupBy("key", "span").agg(F.min("at").alias("first"))
    later = firsts.select("key", "span", F.lead("first").over(Window.partitionBy("key").orderBy("span")).alias("later"))
    return (
        changes.withColumn("next", F.lead("at").over(in_span))
        .join(later, ["key", "span"])
        .select("key", F.col("at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"), "value")
    )
