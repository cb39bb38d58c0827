"""As-of joins of dated events with a daily series."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from filingwake.operators.joins import attach, can_broadcast, estimate_size_bytes

# Events with the same key and day are spread over this many salt values. Adaptive query execution alone can't
# handle the skew: it uses compressed size, so it underestimates a huge group of near-identical texts.
N_SALTS = 256


@dataclass(frozen=True)
class Lookup:
    """Selects the nearest series day after (or before) the event date plus `offset_days` calendar days."""

    name: str
    forward: bool
    offset_days: int = 0
    allow_exact: bool = False


@dataclass(frozen=True)
class AsOfJoin:
    """An as-of join of events, unique by `event_id`, to a series on the join `key` and each side's date column.

    Series rows with a null date are ignored. Among duplicates of a key and date, the lowest `sequence` is kept.
    """

    key: str
    event_date: str
    event_id: str
    series_date: str
    sequence: str

    @property
    def slot(self) -> list[str]:
        """The salted join key that identifies a row of `matches`. Every event maps to exactly one slot."""
        return [self.key, self.event_date, "salt"]

    def matches(
        self,
        events: DataFrame,
        series: DataFrame,
        lookups: Sequence[Lookup],
        compact: bool = False,
    ) -> DataFrame:
        """Return one row per `slot` that has events, with a struct of the matched series row for each lookup.

        The match distance is unbounded; a struct holds nulls when the series has no day in the lookup direction.

        The series is first deduplicated by key and day, and the events by slot. The number of days then bounds
        each window partition, however many rows the key has, and all lookups share one shuffle.
        A `compact` series already has few rows per key and day, so it is deduplicated after that shuffle and
        needs no additional one. The result is the same either way.
        """
        value_columns = [
            name for name in series.columns if name not in (self.key, self.series_date)
        ]
        series_rows = series.selectExpr(
            self.key, f"unix_date({self.series_date}) AS day", *value_columns
        )
        event_keys = events.selectExpr(
            self.key, f"unix_date({self.event_date}) AS day", self._salt
        )
        combined = series_rows.unionByName(
            event_keys.distinct() if compact else event_keys, allowMissingColumns=True
        )
        combined = combined.where("day IS NOT NULL")
        daily_rows = (
            (combined.repartition(self.key) if compact else combined)
            .groupBy(self.key, "day", "salt")
            .agg(
                expr("if(salt IS NULL, day, NULL) AS series_day"),
                *[
                    expr(f"min_by({name}, {self.sequence}) AS {name}")
                    for name in value_columns
                ],
            )
        )
        match_exprs = [self._match(lookup, value_columns) for lookup in lookups]
        matched = daily_rows.selectExpr(
            self.key,
            f"date_from_unix_date(day) AS {self.event_date}",
            "salt",
            *match_exprs,
        )
        return matched.where("salt IS NOT NULL")

    def attach(
        self,
        events: DataFrame,
        per_slot: DataFrame,
        in_place: bool = True,
        deal: Callable[[DataFrame], DataFrame] = lambda df: df,
        meet: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Left-join the fixed-width columns computed for each `slot` onto the events.

        With `in_place`, intended for wide rows, `per_slot` is broadcast if it fits. It has at most one row per
        event, so its size can be bounded from the event keys without computing it. If it is too large, it is joined
        to those keys first and then to the events on `event_id`, so events bucketed by that id are not shuffled.
        Disable `in_place` for narrow rows that are expensive to compute: they are then computed concurrently with
        the series lookup.

        `deal` repartitions the result by a column derived from the event id and date. For a join on id, it is
        applied to both sides first to co-partition them, so wide rows are shuffled only once.
        If `deal` is opaque to the optimizer, also pass `meet`, which repartitions and left-joins both sides in one step.
        """
        size_bytes = (
            estimate_size_bytes(events.select(self.key), widened_to=per_slot.schema)
            if in_place
            else math.inf
        )
        salted_events = events.selectExpr("*", self._salt)
        if not in_place or can_broadcast(per_slot, size_bytes):
            return deal(
                attach(salted_events, per_slot, self.slot, "left", size_bytes).drop(
                    "salt"
                )
            )
        keys = [self.event_id, *self.slot]
        per_event = attach(
            salted_events.select(keys), per_slot, self.slot, "inner", size_bytes
        ).dropDuplicates(keys)
        if meet:
            return meet(events, per_event.drop("salt"))
        events, per_event = deal(events), deal(per_event).drop(*self.slot)
        join_keys = [name for name in events.columns if name in per_event.columns]
        return events.join(per_event.hint("merge"), join_keys, "left")

    def nearer(self, lookup: Lookup, current: str, candidate: str) -> Column:
        """Return the nearer of two matches from different parts of a series, as a lookup on the full series would."""
        current_day = f"{current}.{self.series_date}"
        candidate_day = f"{candidate}.{self.series_date}"
        return expr(f"""CASE WHEN {candidate_day} IS NULL THEN {current}
                     WHEN {current_day} {"<" if lookup.forward else ">"} {candidate_day} THEN {current}
                     WHEN {current_day} = {candidate_day} AND {current}.{self.sequence} < {candidate}.{self.sequence} THEN {current}
                     ELSE {candidate} END""")

    @property
    def _salt(self) -> str:
        return f"pmod(hash({self.event_id}), {N_SALTS}) AS salt"

    def _match(self, lookup: Lookup, value_columns: Sequence[str]) -> str:
        """Build the SQL expression for a lookup's struct of matched values.

        Forward lookups sort descending: an expanding window frame is evaluated in one pass, while an
        UNBOUNDED FOLLOWING frame is recomputed for every row. Each value has its own window function,
        so the optimizer can prune unused ones."""
        sort_order, nearest_agg = ("DESC", "min") if lookup.forward else ("ASC", "max")
        target_offset = -lookup.offset_days if lookup.forward else lookup.offset_days
        frame_end = target_offset if lookup.allow_exact else target_offset - 1
        over_clause = (
            f"OVER (PARTITION BY {self.key} ORDER BY day {sort_order} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {abs(frame_end)} {'FOLLOWING' if frame_end > 0 else 'PRECEDING'})"
        )
        value_fields = [
            f"{nearest_agg}_by({name}, series_day) {over_clause} AS {name}"
            for name in value_columns
        ]
        date_field = f"date_from_unix_date({nearest_agg}(series_day) {over_clause}) AS {self.series_date}"
        return f"struct({', '.join([date_field, *value_fields])}) AS {lookup.name}"
