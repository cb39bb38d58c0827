"""Look up closing prices around each filing's publication date and derive price direction targets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, nvl, pmod, when

from filingwake.functions.targets import FLAT_BAND, banded_direction, direction
from filingwake.operators.asof import AsOfJoin, Lookup
from filingwake.operators.packing import dealt_in_packs, packed_left_join
from filingwake.operators.quote_history import deduplicate_hot_keys

# Maps each horizon to its offset in calendar days. Horizon 1 is simply the next quote after publication.
HORIZON_OFFSETS = {1: 0, 3: 3, 10: 10, 30: 30}
HORIZONS = tuple(HORIZON_OFFSETS)

BEFORE_LOOKUP = Lookup("before", forward=False)
AFTER_LOOKUPS = {
    horizon: Lookup(f"after_{horizon}", True, offset)
    for horizon, offset in HORIZON_OFFSETS.items()
}
LOOKUPS = (BEFORE_LOOKUP, *AFTER_LOOKUPS.values())

PERIOD_COLUMN = "publication_period"
_TASK_COLUMN = "task"
EVENT_KEY = ("ticker", "publication_date")
QUOTE_JOIN = AsOfJoin(
    *EVENT_KEY, event_id="report_id", series_date="quote_date", sequence="quote_id"
)
_QUOTE_MATCH_TYPE = "struct<quote_date: date, quote_id: bigint, close_price: double>"
QUOTE_MATCH_FIELDS = ", ".join(
    f"{lookup.name} {_QUOTE_MATCH_TYPE}" for lookup in LOOKUPS
)

CLOSE_COLUMNS = tuple(f"close_day_{lookup.name}" for lookup in LOOKUPS)
TARGET_COLUMNS = (
    *(f"target_{horizon}" for horizon in HORIZONS),
    *(f"target_{horizon}_p" for horizon in HORIZONS),
)


def find_quote_matches(
    filings: DataFrame,
    quotes: DataFrame,
    lookups: Sequence[Lookup] = LOOKUPS,
    compact: bool = False,
) -> DataFrame:
    """Return one (quote_date, quote_id, close_price) struct per lookup for each `QUOTE_JOIN.slot` key.

    The first quote loaded for a day is used, and a day still matches if it has no valid close.
    Quotes from a loaded table are `compact`, which saves a shuffle; see `AsOfJoin.matches`.
    """
    closes = quotes.selectExpr(
        "ticker", "quote_date", "quote_id", "nanvl(close_price, NULL) AS close_price"
    )
    return QUOTE_JOIN.matches(filings, closes, lookups, compact)


def with_quote_matches(
    filings: DataFrame,
    quotes: DataFrame,
    lookups: Sequence[Lookup] = LOOKUPS,
    compact: bool = False,
) -> DataFrame:
    """Add the structs from `find_quote_matches` to every filing."""
    return QUOTE_JOIN.attach(
        filings, find_quote_matches(filings, quotes, lookups, compact)
    )


def update_quote_matches(
    matched: DataFrame, quotes: DataFrame, in_place: bool = True, compact: bool = False
) -> DataFrame:
    """Update the output of `with_quote_matches` with new `quotes`, keeping each previous struct as `held_<name>`.

    New quotes only need comparing with a filing's five existing matches, so the quote history isn't reread.
    """
    names = [lookup.name for lookup in LOOKUPS]
    candidates = find_quote_matches(matched, quotes, compact=compact)
    candidates = candidates.withColumnsRenamed(
        {name: f"offered_{name}" for name in names}
    )
    existing = matched.withColumnsRenamed({name: f"held_{name}" for name in names})
    best = {
        name: QUOTE_JOIN.nearer(lookup, f"held_{name}", f"offered_{name}")
        for name, lookup in zip(names, LOOKUPS)
    }
    return QUOTE_JOIN.attach(existing, candidates, in_place).withColumns(best)


def matched_close_columns() -> list[Column]:
    """Return expressions that extract the five `CLOSE_COLUMNS` from the `find_quote_matches` structs."""
    return [
        expr(f"{lookup.name}.close_price AS {close}")
        for lookup, close in zip(LOOKUPS, CLOSE_COLUMNS)
    ]


def with_closes(
    filings: DataFrame, quotes: DataFrame, in_place: bool = True
) -> DataFrame:
    """Add the five `CLOSE_COLUMNS` to every filing. See `AsOfJoin.attach` for `in_place`."""
    return QUOTE_JOIN.attach(filings, _get_closes_per_slot(filings, quotes), in_place)


def with_closes_by_date(filings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Like `with_closes`, but partitioned with `by_publication`. Filings are shuffled only once, at any size."""
    repartition = partial(by_publication, filings=filings)
    return QUOTE_JOIN.attach(
        filings, _get_closes_per_slot(filings, quotes), deal=repartition
    ).drop(PERIOD_COLUMN)


def _get_closes_per_slot(
    filings: DataFrame, quotes: DataFrame, compact: bool = False
) -> DataFrame:
    return find_quote_matches(filings, quotes, compact=compact).select(
        *QUOTE_JOIN.slot, *matched_close_columns()
    )


def with_targets(
    closes: DataFrame, band: float = FLAT_BAND, unknown: int | None = 0
) -> DataFrame:
    """Add the eight `TARGET_COLUMNS`, which are all null if there is no close before publication.

    If the price change can't be computed for any other reason, the target is `unknown` ("not up" by default).
    """
    before, *later = CLOSE_COLUMNS
    labels = [direction(before, after) for after in later] + [
        banded_direction(before, after, band) for after in later
    ]
    fallback = when(isnotnull(before), unknown)
    return closes.withColumns(
        {name: nvl(label, fallback) for name, label in zip(TARGET_COLUMNS, labels)}
    )


def price_filings(
    filings: DataFrame, quotes: DataFrame, in_place: bool = True
) -> DataFrame:
    """Add closes and targets, keeping only filings that have a close before publication."""
    return with_targets(
        with_closes(filings, quotes, in_place).where("close_day_before IS NOT NULL")
    )


def price_filings_by_date(filings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Like `price_filings`, but partitioned as in `by_publication` and shuffled in compressed batches.

    Quotes are shuffled only once, except for skewed tickers with too many quotes for one task.
    """
    num_partitions = _get_shuffle_partitions(filings)

    def repartition_packed(rows: DataFrame) -> DataFrame:
        return dealt_in_packs(
            _with_period(rows, filings), num_partitions, col(PERIOD_COLUMN)
        )

    def join_closes(rows: DataFrame, closes: DataFrame) -> DataFrame:
        dfs = _with_period(rows, filings), _with_period(closes, filings)
        return packed_left_join(
            *dfs, ["report_id", *EVENT_KEY], num_partitions, PERIOD_COLUMN
        )

    return _attach_closes_and_targets(
        filings, quotes, deal=repartition_packed, meet=join_closes
    ).drop(PERIOD_COLUMN)


def price_filings_packed(filings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Like `price_filings`, for unbucketed full-text filings. Quotes are shuffled as in `price_filings_by_date`.

    The texts aren't shuffled if their closes can be broadcast; otherwise they are shuffled in compressed batches.
    Each batch contains every column of `filings`, even those that aren't read downstream.
    """
    num_tasks = _get_shuffle_partitions(filings)

    def join_closes(rows: DataFrame, closes: DataFrame) -> DataFrame:
        dfs = [
            df.withColumn(_TASK_COLUMN, pmod(F.hash("report_id"), lit(num_tasks)))
            for df in (rows, closes)
        ]
        return packed_left_join(
            *dfs, ["report_id", *EVENT_KEY], num_tasks, _TASK_COLUMN
        ).drop(_TASK_COLUMN)

    return _attach_closes_and_targets(filings, quotes, meet=join_closes)


def _attach_closes_and_targets(
    filings: DataFrame, quotes: DataFrame, **hooks: Callable[..., DataFrame]
) -> DataFrame:
    closes = _get_closes_per_slot(
        filings, deduplicate_hot_keys(quotes, ["ticker"]), compact=True
    )
    return with_targets(
        QUOTE_JOIN.attach(filings, closes, **hooks).where(
            "close_day_before IS NOT NULL"
        )
    )


def label_filings(filings: DataFrame, quotes: DataFrame, target: str) -> DataFrame:
    """Like `price_filings`, but add only one of the `TARGET_COLUMNS`, so less data is joined to the filings."""
    labels = with_targets(_get_closes_per_slot(filings, quotes)).select(
        *QUOTE_JOIN.slot, target
    )
    return QUOTE_JOIN.attach(filings, labels).dropna(subset=[target])


def by_publication(rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Range-partition rows derived from `filings` by ascending publication date, without sorting within partitions.

    The partition ID is added as `PERIOD_COLUMN`.
    Spark's range shuffle would first compute all rows, including their text, to sample them. Here the boundaries
    come from daily filing counts, which take only one row per day. A high-volume day is split across partitions.
    """
    return _with_period(rows, filings).repartitionById(
        _get_shuffle_partitions(rows), PERIOD_COLUMN
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_period(rows: DataFrame, filings: DataFrame) -> DataFrame:
    num_partitions = _get_shuffle_partitions(rows)
    offset = "sum(count) OVER (ORDER BY publication_date) - count AS earlier"
    total = "sum(count) OVER () AS total"
    daily_counts = filings.groupBy("publication_date").count()
    daily_counts = daily_counts.selectExpr(
        "publication_date AS dated", f"struct(count, {offset}, {total}) AS day"
    )
    partition_id = expr(
        f"int((day.earlier + pmod(hash(report_id), day.count)) * {num_partitions} div day.total)"
    )
    joined = rows.join(broadcast(daily_counts), expr("publication_date <=> dated"))
    return joined.select(*rows.columns, partition_id.alias(PERIOD_COLUMN))


def unpivot_horizons(rows: DataFrame, **patterns: str) -> DataFrame:
    """Unpivot to one row per `horizon`. `patterns` maps each output column to a source column name template."""
    stack_args = ", ".join(
        pattern.format(horizon)
        for horizon in HORIZONS
        for pattern in ("{}", *patterns.values())
    )
    return rows.selectExpr(
        "*", f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, {', '.join(patterns)})"
    )
