"""Record schemas, window specifications and column layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, types as T

# Seconds (or milliseconds) per minute for each supported unit of quote time.
TIME_UNITS = {"seconds": 60, "millis": 60_000}

# Valid quote times lie strictly between these bounds (epoch seconds).
MIN_QUOTE_TIME = 0
MAX_QUOTE_TIME = 10**10

TICK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("entityname", T.StringType()),
        T.StructField("currentstockprice", T.DoubleType()),
        T.StructField("lastupdatedate", T.LongType()),
    ]
)

DEDUP_TICK_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField("isduplicate", T.BooleanType())])

AVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("entityname", T.StringType()),
        T.StructField("windowtime", T.IntegerType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("stockpriceavg", T.DoubleType()),
    ]
)

ALARM_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("entityname", T.StringType()),
        T.StructField("windowtime", T.IntegerType()),
        T.StructField("deviation", T.DoubleType()),
    ]
)

# Largest window-spec table accepted; the specs are configuration, read once.
MAX_WINDOW_SPECS = 1000


@dataclass(frozen=True)
class WindowSpec:
    """One tumbling window size with its alarm tolerance and grace period."""

    windowtime: int
    tolerance: float = 0.0
    grace_minutes: int | None = None

    @property
    def grace(self) -> int:
        return self.windowtime if self.grace_minutes is None else self.grace_minutes

    def size_units(self, time_unit: str) -> int:
        return self.windowtime * TIME_UNITS[time_unit]

    def grace_units(self, time_unit: str) -> int:
        return self.grace * TIME_UNITS[time_unit]


# The configuration the original deployment shipped: 5, 10 and 15 minute
# windows, each with tolerance 0.0 and a grace period equal to its size.
SHIPPED_SPECS = (WindowSpec(5, 0.0, 5), WindowSpec(10, 0.0, 10), WindowSpec(15, 0.0, 15))


def specs_from_frame(df: DataFrame) -> list[WindowSpec]:
    """Read window specs (windowtime, tolerance, grace_minutes) from a small table.

    The table is configuration, so it is brought to the driver; its size is
    checked so a wrong input cannot pull a large table through the driver.
    """
    rows = df.select("windowtime", "tolerance", "grace_minutes").limit(MAX_WINDOW_SPECS + 1).collect()
    if len(rows) > MAX_WINDOW_SPECS:
        raise ValueError(f"window spec table has more than {MAX_WINDOW_SPECS} rows")
    specs = [WindowSpec(int(r.windowtime), float(r.tolerance), int(r.grace_minutes)) for r in rows]
    return sorted(specs, key=lambda s: s.windowtime)


@dataclass(frozen=True)
class TickLayout:
    """Where the tick fields live in an input frame.

    ``order`` is the arrival order, ``key`` the column whose last accepted
    time drops repeats, ``entity`` the series entity for averages, and
    ``scope`` the columns that split the input into independent streams
    (for example a topic partition, each with its own clock and state).
    ``extras`` are carried along with accepted ticks.
    """

    order: str = "seq"
    time: str = "lastupdatedate"
    price: str = "currentstockprice"
    key: str = "entityname"
    entity: str = "entityname"
    scope: tuple[str, ...] = ()
    extras: tuple[str, ...] = ()
