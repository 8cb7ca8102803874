"""The monitor's ordered scan, split into buckets of arrival order.

Every stage of the monitor depends on arrival order: the duplicate check
looks at the key's previous tick, the grace rule at the largest quote time
seen so far (over all entities), the running average at the window's earlier
ticks, and the deviation at the series' previous average.

A window function partitioned by entity alone would send a hot entity's whole
history to one task, and the global clock would need one task for all rows.
Instead the ticks are cut into ranges of the order column (buckets). Every
window function is partitioned by bucket, plus its key, and whatever a bucket
needs from the buckets before it arrives as *carry rows*: a few rows per
bucket and key, computed from small per-bucket summaries and unioned in front
of the bucket's ticks. This is the two-level parallel prefix scan, written
with aggregates, window functions and a single shuffle of the ticks by bucket.

Once every tick has its clock, averages depend on the tick's entity alone. The
second pass therefore keeps an entity's ticks together, and only the busiest
entities are cut into pieces, each of one bucket or several, and need carry rows.
Of their windows only those are summed up ahead that reach over the end of a
piece, or hold a series' last tick in it.

Saved state from an earlier run (a previous micro-batch or day) enters the
same way, as bucket -1 or in front of the only bucket, so incremental runs give
exactly the rows of one pass over the whole history.

Prices are summed as decimals: the sum is then exact and associative, so the
split into buckets and runs never changes an average. A price that the decimal
cannot hold exactly (infinite, 10^10 or more, or with over 18 decimals) goes
into a second sum of doubles, which is added when the average is taken. Running
sums count usual prices, of up to six decimals, in whole millionths: that is as
exact, and much faster than decimals.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property
from typing import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tickwatch.functions.expressions import alarm_condition, relative_deviation
from tickwatch.schemas import TIME_UNITS, TickLayout, WindowSpec
from tickwatch.session import checkpoint_root, work_dir

UNBOUNDED = Window.unboundedPreceding
# Order of a bucket's rows: totals of open windows, then each series' last average, then the ticks.
CARRY, SERIES_CARRY, TICK = 0, 1, 2

# Prices summed exactly, and their sums.
PRICE_TYPE = T.DecimalType(28, 18)
SUM_TYPE = T.DecimalType(38, 18)
# Prices below this are summed in millionths if they have no more than six decimals. A
# window can then hold 90 million ticks before a sum leaves its 64 bits.
MILLIONTHS_BELOW = 100_000

# Average number of ticks per bucket.
DEFAULT_ROWS_PER_BUCKET = 500_000
# Average number of ticks per shuffle partition. Larger inputs get more
# partitions, so the memory of a task does not grow with the input.
ROWS_PER_PARTITION = 150_000
# An entity with more ticks than this is cut into pieces of about as many in the second pass.
# A partition gets ten such pieces or more, so that chance does not make some much larger than others.
BUSY_ENTITY_ROWS = 15_000

# Bucket borders: into how many stretches of equal tick count a scope is cut at
# most, and the sketch's accuracy (ranks are off by at most one part in this
# many). Only a scope with more buckets than that also gets cuts of equal width.
STRETCHES = 1_000
SKETCH_ACCURACY = 10_000
# Copies of one tick are many if they reach from one of this many even ranks to the next.
COPY_RANKS = 1_000


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def price_total(exact: Column, rest: Column) -> Column:
    """The two parts of a price sum, exact and double, as one double."""
    return exact.cast("double") + rest


def _last_at_most(ascending: Column, value: Column, most: int) -> Column:
    """Position of the last element that is not above ``value``, found by halves; 0 if all are.

    ``most`` is the largest length that the array can have.
    """
    # Beyond the array's end there is no element, so no step leads there.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.reduce(steps, F.lit(0), lambda at, step: F.when(value >= F.get(ascending, at + step), at + step).otherwise(at))


def _price_parts(price: Column) -> list[Column]:
    """A price as ``_pd``, summed exactly, and ``_pr``, summed as a double."""
    exact = price.try_cast(PRICE_TYPE)
    is_exact = F.coalesce(exact.cast("double") == price, F.lit(False))
    return [F.when(is_exact, exact).otherwise(F.lit(0).cast(PRICE_TYPE)).alias("_pd"),
            F.when(is_exact, F.lit(0.0)).otherwise(price).alias("_pr")]


def _running_price_parts(price: Column) -> list[Column]:
    """The same with ``_pm``: whole millionths of a usual price, which then has no ``_pd`` and adds nothing to ``_pr``."""
    whole = F.rint(price * 1e6)
    usual = (F.abs(price) < MILLIONTHS_BELOW) & (whole / 1e6 == price)
    exact, rest = _price_parts(price)
    return [F.when(usual, whole.cast("long")).otherwise(0).alias("_pm"), F.when(~usual, exact.cast(SUM_TYPE)).alias("_pd"),
            F.when(usual, 0.0).otherwise(rest).alias("_pr")]


def _running_total(millionths: Column, exact: Column, rest: Column) -> Column:
    """The three parts of a running sum as one double, rounded once from the exact sum."""
    # Types that leave room for one more digit, so that the addition drops none.
    wide = T.DecimalType(37, 18)
    both = (millionths.cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast(wide) + F.coalesce(exact.cast(wide), F.lit(0).cast(wide))
    return F.when(exact.isNull() & (F.abs(millionths) < 1 << 53), millionths / F.lit(1e6)).otherwise(both.cast("double")) + rest


@dataclass
class ScanState:
    """State of the monitor after a run, in four small tables.

    keys:    _scope, _k, last_t (time of the last valid tick), kmax (largest time)
    scopes:  _scope, clock (largest time), last_order (largest order seen)
    windows: _scope, _e, windowtime, window_start, cnt, psum, prest -- open windows only
    series:  _scope, _e, windowtime, last_avg (the series' last average)
    """

    keys: DataFrame
    scopes: DataFrame
    windows: DataFrame
    series: DataFrame

    PARTS = ("keys", "scopes", "windows", "series")

    def write(self, path: str) -> None:
        for name in self.PARTS:
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def read(cls, spark, path: str) -> "ScanState":
        return cls(**{name: spark.read.parquet(f"{path}/{name}") for name in cls.PARTS})

    def checkpointed(self) -> "ScanState":
        return ScanState(*(getattr(self, name).checkpoint() for name in self.PARTS))


class MonitorScan:
    """Dedup, grace rule, running averages and deviations over ordered ticks.

    ``ticks`` must hold valid ticks only (see ``is_valid_tick``). Rows that
    share the order value (within a scope) are copies and count once.
    ``clock`` is ``"global"`` (largest time over all keys of the scope) or
    ``"entity"`` (largest time of the tick's own entity; the dedup key must
    then be the entity). ``time_unit`` says how window sizes and grace
    periods are counted in units of the time column.
    """

    def __init__(
        self,
        ticks: DataFrame,
        specs: Sequence[WindowSpec],
        layout: TickLayout = TickLayout(),
        *,
        clock: str = "global",
        time_unit: str = "seconds",
        state: ScanState | None = None,
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
        min_buckets: int | None = None,
        partitions: int | None = None,
        combine_copies: bool = True,
    ):
        if clock not in ("global", "entity"):
            raise ValueError("clock must be 'global' or 'entity'")
        if time_unit not in TIME_UNITS:
            raise ValueError(f"time_unit must be one of {sorted(TIME_UNITS)}")
        if clock == "entity" and layout.key != layout.entity:
            raise ValueError("the entity clock needs the dedup key to be the entity")
        if not specs:
            raise ValueError("at least one window spec is needed")
        self.ticks = ticks
        self.specs = list(specs)
        self.layout = layout
        self.clock = clock
        self.time_unit = time_unit
        self.state = state
        self.combine_copies = combine_copies
        self._materialized = False
        self.rows_per_bucket = rows_per_bucket
        spark = ticks.sparkSession
        self.min_partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.min_buckets = min_buckets or 2 * self.min_partitions

    # ------------------------------------------------------------------ input

    def _scope_expr(self) -> Column:
        scope = self.layout.scope
        if not scope:
            return F.lit(0)
        if len(scope) == 1:
            return F.col(scope[0])
        return F.struct(*[F.col(c) for c in scope])

    def _scope_columns(self) -> list[Column]:
        """Columns that give the scope back its own names in outputs."""
        scope = self.layout.scope
        if not scope:
            return []
        if len(scope) == 1:
            return [F.col("_scope").alias(scope[0])]
        return [F.col(f"_scope.{c}").alias(c) for c in scope]

    @cached_property
    def _base(self) -> DataFrame:
        lay = self.layout
        base = self.ticks.select(
            self._scope_expr().alias("_scope"),
            F.col(lay.order).cast("long").alias("_o"),
            F.col(lay.key).alias("_k"),
            F.col(lay.entity).alias("_e"),
            F.col(lay.time).cast("long").alias("_t"),
            F.col(lay.price).cast("double").alias("_p"),
            *[F.col(c) for c in lay.extras],
        )
        if self.state is not None:
            # Rows at or before the last order already processed are replays.
            seen = self.state.scopes.select("_scope", "last_order")
            base = (
                base.join(F.broadcast(seen), "_scope", "left")
                .where(F.col("last_order").isNull() | (F.col("_o") > F.col("last_order")))
                .drop("last_order")
            )
        return base

    @cached_property
    def _borders(self) -> DataFrame:
        """Per scope: ``knots`` that cut its orders into stretches with about as many
        ticks each, and how many ``parts`` each stretch gets.

        Ticks arrive in trading hours only, so cuts of equal width would leave
        some buckets empty and fill others with several times their share.
        A mergeable quantile sketch finds the knots in one pass. Sketches may
        differ between runs over the same ticks, and all outputs of a scan must
        use the same borders, so this small table is written once.
        """
        ranks = [i / STRETCHES for i in range(STRETCHES + 1)] + [i / COPY_RANKS for i in range(COPY_RANKS + 1)]
        found = self._base.groupBy("_scope").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("_o", ranks, SKETCH_ACCURACY).alias("_ranked"))
        even = F.slice("_ranked", STRETCHES + 2, COPY_RANKS + 1)
        found = found.select("_scope", "n", "_ranked", (F.size(F.array_distinct(even)) <= COPY_RANKS).alias("many_copies"))
        # One row per scope (topic partition).
        total = F.sum("n").over(Window.partitionBy())
        n_buckets = F.greatest(F.lit(self.min_buckets), F.ceil(total / F.lit(self.rows_per_bucket)))
        found = found.withColumn("buckets", F.ceil(F.col("n") / total * n_buckets))
        stretches = F.least("buckets", F.lit(STRETCHES))
        knots = F.transform(F.sequence(F.lit(0).cast("long"), stretches),
                            lambda i: F.get("_ranked", F.round(i * STRETCHES / stretches).cast("int")))
        parts = F.ceil(F.col("buckets") / stretches)
        found = found.select("_scope", "n", "many_copies", knots.alias("knots"), parts.alias("parts"),
                             (stretches * parts).alias("buckets"))
        # Buckets are numbered through all scopes, so that each has a number of its own.
        earlier = Window.partitionBy().orderBy("_scope").rowsBetween(UNBOUNDED, -1)
        first = F.coalesce(F.sum("buckets").over(earlier), F.lit(0))
        checkpoint_root(self.ticks.sparkSession)
        return found.select("_scope", "n", "many_copies", "buckets", F.struct("knots", "parts", first.alias("first")).alias("_cuts")) \
            .checkpoint()

    @cached_property
    def _size(self) -> tuple[int, int, bool]:
        """How many ticks and buckets there are, and whether some tick has very many copies."""
        found = self._borders.agg(F.sum("n"), F.sum("buckets"), F.bool_or("many_copies")).first()
        return found[0] or 0, found[1] or 1, bool(found[2])

    @cached_property
    def partitions(self) -> int:
        """Into how many partitions the second pass hashes ticks and carry rows; all its windows reuse that partitioning."""
        return max(self.min_partitions, -(-self._size[0] // ROWS_PER_PARTITION))

    @cached_property
    def _bucketed(self) -> DataFrame:
        """Valid ticks with their bucket, a range of the order column.

        The knots hold about as many ticks between them, so neither gaps nor
        outlying values fill a single bucket.
        """
        base, cuts = self._base, self._borders.select("_scope", "_cuts")
        if self.layout.scope:
            cuts = cuts.withColumnRenamed("_scope", "_s")
            rows = base.join(F.broadcast(cuts), F.col("_scope").eqNullSafe(F.col("_s")), "left").drop("_s")
        else:
            rows = base.withColumn("_cuts", cuts.select("_cuts").scalar())
        knots, parts = F.col("_cuts.knots"), F.col("_cuts.parts")
        rows = rows.withColumn("_stretch", F.least(_last_at_most(knots, F.col("_o"), STRETCHES), F.size(knots) - 2))
        low = F.get(knots, F.col("_stretch")).cast("double")
        high = F.get(knots, F.col("_stretch") + 1).cast("double")
        part = F.floor((F.col("_o").cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * parts)
        part = F.greatest(F.lit(0), F.least(part, parts - 1))
        bucket = F.col("_cuts.first") + F.col("_stretch") * parts + part
        return rows.withColumn("_b", F.coalesce(bucket, F.lit(0)).cast("int")) \
            .drop("_cuts", "_stretch")

    def _of_this_run(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of the saved state.

        Without a state there is no filter: Spark would move it down to the
        ticks and work out each tick's bucket once more for it.
        """
        return rows if self.state is None else rows.where(F.col("_b") >= 0)

    # ---------------------------------------------------------- pass 1: dedup

    @cached_property
    def _key_summary(self) -> DataFrame:
        """Per (scope, bucket, key): time of the last tick and the largest time."""
        p1 = self._bucketed.groupBy("_scope", "_b", "_k").agg(
            F.max_by("_t", "_o").alias("last_t"), F.max("_t").alias("kmax")
        )
        if self.state is not None:
            p1 = p1.unionByName(
                self.state.keys.select("_scope", F.lit(-1).alias("_b"), "_k", "last_t", "kmax")
            )
        return p1

    @cached_property
    def _key_carry(self) -> DataFrame:
        wk = Window.partitionBy("_scope", "_k").orderBy("_b")
        return self._key_summary.select(
            "_scope", "_b", "_k", "last_t", "kmax",
            F.lag("last_t").over(wk).alias("c_last"),
            F.max("kmax").over(wk.rowsBetween(UNBOUNDED, -1)).alias("c_kmax"),
        )

    @cached_property
    def _bucket_carry(self) -> DataFrame:
        """Largest time over all keys of the scope before each bucket.

        One row per bucket: this table grows with the number of buckets, not
        with the number of ticks.
        """
        pb = self._bucketed.groupBy("_scope", "_b").agg(F.max("_t").alias("bmax"))
        if self.state is not None:
            pb = pb.unionByName(self.state.scopes.select("_scope", F.lit(-1).alias("_b"), F.col("clock").alias("bmax")))
        wb = Window.partitionBy("_scope").orderBy("_b")
        return pb.select("_scope", "_b", F.max("bmax").over(wb.rowsBetween(UNBOUNDED, -1)).alias("c_clock"))

    @cached_property
    def flagged(self) -> DataFrame:
        """Every distinct valid tick with its duplicate flag and clocks.

        Columns: _scope, _b, _o, _k, _e, _t, _p, extras, prev_t (time of the
        key's previous valid tick, null for its first), isduplicate, clock
        (largest time of the scope so far, this tick included), kclock (the
        same for the tick's key) and kmax_before (largest earlier time of the
        key, null for its first tick).
        """
        extras = list(self.layout.extras)
        bucketed = self._bucketed
        _, n_buckets, many_copies = self._size
        if self.combine_copies and many_copies:
            # Copies (same scope and order) are combined before the ticks are
            # shuffled by bucket: the aggregate drops them map-side, so even a
            # group of copies holding a large share of the rows never lands in
            # one task. A few copies are dropped within their bucket below, which
            # saves a shuffle. The summaries aggregate map-side already.
            bucketed = bucketed.dropDuplicates(["_scope", "_o"])
        ticks = bucketed.select(
            "_scope", "_b", F.lit(TICK).alias("_kind"), "_o", "_k", "_e", "_t", "_p", *extras,
            _null("long").alias("c_last"), _null("long").alias("c_kmax"), _null("long").alias("c_clock"),
        )
        carry = (
            self._of_this_run(self._key_carry)
            .join(F.broadcast(self._of_this_run(self._bucket_carry)), ["_scope", "_b"])  # One row per bucket.
            .select(
                "_scope", "_b", F.lit(CARRY).alias("_kind"), _null("long").alias("_o"), "_k",
                _null("string").alias("_e"), _null("long").alias("_t"), _null("double").alias("_p"),
                *[_null(self.ticks.schema[c].dataType.simpleString()).alias(c) for c in extras],
                "c_last", "c_kmax", "c_clock",
            )
        )
        # By number and not by hash, so that no task gets several buckets while another has none.
        rows = ticks.unionByName(carry).repartitionById(min(self.partitions, n_buckets), F.col("_b"))
        in_bucket = Window.partitionBy("_scope", "_b").orderBy("_kind", "_o")
        rows = rows.select(
            "*",
            F.max(F.coalesce("_t", "c_clock")).over(in_bucket.rowsBetween(UNBOUNDED, 0)).alias("clock"),
            (F.lag("_o").over(in_bucket) == F.col("_o")).alias("_copy"),
        ).where(~F.coalesce(F.col("_copy"), F.lit(False)))
        by_key = Window.partitionBy("_scope", "_b", "_k").orderBy("_kind", "_o")
        rows = rows.select(
            "*",
            F.lag(F.coalesce("_t", "c_last")).over(by_key).alias("prev_t"),
            F.max(F.coalesce("_t", "c_kmax")).over(by_key.rowsBetween(UNBOUNDED, -1)).alias("kmax_before"),
        ).where(F.col("_kind") == TICK)
        return rows.select(
            "_scope", "_b", "_o", "_k", "_e", "_t", "_p", *extras, "prev_t",
            F.coalesce(F.col("_t") == F.col("prev_t"), F.lit(False)).alias("isduplicate"),
            "clock",
            F.greatest("kmax_before", "_t").alias("kclock"),
            "kmax_before",
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return self.flagged.where(~F.col("isduplicate"))

    def materialize(self) -> "MonitorScan":
        """Write the first pass (flags and clocks of every valid tick) to the shared working folder.

        The summaries and the second pass then read what was written instead of
        recomputing the first pass, and the lineage of everything after it
        starts there. Call before using any later output.
        """
        if not self._materialized:
            spark = self.ticks.sparkSession
            path = work_dir(spark, "scan")
            self.flagged.write.parquet(path)
            self.__dict__["flagged"] = spark.read.schema(self.flagged.schema).parquet(path)
            self._materialized = True
        return self

    # ------------------------------------------------- fan-out and grace rule

    def _spec_array(self) -> Column:
        return F.array(*[
            F.struct(
                F.lit(s.windowtime).cast("int").alias("windowtime"),
                F.lit(s.size_units(self.time_unit)).cast("long").alias("_size"),
                F.lit(s.grace_units(self.time_unit)).cast("long").alias("_grace"),
                F.lit(float(s.tolerance)).cast("double").alias("tolerance"),
            )
            for s in self.specs
        ])

    def spec_value(self, windowtime: Column, field: str) -> Column:
        expr = None
        for s in self.specs:
            value = {"_size": s.size_units(self.time_unit), "_grace": s.grace_units(self.time_unit)}[field]
            expr = (F.when(windowtime == s.windowtime, F.lit(value)) if expr is None
                    else expr.when(windowtime == s.windowtime, F.lit(value)))
        return expr.cast("long")

    @cached_property
    def fanned(self) -> DataFrame:
        """Each accepted tick once per window size, with its window, the grace decision and its ``_price_parts``."""
        return self._fan_out(self.accepted)

    def _fan_out(self, accepted: DataFrame, price_parts: Callable[[Column], list[Column]] = _price_parts) -> DataFrame:
        clk = F.col("clock") if self.clock == "global" else F.col("kclock")
        rows = accepted.select("*", *price_parts(F.col("_p"))).select("*", F.inline(self._spec_array()))
        rows = rows.withColumn("window_start", F.col("_t") - F.pmod(F.col("_t"), F.col("_size")))
        return rows.withColumn("_clk", clk).withColumn(
            "counted", (F.col("window_start") + F.col("_size")) > (clk - F.col("_grace"))
        )

    @cached_property
    def counted(self) -> DataFrame:
        return self.fanned.where("counted")

    @cached_property
    def dropped(self) -> DataFrame:
        """(tick, size) pairs the grace rule ignores."""
        return self.fanned.where(~F.col("counted"))

    # ------------------------------------------------- pass 2: running means

    @cached_property
    def _pieces(self) -> DataFrame:
        """How the second pass cuts entities with very many ticks, by size: a small table.

        Columns: _ps, _pb, _pe, _pw (scope, first bucket of the piece, entity and
        size), opened and closed (the clock at its first and last tick) and
        last_window (the window of the last tick that counted).
        """
        limit = min(self.rows_per_bucket, BUSY_ENTITY_ROWS)
        checkpoint_root(self.ticks.sparkSession)
        busy = self.accepted.groupBy("_scope", "_e").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit) \
            .select(F.col("_scope").alias("_bs"), F.col("_e").alias("_be")).checkpoint()
        same = F.col("_scope").eqNullSafe(F.col("_bs")) & F.col("_e").eqNullSafe(F.col("_be"))
        # One row per BUSY_ENTITY_ROWS ticks at most.
        ticks = self._fan_out(self.accepted.join(F.broadcast(busy), same, "left_semi"))
        counted_at = F.when(F.col("counted"), F.col("_o"))
        buckets = ticks.groupBy("_scope", "_e", "windowtime", "_b").agg(
            F.count(F.lit(1)).alias("_n"), F.min("_clk").alias("opened"), F.max("_clk").alias("closed"),
            F.max_by("window_start", counted_at).alias("last_window"), F.max(counted_at).alias("last_o"))
        before = Window.partitionBy("_scope", "_e", "windowtime").orderBy("_b").rowsBetween(UNBOUNDED, -1)
        piece = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / limit)
        return buckets.withColumn("_piece", piece).groupBy("_scope", "_e", "windowtime", "_piece").agg(
            F.min("_b").alias("_pb"), F.min("opened").alias("opened"), F.max("closed").alias("closed"),
            F.max_by("last_window", "last_o").alias("last_window"),
        ).select(F.col("_scope").alias("_ps"), "_pb", F.col("_e").alias("_pe"), F.col("windowtime").alias("_pw"),
                 "opened", "closed", "last_window").checkpoint()

    @cached_property
    def _busy(self) -> DataFrame:
        """Entities that the second pass cuts into pieces, with the first buckets of these."""
        return self._pieces.groupBy(F.col("_ps").alias("_bs"), F.col("_pe").alias("_be")).agg(
            F.sort_array(F.collect_set("_pb")).alias("_firsts"))

    def _join_busy(self, rows: DataFrame, how: str) -> DataFrame:
        same = F.col("_scope").eqNullSafe(F.col("_bs")) & F.col("_e").eqNullSafe(F.col("_be"))
        return rows.join(F.broadcast(self._busy), same, how)

    def _by_piece(self, how: str) -> DataFrame:
        """Accepted ticks with their piece as ``_b``: its first bucket, or 0 for an entity that is left whole."""
        first = F.get("_firsts", _last_at_most(F.col("_firsts"), F.col("_b"), self._size[1]))
        return self._join_busy(self.accepted, how) \
            .withColumn("_b", F.when(F.col("_firsts").isNotNull(), first).otherwise(0)).drop("_bs", "_be", "_firsts")

    def _carried(self, sums: DataFrame, saved: DataFrame | None) -> DataFrame:
        """``sums`` of busy entities per piece with their ``saved`` ones as piece -1."""
        if saved is None:
            return sums
        return sums.unionByName(self._join_busy(saved, "left_semi").withColumn("_b", F.lit(-1)), allowMissingColumns=True)

    def _with_saved(self, carry: DataFrame, saved: DataFrame | None) -> DataFrame:
        """``carry`` and the ``saved`` rows of all other entities, which have one piece."""
        if saved is None:
            return carry
        return carry.unionByName(self._join_busy(saved, "left_anti").withColumn("_b", F.lit(0)))

    @cached_property
    def _window_summary(self) -> DataFrame:
        """Per (scope, piece, busy entity, size, window): count and price sum, and
        the totals of the window over all earlier pieces (null if there are none).

        A window that opens and closes within a piece concerns no other, unless a
        series' last average comes from it. All others are left out, so this
        table grows with the number of pieces and not with that of windows.
        """
        piece = (F.col("_scope").eqNullSafe(F.col("_ps")) & (F.col("_b") == F.col("_pb")) & F.col("_e").eqNullSafe(F.col("_pe"))
                 & (F.col("windowtime") == F.col("_pw")))
        reaches_out = ((F.col("window_start") <= F.col("opened"))
                       | (F.col("window_start") + F.col("_size") > F.col("closed") - F.col("_grace"))
                       | (F.col("window_start") == F.col("last_window")))
        counted = self._fan_out(self._by_piece("inner")).where("counted") \
            .join(F.broadcast(self._pieces), piece).where(reaches_out)
        sums = counted.groupBy("_scope", "_b", "_e", "windowtime", "window_start").agg(
            F.count(F.lit(1)).alias("cnt"),
            F.sum("_pd").cast(SUM_TYPE).alias("psum"),
            F.sum("_pr").alias("prest"),
            F.max("_o").alias("last_o"),
        )
        sums = self._carried(sums, self.state and self.state.windows)
        ww = Window.partitionBy("_scope", "_e", "windowtime", "window_start").orderBy("_b")
        before, so_far = ww.rowsBetween(UNBOUNDED, -1), ww.rowsBetween(UNBOUNDED, 0)
        return sums.select(
            "*",
            F.sum("cnt").over(before).alias("c_cnt"),
            F.sum("psum").over(before).cast(SUM_TYPE).alias("c_sum"),
            F.sum("prest").over(before).alias("c_rest"),
            (price_total(F.sum("psum").over(so_far).cast(SUM_TYPE), F.sum("prest").over(so_far))
             / F.sum("cnt").over(so_far)).alias("cum_avg"),
        )

    @cached_property
    def _series_carry(self) -> DataFrame:
        """Per (scope, piece, busy entity, size): the series' last average before the piece."""
        ends = (
            self._of_this_run(self._window_summary)
            .groupBy("_scope", "_b", "_e", "windowtime")
            .agg(F.max_by("cum_avg", "last_o").alias("last_avg"))
        )
        ends = self._carried(ends, self.state and self.state.series)
        we = Window.partitionBy("_scope", "_e", "windowtime").orderBy("_b")
        return ends.select("*", F.lag("last_avg").over(we).alias("c_prev"))

    @cached_property
    def updates(self) -> DataFrame:
        """One row per counted (tick, size): the running average and the
        series' previous average and relative deviation.

        Columns: _scope, _b, _o, _k, _e, _t, _p, windowtime, window_start,
        tolerance, stockpriceavg, previousavg, deviation, extras, alarm.
        """
        # The ticks are spread before the fan-out multiplies the rows, and every window below allows it.
        spread = ["_scope", "_b", "_e"]
        accepted = self._by_piece("left").repartition(self.partitions, *spread)
        ticks = self._fan_out(accepted, _running_price_parts).where("counted").select(
            "_scope", "_b", F.lit(TICK).alias("_kind"), "_o", "_k", "_e", "_t", "_p", "windowtime", "window_start",
            "tolerance", F.lit(1).cast("long").alias("_n"), "_pm", "_pd", "_pr",
            _null("double").alias("c_prev"), *self.layout.extras,
        )
        # Only a window that an earlier piece began, and a series that it updated, need a carry row.
        state = self.state
        open_windows = self._of_this_run(self._window_summary).where("c_cnt is not null").select(
            "_scope", "_b", "_e", "windowtime", "window_start", F.col("c_cnt").alias("cnt"), F.col("c_sum").alias("psum"),
            F.col("c_rest").alias("prest"))
        open_windows = self._with_saved(open_windows, state and state.windows).select(
            "_scope", "_b", F.lit(CARRY).alias("_kind"), "_e", "windowtime", "window_start", F.col("cnt").alias("_n"),
            F.lit(0).cast("long").alias("_pm"), F.col("psum").cast(SUM_TYPE).alias("_pd"), F.col("prest").alias("_pr"))
        last_averages = self._of_this_run(self._series_carry).where("c_prev is not null").select(
            "_scope", "_b", "_e", "windowtime", F.col("c_prev").alias("last_avg"))
        last_averages = self._with_saved(last_averages, state and state.series).select(
            "_scope", "_b", F.lit(SERIES_CARRY).alias("_kind"), "_e", "windowtime", F.col("last_avg").alias("c_prev"))
        carry = open_windows.unionByName(last_averages, allowMissingColumns=True)
        # With the carry rows partitioned like the ticks, no tick row moves again.
        rows = ticks.unionByName(carry.repartition(self.partitions, *spread), allowMissingColumns=True)
        # Sorting compares the first column much faster than the others, so that is a number that tells series apart.
        rows = rows.withColumn("_series", F.xxhash64(*spread, "windowtime"))
        series = ["_series", *spread, "windowtime"]
        in_window = Window.partitionBy(*series, "window_start").orderBy("_kind", "_o").rowsBetween(UNBOUNDED, 0)
        total = _running_total(*[F.sum(c).over(in_window) for c in ("_pm", "_pd", "_pr")])
        rows = rows.select("*", (total / F.sum("_n").over(in_window)).alias("stockpriceavg"))
        is_tick = F.col("_kind") == TICK
        in_series = Window.partitionBy(*series).orderBy("_kind", "_o")
        emitted = F.when(is_tick, F.col("stockpriceavg")).otherwise(F.col("c_prev"))
        rows = rows.select("*", F.lag(emitted).over(in_series).alias("previousavg")).where(is_tick)
        deviation = relative_deviation("previousavg", "stockpriceavg")
        return rows.select(
            "_scope", "_b", "_o", "_k", "_e", "_t", "_p", "windowtime", "window_start", "tolerance",
            "stockpriceavg", "previousavg", deviation.alias("deviation"), *self.layout.extras,
        ).withColumn("alarm", alarm_condition("deviation", F.col("tolerance")))

    @contextmanager
    def kept_updates(self, *columns: str) -> Iterator[DataFrame]:
        """The updates with these columns only, computed once for all that reads them within the block."""
        every = self.updates
        kept = self.__dict__["updates"] = every.select(*columns).persist()
        try:
            yield kept
        finally:
            kept.unpersist()
            self.__dict__["updates"] = every

    # ------------------------------------------------------- named outputs

    def named(self, df: DataFrame, cols: list) -> DataFrame:
        """Select ``cols``, naming the internal columns after the layout."""
        lay = self.layout
        names = {"_o": lay.order, "_k": lay.key, "_e": lay.entity, "_t": lay.time, "_p": lay.price}
        out = []
        for c in cols:
            if isinstance(c, str) and c == "_scope":
                out.extend(self._scope_columns())
            elif isinstance(c, str) and c in names:
                out.append(F.col(c).alias(names[c]))
            else:
                out.append(c)
        return df.select(*out)

    def average_rows(self) -> DataFrame:
        return self.named(self.updates, ["_scope", "_o", "_e", "windowtime", "window_start", "stockpriceavg"])

    def deviation_rows(self) -> DataFrame:
        return self.named(self.updates.where(F.col("previousavg").isNotNull()),
                         ["_scope", "_o", "_e", "windowtime", "previousavg", "stockpriceavg", "deviation"])

    def alarm_rows(self) -> DataFrame:
        return self.named(self.updates.where("alarm"), ["_scope", "_o", "_e", "windowtime", "deviation"])

    def dedup_rows(self) -> DataFrame:
        return self.named(self.accepted, ["_scope", "_o", "_k", "_p", "_t", F.lit(False).alias("isduplicate")]
                         + list(self.layout.extras))

    # ------------------------------------------------------------ end state

    def final_state(self, changes_only: bool = False) -> ScanState:
        """The state after this run, for the next run to continue from.

        With ``changes_only`` keys, windows and series are those that this
        run's ticks touched; scopes are always complete.
        """
        seen = self.flagged if self._materialized else self._base
        keys = seen.groupBy("_scope", "_k").agg(F.max_by("_t", "_o").alias("last_t"), F.max("_t").alias("kmax"))
        scopes = seen.groupBy("_scope").agg(F.max("_t").alias("clock"), F.max("_o").alias("last_order"))
        series = self.updates.groupBy("_scope", "_e", "windowtime").agg(F.max_by("stockpriceavg", "_o").alias("last_avg"))
        if self.state is not None:
            keys = self._continued(keys, self.state.keys, ["_scope", "_k"], changes_only,
                                   F.max_by("last_t", "_run").alias("last_t"), F.max("kmax").alias("kmax"))
            scopes = self._continued(scopes, self.state.scopes, ["_scope"], False,
                                     F.max("clock").alias("clock"), F.max("last_order").alias("last_order"))
            series = self._continued(series, self.state.series, ["_scope", "_e", "windowtime"], changes_only,
                                     F.max_by("last_avg", "_run").alias("last_avg"))
        window = ["_scope", "_e", "windowtime", "window_start"]
        totals = [F.sum("cnt").alias("cnt"), F.sum("psum").cast(SUM_TYPE).alias("psum"), F.sum("prest").alias("prest")]
        state = ScanState(keys=keys, scopes=scopes, series=series, windows=self.counted.select(
            *window, F.lit(1).cast("long").alias("cnt"), F.col("_pd").cast(SUM_TYPE).alias("psum"), F.col("_pr").alias("prest")))
        # Most windows are closed by now and need no totals.
        windows = self.without_closed_windows(state).windows.groupBy(*window).agg(*totals)
        if self.state is not None:
            before = self.without_closed_windows(replace(state, windows=self.state.windows)).windows
            windows = self._continued(windows, before, window, changes_only, *totals)
        return replace(state, windows=windows)

    @staticmethod
    def _continued(now: DataFrame, before: DataFrame, key: list[str], changes_only: bool, *values: Column) -> DataFrame:
        """The saved rows ``before`` brought up to date with those of this run; ``_run`` is 1 for the latter."""
        both = now.withColumn("_run", F.lit(1)).unionByName(before.withColumn("_run", F.lit(0)))
        found = both.groupBy(*key).agg(*values, F.max("_run").alias("_run"))
        return (found.where("_run = 1") if changes_only else found).drop("_run")

    def without_closed_windows(self, state: ScanState) -> ScanState:
        """``state`` without the windows that no later tick can be counted in: end <= clock - grace."""
        if self.clock == "global":
            # One row per scope.
            windows = state.windows.join(F.broadcast(state.scopes.select("_scope", F.col("clock").alias("_clk"))), "_scope")
        else:
            clocks = state.keys.select("_scope", F.col("_k").alias("_e"), F.col("kmax").alias("_clk"))
            windows = state.windows.join(clocks, ["_scope", "_e"])
        size = self.spec_value(F.col("windowtime"), "_size")
        grace = self.spec_value(F.col("windowtime"), "_grace")
        return replace(state, windows=windows.where(F.col("window_start") + size > F.col("_clk") - grace).drop("_clk"))
