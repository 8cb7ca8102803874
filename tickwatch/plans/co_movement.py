"""Which entities move together: correlations of daily price changes.

Every entity is compared with every other, in blocks: a task gets two blocks of
entities, each entity as one array of its days, and finds all their
correlations with a few matrix products. It returns only the strongest others
of each entity, so what is shuffled afterwards grows with the entities and not
with their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_ENTITIES = 256
DIGITS = 9

FOUND = "entityname string, other_entity string, common_days long, correlation double"


def _matrix(entities: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes by entity and day, and which of them exist. Each entity is centred and scaled, which keeps correlations."""
    values, known = np.zeros((len(entities), len(days))), np.zeros((len(entities), len(days)))
    for i, (its_days, changes) in enumerate(zip(entities["days"], entities["changes"])):
        at, x = np.searchsorted(days, its_days), np.asarray(changes, dtype=float)
        x = x / (np.abs(x).max() or 1.0)
        values[i, at] = x - np.median(x)
        known[i, at] = 1.0
    return values, known


def _exact(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two equally long rows; NaN if either has only equal values."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float((x @ y) / np.sqrt((x @ x) * (y @ y)))


def correlations(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of ``left`` with every row of ``right``; NaN if a pair doesn't count."""
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _matrix(left, days), _matrix(right, days)
    n = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, x**2 @ in_y.T, in_x @ (y**2).T
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        # Sums lose digits where the common days spread little around a distant mean. Such pairs are done one by one.
        sure = (spread_x > 1e-4 * squares_x) & (spread_y > 1e-4 * squares_y) & (np.minimum(squares_x, squares_y) > 1e-100)
    found[n < min_days] = np.nan
    for i, j in zip(*np.nonzero(~sure & (n >= min_days))):
        _, at_x, at_y = np.intersect1d(left["days"].iloc[i], right["days"].iloc[j], return_indices=True)
        found[i, j] = _exact(np.asarray(left["changes"].iloc[i])[at_x], np.asarray(right["changes"].iloc[j])[at_y])
    return n.astype(int), np.round(np.clip(found, -1.0, 1.0), DIGITS) + 0.0


def _strongest(names: np.ndarray, others: np.ndarray, n: np.ndarray, found: np.ndarray, keep: int) -> pd.DataFrame:
    """The ``keep`` strongest others of each row; ``others`` are sorted, so a stable sort settles ties by name."""
    first = np.argsort(np.where(np.isnan(found), np.inf, -found), axis=1, kind="stable")[:, :keep]
    rows = np.repeat(np.arange(len(names)), first.shape[1])
    at = (rows, first.ravel())
    top = pd.DataFrame({"entityname": names[at[0]], "other_entity": others[at[1]], "common_days": n[at], "correlation": found[at]})
    return top[top["correlation"].notna()]


def co_moving_entities(changes: DataFrame, *, keep: int = 5, min_days: int = 10,
                       block_entities: int = BLOCK_ENTITIES) -> DataFrame:
    """For each entity the ``keep`` others whose changes correlate most with its own.

    ``changes`` has ``entityname, day, change``, one row per entity and day;
    null and non-finite changes are left out. Only days that both entities have
    count. A pair needs ``min_days`` of them, and different values on them.
    """
    usable = changes.where("change is not null and not isnan(change) and abs(change) < double('infinity')")
    # An entity has at most one change a day, which bounds its arrays.
    day = F.struct(F.unix_date("day").alias("day"), "change")
    series = usable.groupBy("entityname").agg(F.array_sort(F.collect_list(day)).alias("d")) \
        .select("entityname", F.col("d.day").alias("days"), F.col("d.change").alias("changes"))
    blocks = F.ceil(usable.agg(F.approx_count_distinct("entityname")).scalar() / F.lit(block_entities))
    placed = series.withColumn("blocks", F.greatest(F.lit(1), blocks).cast("int")) \
        .withColumn("block", F.pmod(F.xxhash64("entityname"), F.col("blocks")).cast("int"))
    # A block meets itself and every other block once.
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "entityname", "days", "changes")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("entityname")
        left, right = group[group["block"] == key[0]], group[group["block"] == key[1]]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["entityname", "other_entity", "common_days", "correlation"])
        n, found = correlations(left, right, min_days)
        names, others = left["entityname"].to_numpy(), right["entityname"].to_numpy()
        if key[0] == key[1]:
            np.fill_diagonal(found, np.nan)
            # The last digit may depend on the side a pair is seen from; one side decides.
            found = np.where(np.tri(len(found), dtype=bool), found.T, found)
            return _strongest(names, others, n, found, keep)
        return pd.concat([_strongest(names, others, n, found, keep), _strongest(others, names, n.T, found.T, keep)])

    found = meetings.groupBy("a", "b").applyInPandas(compare, FOUND)
    place = F.row_number().over(Window.partitionBy("entityname").orderBy(F.desc("correlation"), "other_entity"))
    return found.withColumn("rank", place).where(F.col("rank") <= keep) \
        .select("entityname", "rank", "other_entity", "common_days", "correlation")
