"""When a worker's failure rate changed.

A worker's attempts are counted by hour in Spark; what is left of a worker is one
row an hour, few enough to search all divisions into periods for the best one.
A period fits the better the more its rate explains of its outcomes, and each
period costs a fixed amount, so that chance alone makes no new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatag.operators.extraction import failed_flag

PERIOD_COST = 12.0
# Sums of fits this close to each other count as equal.
EQUAL = 1e-9


def _fit(attempts: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Log-likelihood of the outcomes under the period's own rate."""
    def weigh(part: np.ndarray) -> np.ndarray:
        return np.where(part > 0, part * np.log(np.maximum(part, 1) / attempts), 0.0)

    return weigh(failures) + weigh(attempts - failures)


def best_division(attempts: np.ndarray, failures: np.ndarray, cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the best division start, as places in the two lists.

    Of equally good divisions the one with fewer periods is taken, then the one
    with earlier starts. A start that is already worse than a division ending
    where it would go on can never lead to the best one and is given up.
    """
    total, failed = (np.concatenate([[0], np.cumsum(part)]) for part in (attempts, failures))
    value = np.zeros(len(total))
    starts: list[tuple[int, ...]] = [()]
    open_starts = np.array([0])
    for end in range(1, len(total)):
        fits = value[open_starts] + _fit(total[end] - total[open_starts], failed[end] - failed[open_starts])
        value[end] = fits.max() - cost
        equal = open_starts[fits >= fits.max() - EQUAL]
        starts.append(min(((*starts[s], int(s)) for s in equal), key=lambda found: (len(found), found)))
        open_starts = np.append(open_starts[fits >= value[end] - EQUAL], end)
    return list(starts[-1])


def steady_periods(attempts: DataFrame, cost: float = PERIOD_COST) -> DataFrame:
    """``worker, period, started_at, ended_at, attempts, failures, failure_rate``.

    Attempts of one UTC hour stay together; an attempt without an outcome counts
    as failed. Every attempt is in exactly one period.
    """
    time = F.unix_micros("attempted_at")
    hourly = attempts.groupBy("worker", F.floor(time / 3_600_000_000).alias("hour")).agg(
        F.min(time).alias("started"), F.max(time).alias("ended"), F.count("*").alias("attempts"),
        F.count_if(failed_flag()).alias("failures"))

    def divide(hours: pa.Table) -> pa.Table:
        rows = hours.sort_by("hour")
        tried, failed = (rows[name].to_numpy() for name in ("attempts", "failures"))
        starts = best_division(tried, failed, cost)
        ends = [*starts[1:], rows.num_rows]
        return pa.table({
            "worker": rows["worker"].take(starts), "period": pa.array(range(1, len(starts) + 1), pa.int32()),
            "started": rows["started"].take(starts), "ended": rows["ended"].take([end - 1 for end in ends]),
            "attempts": np.add.reduceat(tried, starts), "failures": np.add.reduceat(failed, starts)})

    found = hourly.groupBy("worker").applyInArrow(
        divide, "worker string, period int, started long, ended long, attempts long, failures long")
    return found.select("worker", "period", F.timestamp_micros("started").alias("started_at"),
                        F.timestamp_micros("ended").alias("ended_at"), "attempts", "failures",
                        (F.col("failures") / F.col("attempts")).alias("failure_rate"))
