"""When a monthly measure moved to a new level for good, apart from its seasons."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import is_member, whole_minutes

#: Months that a level has at least, so that seasons make none, and what a further level must explain of the misfit.
LEAST_MONTHS, PENALTY = 12, 0.2


def best_levels(trips: list[int], values: list[float], least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Where each level begins: the cut into runs of at least ``least`` months with the smallest misfit.

    A run's misfit is the squared distance of its months from their common mean,
    weighted by trips. Each level after the first costs ``penalty`` of the misfit of
    all months as one. Ties go to fewer levels, then to earlier cuts.
    """
    n, whole = len(trips), sum(t * v for t, v in zip(trips, values, strict=True)) / sum(trips)
    # Sums of deviations from the overall mean lose no digits to its size.
    weight, first, second = [0], [0.0], [0.0]
    for t, v in zip(trips, values, strict=True):
        weight.append(weight[-1] + t)
        first.append(first[-1] + t * (v - whole))
        second.append(second[-1] + t * (v - whole) ** 2)

    def misfit(a: int, b: int) -> float:
        return max(second[b] - second[a] - (first[b] - first[a]) ** 2 / (weight[b] - weight[a]), 0.0)

    cost = penalty * misfit(0, n)
    best: dict[int, tuple[float, int, list[int]]] = {0: (-cost, 0, [])}
    for end in range(1, n + 1):
        starts = [a for a in best if end - a >= least or (a == 0 and end == n)]
        if starts:
            best[end] = min((best[a][0] + misfit(a, end) + cost, best[a][1] + 1, [*best[a][2], a]) for a in starts)
    return best[n][2]


def _starts(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month")
    starts = best_levels(months["trips"].tolist(), (months["amount"] / months["trips"]).tolist())
    return months.iloc[starts][["measure", "month"]]


def metric_level_shifts(trips: DataFrame) -> DataFrame:
    """The levels of mean ride duration and membership percentage, with the change at each.

    Trips are summed by month first. The search then runs on one row per month,
    and the levels' figures come from the same sums.
    """
    month = F.trunc("date", "month").alias("month")
    sums = trips.where("date is not null").groupBy(month).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(whole_minutes("duration")).alias("minutes"), F.count_if(is_member("member_casual")).alias("members")
    )
    measures = {"mean_hours": F.col("minutes") / 60, "member_pct": F.col("members") * 100.0}
    amounts = F.array(*[F.struct(F.lit(name).alias("measure"), amount.alias("amount")) for name, amount in measures.items()])
    months = sums.select("month", "trips", F.inline(amounts))
    starts = months.groupBy("measure").applyInPandas(_starts, "measure string, month date")
    starts = starts.groupBy("measure").agg(F.collect_list("month").alias("starts"))
    first = F.array_max(F.filter("starts", lambda start: start <= F.col("month")))
    levels = months.join(starts, "measure").groupBy("measure", first.alias("first_month")).agg(
        F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"), F.sum("trips").alias("trips"), F.sum("amount").alias("amount")
    )
    levels = levels.withColumn("value", F.col("amount") / F.col("trips")).drop("amount")
    before = F.lag("value").over(Window.partitionBy("measure").orderBy("first_month"))
    return levels.withColumn("change", F.col("value") - before)
