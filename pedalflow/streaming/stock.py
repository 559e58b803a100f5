"""Each station's stock of bikes over the trip stream, to warn when its dock runs low.

A station's balance begins each date at 0, falls with every departure and rises
with every arrival. Its lowest value tells how many bikes the dock needed at
midnight. Trips may come in any order, so the state of a date keeps each station's
net change at every moment of the day. That is bounded by the day, however many
trips there are. Many stations share one state, since each call of a Python function
costs far more than the few moves that a station has on one date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pedalflow.functions import is_blank_name, station_key
from pedalflow.operators.sql_rules import sql_blank, sql_key, with_ctes
from pedalflow.operators.trips import CLEAN_NEW_TRIPS_CTE
from pedalflow.streaming.tables import read_latest, run_to_end, write_update_log
from pedalflow.streaming.trips import StreamFolders, unified_trip_appends

LOWS_SCHEMA = "station string, date date, bikes_needed long, lowest_us long"
#: Each date's stations are dealt over so many states, which tasks can follow side by side. Checkpoints hold for one number only.
SHARES = 16
#: The names, lowest balances and their moments of all stations; then each move's place in ``names``, moment and net change.
STATE_SCHEMA = "names array<string>, needed array<long>, lowest array<long>, station array<int>, us array<long>, change array<long>"


def station_moves(trips: DataFrame) -> DataFrame:
    """(station, date, us, change) for both ends of every trip, ``us`` being microseconds since midnight."""
    ends = [
        F.struct(F.col(f"{end}_station").alias("name"), F.col(f"{end}_time").alias("at"), F.lit(change).alias("change"))
        for end, change in (("start", -1), ("end", 1))
    ]
    minutes = F.hour("at") * 60 + F.minute("at")
    us = minutes.cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), "at") * 1_000_000).cast("long")
    moves = trips.select(F.inline(F.array(*ends))).where(~is_blank_name("name") & F.col("at").isNotNull())
    return moves.select(station_key("name").alias("station"), F.to_date("at").alias("date"), us.alias("us"), "change")


def _lowest(station: np.ndarray, us: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bikes needed, moment of the lowest balance) of each station, of moves sorted by station and moment; (0, -1) if none is needed."""
    first = np.flatnonzero(np.diff(station, prepend=-1))
    total = np.cumsum(change)
    balance = total - (total - change)[first][station]
    low = np.lexsort((us, balance, station))[first]
    short = balance[low] < 0
    return np.where(short, -balance[low], 0), np.where(short, us[low], -1)


def _follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new moves to the day's, and return the lowest balance of each station where it, or its moment, has changed."""
    names, needed, lowest, *moves = state.get if state.exists else ([], [], [], [], [], [])
    new = pd.concat(parts)
    places, stations = pd.factorize(np.concatenate([np.array(names, object), new["station"].to_numpy(object)]))  # known names keep their places
    station = np.concatenate([np.array(moves[0], np.int64), places[len(names) :]])
    us, change = (np.concatenate([np.array(old, np.int64), new[c].to_numpy(np.int64)]) for old, c in zip(moves[1:], ("us", "change"), strict=True))
    order = np.lexsort((us, station))
    station, us, change = station[order], us[order], change[order]
    # At one moment, arrivals and departures count together: arrivals come first.
    moment = np.flatnonzero((np.diff(station, prepend=-1) != 0) | (np.diff(us, prepend=-1) != 0))
    station, us, change = station[moment], us[moment], np.add.reduceat(change, moment)
    now = _lowest(station, us, change)
    before = [np.append(np.array(old, np.int64), np.full(len(stations) - len(names), none)) for old, none in ((needed, 0), (lowest, -1))]
    state.update((stations.tolist(), *(column.tolist() for column in (*now, station, us, change))))
    changed = (now[0] != before[0]) | (now[1] != before[1])
    if changed.any():
        yield pd.DataFrame({"station": stations[changed], "date": key[0], "bikes_needed": now[0][changed], "lowest_us": now[1][changed]})


def station_lows(trip_stream: DataFrame) -> DataFrame:
    """The lowest balance of each station and date whenever it changes. 0 takes an earlier warning back."""
    moves = station_moves(unified_trip_appends(trip_stream))
    shares = moves.withColumn("share", F.pmod(F.xxhash64("station"), F.lit(SHARES))).groupBy("date", "share")
    return shares.applyInPandasWithState(_follow, LOWS_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def streaming_station_stock(spark: SparkSession, trip_stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Follow the stream to its present end and return the stations and dates that ran short of bikes.

    Warnings are in the update log from the batch on that brings them.
    """
    lows = station_lows(trip_stream)
    run_to_end(lows, folders.checkpoint, lambda batch, batch_id: write_update_log(batch, folders.output, batch_id), output_mode="update")
    found = read_latest(spark, folders.output, ["station", "date"], lows.schema).where("bikes_needed > 0")
    time = F.make_dt_interval(secs=(F.col("lowest_us") / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return found.select("station", "date", "bikes_needed", (F.col("date").cast("timestamp_ntz") + time).alias("lowest_at"))


STATION_STOCK_SQL = with_ctes(CLEAN_NEW_TRIPS_CTE) + f""", moves AS (
  SELECT {sql_key('start_station')} AS station, start_time AS moment, -1 AS change FROM clean_new WHERE duration > 0 AND NOT {sql_blank('start_station')}
  UNION ALL SELECT {sql_key('end_station')}, end_time, 1 FROM clean_new WHERE duration > 0 AND NOT {sql_blank('end_station')}),
balances AS (
  SELECT station, CAST(moment AS DATE) AS date, moment, sum(change) OVER (PARTITION BY station, CAST(moment AS DATE) ORDER BY moment, change DESC
    ROWS UNBOUNDED PRECEDING) AS balance FROM moves)
SELECT station, date, CAST(-min(balance) AS BIGINT) AS bikes_needed, arg_min(moment, (balance, moment)) AS lowest_at
FROM balances GROUP BY station, date HAVING min(balance) < 0"""
