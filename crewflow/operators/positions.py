"""Technician positions from device pings.

Pings are redelivered, buffered for hours or days, and sometimes carry no
usable fix. The newest ping per technician wins by ``(ts, seq)``, so a late
ping never replaces a newer one. The per-technician choice is a partial
``max`` over a struct: a device sending a large share of all pings costs one
row per map task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.ordering import neighbour_in_group

PING_COLUMNS = ["seq", "ts", "technician_id", "lat", "lon", "source", "accuracy_m"]


def usable_pings(positions: DataFrame) -> DataFrame:
    """Pings with a fix inside the coordinate ranges (redelivered copies kept)."""
    return positions.where(C.is_usable_position())


def clean_positions(technicians: DataFrame, positions: DataFrame) -> DataFrame:
    """Usable, non-(0, 0) pings of known technicians, one per seq."""
    known = technicians.select(F.col("id").alias("technician_id"))
    # Redelivered pings are exact copies, so distinct keeps one per seq.
    return (usable_pings(positions).where(~C.is_null_island())
            .join(known, "technician_id", "left_semi")
            .select(*PING_COLUMNS).distinct())


def latest_positions(technicians: DataFrame, positions: DataFrame) -> DataFrame:
    """Each technician's newest usable ping, nulls when it has none.

    A copy of a ping cannot change a maximum, so copies need no removal.
    """
    newest = (usable_pings(positions)
              .groupBy("technician_id")
              .agg(F.max(F.struct("ts", "seq", "lat", "lon", "source")).alias("_p")))
    return (technicians.select(F.col("id").alias("technician_id"))
            .join(newest, "technician_id", "left")
            .select("technician_id", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"),
                    F.col("_p.source").alias("source"), F.col("_p.ts").alias("ts"),
                    F.col("_p.seq").alias("seq")))


def silent_technicians(technicians: DataFrame, positions: DataFrame, as_of: datetime,
                       hours: int = 24) -> DataFrame:
    """Technicians without a clean ping in the ``hours`` before ``as_of``."""
    clean = (positions.where(C.is_usable_position() & ~C.is_null_island()
                             & (F.col("ts") <= F.lit(as_of)))
             .groupBy("technician_id").agg(F.max("ts").alias("last_ts")))
    return (technicians.select(F.col("id").alias("technician_id"))
            .join(clean, "technician_id", "left")
            .where(F.col("last_ts").isNull() | (F.col("last_ts") < F.lit(as_of - timedelta(hours=hours))))
            .select("technician_id", "last_ts"))


def technician_travel_daily(technicians: DataFrame, positions: DataFrame) -> DataFrame:
    """Clean pings and kilometres travelled per technician and UTC day.

    A leg between two neighbouring pings counts for the day of the later one.
    Neighbours come from a global range order, so the track of a device that
    sends a large share of all pings is spread over many tasks.
    """
    pings = (clean_positions(technicians, positions)
             .select("technician_id", "ts", "seq", F.struct("lat", "lon").alias("_here")))
    tracks = neighbour_in_group(pings, ["technician_id"], ["ts", "seq"], "_here", "_before")
    leg = C.distance_km(F.col("_before.lat"), F.col("_before.lon"), F.col("_here.lat"), F.col("_here.lon"))
    return (tracks.groupBy("technician_id", C.utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"), F.coalesce(F.sum(leg), F.lit(0.0)).alias("km")))
