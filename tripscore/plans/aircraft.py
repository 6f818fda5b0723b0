"""How delays run through an aircraft's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AIRCRAFT_DAY = ["tail_number", "year", "month", "day"]
LEG_ORDER = ["scheduled_departure", "flight_number", "origin_airport", "destination_airport", "departure_delay"]


def aircraft_delay_chains(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Each unbroken run of late departures of one aircraft on one date, a single one included.

    A leg is late from ``late_minutes`` on; a smaller or unknown delay ends the run. Repeated rows
    count once. ``recovered`` tells whether the aircraft flew on afterwards that day. The legs are
    shuffled once, by aircraft and date: repeats are removed, runs found and summed up in place.
    """
    legs = flights.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull()
                         & F.col("month").isNotNull() & F.col("day").isNotNull())
    legs = legs.repartition(*AIRCRAFT_DAY).distinct()
    # The remaining columns only make the order of otherwise equal legs certain.
    rest = [c for c in legs.columns if c not in (*AIRCRAFT_DAY, *LEG_ORDER)]
    order = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*LEG_ORDER, *rest)
    late = F.coalesce(F.col("departure_delay") >= late_minutes, F.lit(False))
    placed = (legs.withColumn("leg", F.row_number().over(order))
              .withColumn("breaks", F.count(F.when(~late, 1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("legs", F.count(F.lit(1)).over(Window.partitionBy(*AIRCRAFT_DAY))))
    # Late legs with as many breaks before them form one run.
    runs = placed.where(late).groupBy(*AIRCRAFT_DAY, "breaks").agg(
        F.min_by(F.struct("origin_airport", "scheduled_departure", "departure_delay"), "leg").alias("first"),
        F.max_by("departure_delay", "leg").alias("last_delay"), F.count(F.lit(1)).alias("n_legs"),
        F.sum(F.coalesce("late_aircraft_delay", F.lit(0))).cast("long").alias("late_aircraft_minutes"),
        (F.max("leg") < F.max("legs")).alias("recovered"))
    chain = F.row_number().over(Window.partitionBy(*AIRCRAFT_DAY).orderBy("breaks"))
    return runs.select(*AIRCRAFT_DAY, chain.alias("chain"), "first.origin_airport",
                       F.col("first.scheduled_departure").alias("first_departure"),
                       F.col("first.departure_delay").alias("first_delay"), "last_delay", "n_legs",
                       "late_aircraft_minutes", "recovered")
