"""Join the unit log stream with the readings stream to capture the load before each trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.functions.times import to_day, interval_literal
from loadswing.functions.values import all_not_null
from loadswing.operators.joins import union_all
from loadswing.operators.unit_log import TRIP_CONTEXT, get_distinct_trips, trip_context
from loadswing.sources.stored import BatchLog, partition_names
from loadswing.streaming.job import StreamJob

_BATCH_LOG_SCHEMA = "day date, batch bigint"
_READING_SCHEMA = f"reading_id bigint, unit string, local_time timestamp_ntz, mwsel double, {_BATCH_LOG_SCHEMA}"
_TRIP_SCHEMA = (
    f"entry_id bigint, unit string, trip_time timestamp_ntz, {_BATCH_LOG_SCHEMA}"
)
_PAIR_SCHEMA = (
    "entry_id bigint, reading_id bigint, unit string, "
    f"seconds_before double, mwsel double, {_BATCH_LOG_SCHEMA}"
)


def union_streams(readings: DataFrame, unit_log: DataFrame) -> DataFrame:
    """Union the two streams so that they share micro-batches and a checkpoint."""
    return union_all(
        [
            readings.select("unit", "local_time", "reading_id", "mwsel"),
            unit_log.select("unit", "local_time", "entry_id", "entry_kind"),
        ]
    )


class TripContextStream(StreamJob):
    """Joins each trip to the readings shortly before it and appends the pairs to `trip_context`.

    Consumes the output of `union_streams`. Each pair is written by the batch in which the second
    of its two rows arrives.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.readings = BatchLog(spark, f"{output}/readings", _READING_SCHEMA, "day")
        self.trips = BatchLog(spark, f"{output}/trips", _TRIP_SCHEMA, "day")
        self.pairs = BatchLog(spark, f"{output}/trip_context", _PAIR_SCHEMA, "day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("unit", "local_time"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("local_time")
        join_interval = interval_literal(TRIP_CONTEXT)
        days_in_range = F.explode(
            F.array(
                to_day(event_time - join_interval), to_day(event_time + join_interval)
            )
        )
        days = partition_names(batch_df, days_in_range)
        for batch_log in (self.readings, self.trips, self.pairs):
            batch_log.compact(days, batch_id)
        is_new = F.col("batch") == batch_id
        is_old = F.col("batch") < batch_id

        new_readings = batch_df.filter(F.isnotnull("reading_id")).drop(
            "entry_id", "entry_kind"
        )
        self.readings.append(
            new_readings.withColumn("day", to_day(event_time)), batch_id
        )
        new_trips = get_distinct_trips(batch_df).join(
            self.trips.read(days).filter(is_old), "entry_id", "anti"
        )
        self.trips.append(new_trips.withColumn("day", to_day("trip_time")), batch_id)

        readings = self.readings.read(days)
        trips = self.trips.read(days)
        pairs = trip_context(readings, trips.filter(is_new)).unionByName(
            trip_context(readings.filter(is_new), trips.filter(is_old))
        )
        self.pairs.append(
            pairs.withColumn("day", to_day("trip_time")).drop("trip_time"), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read().drop("day", "batch")
