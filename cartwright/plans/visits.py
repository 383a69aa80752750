"""Reports on what visitors do in the shop, from the table ``events``.

One visitor can have a large share of all events (a crawler, or a kiosk in a store), so no report sorts a
visitor's events in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.calendar import clock_micros
from cartwright.operators.running import earlier_maxima, in_ranges
from cartwright.session import scratch_path, written
from cartwright.sinks.files import write_parquet
from cartwright.sources.files import read_tables

_MICROS_PER_MINUTE = 60_000_000


def event_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: events that follow each other within ``gap_minutes``, however long they go on.

    Events of one user in the same stretch of ``gap_minutes`` on the clock belong together anyway. They are
    reduced to one row first, so what is left to sort for a user is bounded by the calendar.
    """
    gap = gap_minutes * _MICROS_PER_MINUTE
    stretch = F.floor(clock_micros("ts") / gap)
    known = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .select("user_id", "ts", "event_id", stretch.alias("stretch")))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    stretches = known.groupBy("user_id", "stretch").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    pause = clock_micros("first") - clock_micros(F.lag("last").over(by_time))
    begins = stretches.withColumn("begin", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    visits = begins.withColumn("visit_start", F.last("begin", ignorenulls=True).over(by_time)).select("user_id", "stretch", "visit_start")
    return (known.join(visits, ["user_id", "stretch"]).groupBy("user_id", "visit_start")
            .agg(F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events")))


def event_funnel(events: DataFrame, steps: Sequence[str] = ("view", "click", "purchase"), limit_hours: float = 24) -> DataFrame:
    """How many users take the first, the first two, ... of the ``steps`` in this order within ``limit_hours``.

    For every event that can be a step, the latest possible start of a chain up to it is carried along:
    it is the latest start among the user's earlier events of the step before.
    """
    at_step = [F.max(F.col("event_type") == step).alias(f"is_{n}") for n, step in enumerate(steps, 1)]
    moments = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
               .groupBy("user_id", clock_micros("ts").alias("at")).agg(*at_step))
    order = [F.col("at").asc()]
    chains = in_ranges(moments, ["user_id"], order).withColumn("start_1", F.when(F.col("is_1"), F.col("at")))
    for n in range(2, len(steps) + 1):
        earlier = earlier_maxima(chains, ["user_id"], order, {"start": F.col(f"start_{n - 1}")})
        chains = written(earlier.withColumn(f"start_{n}", F.when(F.col(f"is_{n}"), F.col("start"))).drop("start"), "chains")
    limit = int(limit_hours * 60 * _MICROS_PER_MINUTE)
    reached = chains.groupBy("user_id").agg(*[F.max(F.col("at") - F.col(f"start_{n}") <= limit).alias(f"step_{n}") for n in range(1, len(steps) + 1)])
    counts = reached.agg(*[F.count_if(f"step_{n}").alias(f"step_{n}") for n in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.col(f"step_{n}").alias("users"),
                              F.try_divide(f"step_{n}", "step_1").alias("share")) for n, step in enumerate(steps, 1)])
    return counts.select(F.inline(rows))


def _properties(events: DataFrame) -> DataFrame:
    """The events with ``found``, their properties as a variant value; null unless they are one JSON object.

    Spark's parser stops after the first value, so the text is also read inside brackets: what follows
    an object then spoils it.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"":'), "props", F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    value = F.try_variant_get(inside, "$['']", "variant")
    whole = listed.isNotNull() & F.schema_of_variant(value).startswith("OBJECT<")
    return events.withColumn("found", F.when(whole, value))


def event_properties(events: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Which properties events of each type carry, with which types of value and how often.

    Missing and unreadable properties are counted too, without a key. With ``quarantine``, events whose
    properties aren't one JSON object, or repeat a key, are written there unchanged.
    """
    read = _properties(events)
    if quarantine:
        write_parquet(read.where("props is not null and found is null").select(*events.columns), quarantine)
    entries = read.select("event_type", "found").lateralJoin(read.sparkSession.tvf.variant_explode(F.col("found").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
             .when(kind == "ARRAY", "array").when(kind == "OBJECT", "object").otherwise("number"))
    unread = read.where("found is null").select(
        "event_type", F.lit(None).cast("string").alias("key"), F.when(F.isnull("props"), "missing").otherwise("invalid").alias("value_type"))
    return (entries.select("event_type", "key", named.alias("value_type")).union(unread)
            .groupBy("event_type", "key", "value_type").agg(F.count("*").alias("events")))


def run_event_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    return event_sessions(*read_tables(spark, tables, "events"), gap_minutes=gap_minutes)


def run_event_funnel(spark: SparkSession, tables: str, steps: Sequence[str] = ("view", "click", "purchase"), limit_hours: float = 24) -> DataFrame:
    return event_funnel(*read_tables(spark, tables, "events"), steps=steps, limit_hours=limit_hours)


def run_event_properties(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    return event_properties(*read_tables(spark, tables, "events"), quarantine=quarantine or scratch_path(spark, "event-properties-rejected"))
