"""Web-traffic models: clean hits, device enrichment, activity date lists, masks and arrays.

Raw page hits carry their time as text. A hit is valid when the text is
exactly a real calendar time ``yyyy-MM-dd HH:mm:ss`` with an optional 1 to 6
digit fraction. Valid hits are parsed once into the ``hits`` table, without
their addresses and times, partitioned by day with repeats kept (hit counts include them),
and every daily load reads one day's partition of it plus the state of the day before.

Daily loads
-----------
users_cumulated          per user, active days newest first (NULL users ignored)
user_devices_cumulated   per user and browser ('NA' when unknown), oldest first
hosts_cumulated          per host, oldest first (anonymous hits count)
array_metrics            per user and month, hits per day of month (dense array)
host_activity_reduced    per host and month, hits and distinct visitors per active day
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, FloatType, IntegerType, StructType

from tablecraft.functions.columns import parse_event_time, valid_event_time
from tablecraft.operators.activity import (
    active_counts,
    activity_bits,
    bits_in,
    datelist_backfill,
    datelist_step,
    growth_counts,
    retention_cohorts,
    streaks,
    trailing_active,
    with_mask_bits,
)
from tablecraft.operators.dedup import deduplicate, duplicate_rows, first_rows_sql, together
from tablecraft.operators.reduced import (
    array_to_daily,
    dense_array_backfill,
    dense_array_step,
    sparse_arrays_backfill,
    sparse_arrays_step,
    sum_arrays,
)
from tablecraft.sources.schemas import ACTIVITY_HITS, DEVICES as DEVICE_REGISTER, HITS, WEB_EVENTS, table_schema
from tablecraft.sources.sinks import (
    every_period,
    new_warehouse,
    partition_path,
    path_exists,
    read_partition,
    read_stored,
    rows_by_period,
    run_periods,
    upsert,
    write_partitions,
    write_period,
    write_table,
    written_partitions,
)
from tablecraft.sources.tables import read_table
from tablecraft.streaming.intake import take_new_files

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
RAW_COLUMNS = WEB_EVENTS.fieldNames()

USERS_CUMULATED = table_schema("user_id string, dates_active nested, date date", dates_active=ArrayType(DateType()))
USER_DEVICES_CUMULATED = table_schema(
    "user_id string, date date, browser_type string, device_activity_datelist nested",
    device_activity_datelist=ArrayType(DateType()),
)
HOSTS_CUMULATED = table_schema("host string, date date, host_activity_datelist nested", host_activity_datelist=ArrayType(DateType()))
ARRAY_METRICS = table_schema(
    "user_id decimal(38,0), month_start date, metric_name string, metric_array nested",
    metric_array=ArrayType(FloatType()),
)
HOST_ACTIVITY_REDUCED = table_schema(
    "month date, host string, hit_array nested, unique_visitors nested, days nested",
    hit_array=ArrayType(IntegerType()), unique_visitors=ArrayType(IntegerType()), days=ArrayType(IntegerType()),
)
LOADS = table_schema("rows bigint, day date")
REFRESHES = table_schema("since date, through date, hits_delivery bigint, devices_delivery bigint, run bigint")

SITE_HITS = "site_hits"
UNKNOWN_BROWSER = "NA"


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# ---------------------------------------------------------------- hits


def parsed_hits(raw: DataFrame, *more: str) -> DataFrame:
    """Valid raw hits with the time parsed and its day, and columns named in ``more``; repeats kept."""
    ts = parse_event_time("event_time")
    return (
        raw.where(valid_event_time("event_time"))
        .select("url", "referrer", "user_id", "device_id", "host", ts.alias("event_time"), *more)
        .withColumn("event_date", F.to_date("event_time"))
    )


def malformed_hits(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is not a valid calendar time, text kept as delivered."""
    return raw.where(~valid_event_time("event_time"))


def clean_hits(raw: DataFrame) -> DataFrame:
    """One row per distinct valid raw row, parsed."""
    return parsed_hits(together(raw.where(valid_event_time("event_time"))).distinct())


def ingest_web_events(spark: SparkSession, raw: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Store clean hits by day and set malformed rows aside.

    Re-running replaces the day partitions it writes and the quarantine table.
    """
    write_partitions(clean_hits(raw), clean_table, ["event_date"], rebalance=True)
    write_table(malformed_hits(raw), quarantine_table)


def activity_hits(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The valid hits of a day range, repeats kept, with the columns that the daily loads read."""
    return parsed_hits(raw).where(F.col("event_date").between(start, end)).select(*ACTIVITY_HITS.fieldNames())


def stage_hits(raw: DataFrame, table: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END) -> None:
    """Write the hits of a day range, partitioned by day, for the daily loads."""
    write_partitions(activity_hits(raw, start, end), table, ["event_date"], rebuild=True, rebalance=True)


def hits_of_day(spark: SparkSession, hits_table: str, day: dt.date) -> DataFrame:
    return read_partition(spark, hits_table, "event_date", day, ACTIVITY_HITS)


def hits_between(spark: SparkSession, hits_table: str, start: dt.date, end: dt.date) -> DataFrame:
    """Hits of a day range; the filter prunes the table to those day partitions."""
    return spark.read.schema(ACTIVITY_HITS).parquet(hits_table).where(F.col("event_date").between(start, end))


def dedup_devices(devices: DataFrame) -> DataFrame:
    """One whole register row per device."""
    return deduplicate(devices, ["device_id"])


def enrich_hits(hits: DataFrame, devices: DataFrame, register_is_unique: bool = False, time: str = "event_time") -> DataFrame:
    """Signed-in hits, one per (device, user, time), with the device's browser.

    ``time`` names the column that tells hits apart; lists of active days need the day alone.
    Hits of unregistered or missing devices keep a NULL browser. The register
    is reduced to one row per device before the left join (unless the caller
    passes a register already reduced), so the join never multiplies hits.
    With a stored register, adaptive skew handling can split a device that
    takes a large share of the hits.
    """
    signed = hits.where(F.col("user_id").isNotNull()).select("device_id", "user_id", time).distinct()
    register = (devices if register_is_unique else dedup_devices(devices)).select("device_id", "browser_type")
    return signed.join(register, on="device_id", how="left").select("user_id", "device_id", "browser_type", time)


# ---------------------------------------------------------------- date lists


def user_activity(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("string").alias("user_id"), "event_date")


def host_activity(hits: DataFrame) -> DataFrame:
    return hits.select("host", "event_date")


def device_activity(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.coalesce(F.col("browser_type"), F.lit(UNKNOWN_BROWSER)).alias("browser_type"),
        "event_date",
    )


class DateList:
    """One date-list model: its schema, key, list column, order and activity source.

    ``activity(hits, register)`` turns hits into (key..., event_date) rows;
    ``register`` is the device register reduced to one row per device, used
    only by the per-browser model.
    """

    def __init__(self, schema: StructType, keys: list[str], list_col: str, newest_first: bool,
                 activity: Callable[[DataFrame, DataFrame | None], DataFrame]):
        self.schema, self.keys, self.list_col = schema, keys, list_col
        self.newest_first, self.activity = newest_first, activity

    def backfill(self, hits: DataFrame, register: DataFrame | None, as_of: dt.date) -> DataFrame:
        acts = self.activity(hits, register)
        out = datelist_backfill(acts, self.keys, "event_date", MONTH_START, as_of, self.list_col, "date", self.newest_first)
        return _typed(out, self.schema)

    def load_day(self, spark: SparkSession, acts: DataFrame, table: str, day: dt.date) -> None:
        """Daily load: read the previous day's state and the day's activity; write the day's state."""
        prev = read_partition(spark, table, "date", day - dt.timedelta(days=1), self.schema)
        step = datelist_step(prev, acts, self.keys, day, self.list_col, "date", self.newest_first)
        write_period(_typed(step, self.schema), table, "date", day)

    def load_days(self, spark: SparkSession, hits: DataFrame, register: DataFrame | None, table: str, days: list[dt.date]) -> None:
        """Write the states of consecutive days at once, from their hits and the stored state of the day before."""
        prev = read_partition(spark, table, "date", days[0] - dt.timedelta(days=1), self.schema)
        acts = prev.select(*self.keys, F.explode(self.list_col).alias("event_date")).unionByName(
            self.activity(hits, register).select(*self.keys, "event_date"))
        state = datelist_backfill(acts, self.keys, "event_date", dt.date(1000, 1, 1), days[-1], self.list_col, "date", self.newest_first).drop("date")
        first = F.greatest(F.datediff(F.array_min(self.list_col), F.lit(days[0])), F.lit(0))
        daily = every_period(state.withColumn("_first", first), "_first", len(days) - 1, "_day")
        daily = daily.withColumn("date", F.date_add(F.lit(days[0]), F.col("_day")))
        listed = daily.withColumn(self.list_col, F.filter(self.list_col, lambda d: d <= F.col("date")))
        write_partitions(_typed(listed, self.schema), table, ["date"])

    def run(self, spark: SparkSession, hits: DataFrame, register: DataFrame | None, table: str,
            start: dt.date, end: dt.date) -> list:
        """Load day by day, from the first day not yet written.

        The activity of all days is stored by day first, so that hits meet the
        device register once rather than once a day.
        """
        acts = self.activity(hits, register).select(*self.keys, "event_date")
        acts = rows_by_period(acts, new_warehouse(spark, "activity"), "event_date")
        return run_periods(spark, table, "date", days_between(start, end),
                           lambda d: self.load_day(spark, acts.where(F.col("event_date") == F.lit(d)), table, d))


USERS = DateList(USERS_CUMULATED, ["user_id"], "dates_active", True, lambda h, r: user_activity(h))
HOSTS = DateList(HOSTS_CUMULATED, ["host"], "host_activity_datelist", False, lambda h, r: host_activity(h))
DEVICES = DateList(
    USER_DEVICES_CUMULATED, ["user_id", "browser_type"], "device_activity_datelist", False,
    lambda h, r: device_activity(enrich_hits(h, r, register_is_unique=True, time="event_date")),
)


def _month_hits(spark: SparkSession, root: str, base: str, through: dt.date = MONTH_END) -> str:
    hits_table = f"{base}/hits"
    stage_hits(read_table(spark, root, "web_events"), hits_table, end=through)
    return hits_table


def stage_register(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Reduce the device register to one row per device once, for every daily load to join.

    A register whose write was stopped is written again.
    """
    path = f"{base}/devices_register"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(dedup_devices(read_table(spark, root, "devices")), path)
    return spark.read.schema(read_table(spark, root, "devices").schema).parquet(path)


def _register_for(spark: SparkSession, model: DateList, root: str, base: str) -> DataFrame | None:
    return stage_register(spark, root, base) if model is DEVICES else None


def _datelist_step_query(spark: SparkSession, root: str, model: DateList, name: str, day: dt.date) -> DataFrame:
    base = new_warehouse(spark, name)
    hits_table, table = _month_hits(spark, root, base, day), f"{base}/{name}"
    register = _register_for(spark, model, root, base)
    before = day - dt.timedelta(days=1)
    if before >= MONTH_START:
        state = model.backfill(hits_between(spark, hits_table, MONTH_START, before), register, before)
        write_partitions(state, table, ["date"])
    model.load_day(spark, model.activity(hits_of_day(spark, hits_table, day), register), table, day)
    return read_partition(spark, table, "date", day, model.schema)


def _datelist_daily_query(spark: SparkSession, root: str, model: DateList, name: str) -> DataFrame:
    base = new_warehouse(spark, name)
    hits, table = activity_hits(read_table(spark, root, "web_events"), MONTH_START, MONTH_END), f"{base}/{name}"
    model.run(spark, hits, _register_for(spark, model, root, base), table, MONTH_START, MONTH_END)
    return read_stored(spark, table, model.schema)


def month_state(spark: SparkSession, root: str, model: DateList, as_of: dt.date = MONTH_END) -> DataFrame:
    """A date-list state as of ``as_of``, built in one aggregation from the raw hits."""
    hits = parsed_hits(read_table(spark, root, "web_events"))
    register = _register_for(spark, model, root, new_warehouse(spark, "register")) if model is DEVICES else None
    return model.backfill(hits.where(F.col("event_date").between(MONTH_START, as_of)), register, as_of)


# ---------------------------------------------------------------- metric arrays


def site_hit_counts(hits: DataFrame) -> DataFrame:
    """Hits per signed-in user and day of month, repeats included."""
    return (
        hits.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.dayofmonth("event_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_hits"))
    )


def array_metrics_backfill(hits: DataFrame, month: dt.date, through: dt.date) -> DataFrame:
    counts = site_hit_counts(hits.where(F.col("event_date").between(month, through)))
    arrays = dense_array_backfill(counts, ["user_id"], "_day", "_hits", through.day, "metric_array")
    return _typed(arrays.withColumn("month_start", F.lit(month)).withColumn("metric_name", F.lit(SITE_HITS)), ARRAY_METRICS)


def load_array_metrics_day(spark: SparkSession, hits_table: str, table: str, day: dt.date) -> None:
    """Upsert each user's site-hit array of the day's month with the day's counts."""
    month = day.replace(day=1)
    current = read_partition(spark, table, "month_start", month, ARRAY_METRICS)
    prev = current.where(F.col("metric_name") == SITE_HITS)
    one = prev.select(F.size("metric_array")).first()  # every load leaves the month's arrays equally long
    longest = one[0] if one else 0
    today = site_hit_counts(hits_of_day(spark, hits_table, day)).select("user_id", "_hits")
    step = dense_array_step(prev, today, ["user_id"], day.day, "_hits", "metric_array", min_length=longest)
    updates = _typed(step.withColumn("month_start", F.lit(month)).withColumn("metric_name", F.lit(SITE_HITS)), ARRAY_METRICS)
    others = current.where(~F.col("metric_name").eqNullSafe(F.lit(SITE_HITS)))  # the updates hold all arrays of this metric
    write_partitions(upsert(others, updates, ["user_id", "month_start", "metric_name"]), table, ["month_start"])


def host_daily_counts(hits: DataFrame) -> DataFrame:
    """Per host and day: signed-in hits (repeats included) and distinct signed-in visitors."""
    return (
        hits.where(F.col("user_id").isNotNull())
        .groupBy("host", F.dayofmonth("event_date").alias("_day"))
        .agg(F.count(F.lit(1)).cast("int").alias("hit_array"), F.countDistinct("user_id").cast("int").alias("unique_visitors"))
    )


def host_reduced_backfill(hits: DataFrame, month: dt.date, through: dt.date) -> DataFrame:
    daily = host_daily_counts(hits.where(F.col("event_date").between(month, through)))
    arrays = sparse_arrays_backfill(daily, ["host"], "_day", ["hit_array", "unique_visitors"])
    return _typed(arrays.withColumn("month", F.lit(month)), HOST_ACTIVITY_REDUCED)


def load_host_reduced_day(spark: SparkSession, hits_table: str, table: str, day: dt.date) -> None:
    """Upsert each active host's monthly arrays with the day's hits and visitors."""
    month = day.replace(day=1)
    current = read_partition(spark, table, "month", month, HOST_ACTIVITY_REDUCED)
    today = host_daily_counts(hits_of_day(spark, hits_table, day))
    step = sparse_arrays_step(current, today, ["host"], day.day, ["hit_array", "unique_visitors"])
    updates = _typed(step.withColumn("month", F.lit(month)), HOST_ACTIVITY_REDUCED)
    merged = upsert(current, updates, ["host", "month"])
    write_partitions(merged, table, ["month"])


def run_logged_days(spark: SparkSession, log_table: str, days: list[dt.date], load: Callable[[dt.date], None]) -> list:
    """Run a daily upsert for each day not yet recorded in its load log.

    The log gets a partition per day after the day's upsert commits. A stop
    between the two re-runs that day, which the upsert makes harmless.
    """
    def one(day: dt.date) -> None:
        load(day)
        log = spark.createDataFrame([(0, day)], LOADS)
        write_partitions(log, log_table, ["day"])

    return run_periods(spark, log_table, "day", days, one)


# ---------------------------------------------------------------- queries


def web_events_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw hits delivered more than once, with their number of copies."""
    return duplicate_rows(read_table(spark, root, "web_events"), "copies")


def web_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate, parse and deduplicate the raw hits; store them by day; return the clean table."""
    base = new_warehouse(spark, "web_events")
    clean, quarantine = f"{base}/web_events_clean", f"{base}/web_events_quarantine"
    ingest_web_events(spark, read_table(spark, root, "web_events"), clean, quarantine)
    return read_stored(spark, clean, HITS)


def devices_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One register row per device."""
    return dedup_devices(read_table(spark, root, "devices"))


def events_device_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Signed-in valid hits with the device's browser, one per (device, user, time)."""
    hits = parsed_hits(read_table(spark, root, "web_events"))
    return enrich_hits(hits, stage_register(spark, root, new_warehouse(spark, "register")), register_is_unique=True)


def users_cumulated_step(spark: SparkSession, root: str) -> DataFrame:
    """Load users_cumulated for 2023-01-31 from the stored 2023-01-30 state."""
    return _datelist_step_query(spark, root, USERS, "users_cumulated", MONTH_END)


def users_cumulated_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load users_cumulated day by day through January 2023; return every daily state."""
    return _datelist_daily_query(spark, root, USERS, "users_cumulated")


def user_devices_cumulated_step(spark: SparkSession, root: str) -> DataFrame:
    """Load user_devices_cumulated for 2023-01-31 from the stored 2023-01-30 state."""
    return _datelist_step_query(spark, root, DEVICES, "user_devices_cumulated", MONTH_END)


def user_devices_cumulated_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load user_devices_cumulated day by day through January 2023; return every daily state."""
    return _datelist_daily_query(spark, root, DEVICES, "user_devices_cumulated")


def hosts_cumulated_step(spark: SparkSession, root: str) -> DataFrame:
    """Load hosts_cumulated for 2023-01-04 from the stored 2023-01-03 state."""
    return _datelist_step_query(spark, root, HOSTS, "hosts_cumulated", dt.date(2023, 1, 4))


def hosts_cumulated_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load hosts_cumulated day by day through January 2023; return every daily state."""
    return _datelist_daily_query(spark, root, HOSTS, "hosts_cumulated")


def month_masks(spark: SparkSession, root: str) -> DataFrame:
    return activity_bits(month_state(spark, root, USERS), ["user_id"], "dates_active", MONTH_END)


def user_activity_bits(spark: SparkSession, root: str) -> DataFrame:
    """Each user's January activity as a 32-bit mask, 31 January in bit 31."""
    bits = with_mask_bits(month_masks(spark, root))
    return bits.select("user_id", "datelist_int", "datelist_bits", F.lit(MONTH_END).alias("date")).orderBy("datelist_int")


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days active in the month and the last week, and daily and weekly activity flags."""
    mask = F.col("datelist_int")
    return month_masks(spark, root).select(
        "user_id",
        bits_in(mask, 1, 31).alias("days_active_month"),
        bits_in(mask, 25, 31).alias("days_active_week"),
        (bits_in(mask, 25, 31) > 0).alias("is_weekly_active"),
        (bits_in(mask, 31, 31) > 0).alias("is_daily_active"),
    )


def user_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current and longest run of consecutive active days per user in January."""
    state = month_state(spark, root, USERS)
    current, longest = streaks(F.col("dates_active"), MONTH_END)
    return state.select(
        "user_id",
        current.alias("current_streak"),
        longest.alias("longest_streak"),
        F.array_max("dates_active").alias("last_active_date"),
    )


def host_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current and longest run of consecutive active days per host in January.

    Read from each host's date list, so a host with a huge share of the hits
    still costs one list of at most 31 days.
    """
    state = month_state(spark, root, HOSTS)
    current, longest = streaks(F.col("host_activity_datelist"), MONTH_END)
    return state.select(
        "host",
        current.alias("current_streak"),
        longest.alias("longest_streak"),
        F.array_max("host_activity_datelist").alias("last_active_date"),
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, trailing seven-day and month-to-date distinct active users, every January day."""
    acts = user_activity(parsed_hits(read_table(spark, root, "web_events")))
    return active_counts(acts, "user_id", "event_date", MONTH_START, MONTH_END, window=7)


def user_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, resurrected, churned and stale users on each January day."""
    acts = user_activity(parsed_hits(read_table(spark, root, "web_events")))
    return growth_counts(acts, "user_id", "event_date", MONTH_START, MONTH_END)


def user_weekly_active_by_browser(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per browser type in the seven days up to each January day."""
    lists = month_state(spark, root, DEVICES)
    return trailing_active(lists, ["browser_type"], "device_activity_datelist", MONTH_END, 7, "weekly_active_users")


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Day-0 to day-7 retention by first active day in January."""
    acts = user_activity(parsed_hits(read_table(spark, root, "web_events")))
    return retention_cohorts(acts, "user_id", "event_date", MONTH_START, MONTH_END, max_day=7)


def device_activity_bits(spark: SparkSession, root: str) -> DataFrame:
    """One January mask per user, OR-ed across the user's browsers."""
    state = month_state(spark, root, DEVICES)
    bits = activity_bits(state, ["user_id", "browser_type"], "device_activity_datelist", MONTH_END, by=["user_id"])
    return bits.select("user_id", "datelist_int", F.lit(MONTH_END).alias("date"))


def host_activity_bits(spark: SparkSession, root: str) -> DataFrame:
    """Each host's January activity as a 32-bit mask, with its number of active days."""
    state = month_state(spark, root, HOSTS)
    bits = activity_bits(state, ["host"], "host_activity_datelist", MONTH_END)
    return bits.select(
        "host", "datelist_int", F.bit_count("datelist_int").cast("int").alias("days_active"), F.lit(MONTH_END).alias("date")
    )


def array_metrics_step(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the site-hit arrays for 2023-01-03 into the table holding 1 and 2 January."""
    day = dt.date(2023, 1, 3)
    base = new_warehouse(spark, "array_metrics")
    hits_table, table = _month_hits(spark, root, base, day), f"{base}/array_metrics"
    prior = array_metrics_backfill(hits_between(spark, hits_table, MONTH_START, day), MONTH_START, day - dt.timedelta(days=1))
    write_partitions(prior, table, ["month_start"])
    load_array_metrics_day(spark, hits_table, table, day)
    return read_stored(spark, table, ARRAY_METRICS)


def array_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Run the site-hit array upsert for every January day; return the table."""
    base = new_warehouse(spark, "array_metrics")
    hits_table, table = _month_hits(spark, root, base), f"{base}/array_metrics"
    run_logged_days(spark, f"{base}/array_metrics_loads", days_between(MONTH_START, MONTH_END),
                    lambda d: load_array_metrics_day(spark, hits_table, table, d))
    return read_stored(spark, table, ARRAY_METRICS)


def month_site_hit_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The January arrays a full month of daily upserts holds, in one aggregation."""
    return array_metrics_backfill(parsed_hits(read_table(spark, root, "web_events")), MONTH_START, MONTH_END)


def site_hits_array_sum(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise sum of all users' January site-hit arrays."""
    arrays = month_site_hit_arrays(spark, root)
    return sum_arrays(arrays, ["metric_name", "month_start"], "metric_array", "summed_array")


def site_hits_daily(spark: SparkSession, root: str) -> DataFrame:
    """The summed January array as one row per metric and day."""
    summed = site_hits_array_sum(spark, root)
    return array_to_daily(summed, ["metric_name"], "month_start", "summed_array", "month_date", "hits")


def host_activity_reduced_step(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the host arrays for 2023-01-05 into the table holding 1 to 4 January."""
    day = dt.date(2023, 1, 5)
    base = new_warehouse(spark, "host_activity_reduced")
    hits_table, table = _month_hits(spark, root, base, day), f"{base}/host_activity_reduced"
    prior = host_reduced_backfill(hits_between(spark, hits_table, MONTH_START, day), MONTH_START, day - dt.timedelta(days=1))
    write_partitions(prior, table, ["month"])
    load_host_reduced_day(spark, hits_table, table, day)
    return read_stored(spark, table, HOST_ACTIVITY_REDUCED)


def host_activity_reduced_daily(spark: SparkSession, root: str) -> DataFrame:
    """Run the host array upsert for every January day; return the table."""
    base = new_warehouse(spark, "host_activity_reduced")
    hits_table, table = _month_hits(spark, root, base), f"{base}/host_activity_reduced"
    run_logged_days(spark, f"{base}/host_activity_reduced_loads", days_between(MONTH_START, MONTH_END),
                    lambda d: load_host_reduced_day(spark, hits_table, table, d))
    return read_stored(spark, table, HOST_ACTIVITY_REDUCED)


def host_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The host January arrays as one row per host and active day."""
    arrays = host_reduced_backfill(parsed_hits(read_table(spark, root, "web_events")), MONTH_START, MONTH_END)
    rows = arrays.select("host", "month", F.inline(F.arrays_zip("days", "hit_array", "unique_visitors")))
    return rows.select(
        "host",
        F.date_add(F.col("month"), F.col("days") - 1).alias("activity_date"),
        F.col("hit_array").cast("long").alias("hits"),
        F.col("unique_visitors").cast("long").alias("unique_visitors"),
    )


def host_daily_unique_visitors_approx(spark: SparkSession, root: str, size: int = 14) -> DataFrame:
    """Approximate distinct signed-in visitors per host and day, with exact hit counts.

    HyperLogLog sketches with up to 2 ** ``size`` registers are merged map-side.
    They stay small for hosts with few visitors and never pass that size.
    """
    hits = parsed_hits(read_table(spark, root, "web_events")).where(F.col("user_id").isNotNull())
    return hits.groupBy("host", F.col("event_date").alias("activity_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id").cast("string"), size)).alias("approx_visitors"),
        F.count(F.lit(1)).alias("hits"),
    )


def take_hits(spark: SparkSession, root: str, base: str) -> str:
    """Store the valid hits of new files by day and delivery; return their table."""
    table = f"{base}/hits"

    def store(raw: DataFrame, delivery: int) -> None:
        hits = parsed_hits(raw).select(*ACTIVITY_HITS.fieldNames(), F.lit(delivery).alias("delivery"))
        write_partitions(hits, table, ["event_date", "delivery"], rebalance=True)

    take_new_files(spark, root, "web_events", f"{base}/intake/hits", store)
    if not path_exists(spark, table):
        write_partitions(spark.createDataFrame([], ACTIVITY_HITS), table, ["event_date"])
    return table


def register_as_of(spark: SparkSession, base: str, delivery: int) -> DataFrame:
    """The device register, one row per device, as it was after a delivery; empty before the first."""
    if delivery < 0:
        return spark.createDataFrame([], DEVICE_REGISTER)
    return spark.read.schema(DEVICE_REGISTER).parquet(partition_path(f"{base}/registers", "delivery", delivery))


def take_devices(spark: SparkSession, root: str, base: str) -> int:
    """Add the devices of new files to the register; return the number of its last delivery, or -1."""

    def store(devices: DataFrame, delivery: int) -> None:
        known = register_as_of(devices.sparkSession, base, delivery - 1)
        write_table(dedup_devices(known.unionByName(devices)), partition_path(f"{base}/registers", "delivery", delivery))

    take_new_files(spark, root, "devices", f"{base}/intake/devices", store)
    return max(map(int, written_partitions(spark, f"{base}/registers", "delivery")), default=-1)


def last_deliveries(spark: SparkSession, hits_table: str, start: dt.date, end: dt.date) -> dict[dt.date, int]:
    """For each stored day of a range, the last delivery with hits of it, read from folder names alone."""
    days = [d for d in map(dt.date.fromisoformat, written_partitions(spark, hits_table, "event_date")) if start <= d <= end]
    return {d: max(map(int, written_partitions(spark, partition_path(hits_table, "event_date", d), "delivery"))) for d in days}


def first_renamed_day(hits: DataFrame, before: DataFrame, after: DataFrame) -> dt.date | None:
    """First day with a hit of a device whose browser differs between two registers."""
    same = (F.col("n.device_id") == F.col("o.device_id")) & F.col("n.browser_type").eqNullSafe(F.col("o.browser_type"))
    renamed = after.alias("n").join(before.alias("o"), same, "left_anti").select("device_id")
    return hits.where("user_id is not null").join(renamed, "device_id", "left_semi").agg(F.min("event_date")).first()[0]


def refresh_day(spark: SparkSession, root: str, base: str, day: dt.date) -> DataFrame:
    """Run every daily activity load through ``day`` and report what each table holds.

    Only files that came since the last call are read from the source. The
    loads start at the first day that is new or gained hits, in whatever month;
    those by browser also at the first day with hits of a device registered
    since. They extend the stored state of the day before; several days are
    built in one pass over their stored hits. Without new files or days nothing
    is read or loaded. The tables are loaded as concurrent Spark jobs from a
    pool of driver threads. What was loaded is noted last, so a run that stopped
    is done again. Hits from before the month of the first call are left out.
    """
    hits_table, register = take_hits(spark, root, base), take_devices(spark, root, base)
    notes, start = f"{base}/refreshes", day.replace(day=1)
    last = read_stored(spark, notes, REFRESHES).orderBy(F.desc("run")).first()
    since, end = (min(start, last.since), max(day, last.through)) if last else (start, day)
    delivered = last_deliveries(spark, hits_table, since, end)
    if last and since == last.since:
        late = [d for d, delivery in delivered.items() if delivery > last.hits_delivery]
        first = min([last.through + dt.timedelta(days=1), *late])
    else:
        first = since
    first_by_browser = first
    if last and register != last.devices_delivery:
        registers = (register_as_of(spark, base, n) for n in (last.devices_delivery, register))
        first_by_browser = min(first, first_renamed_day(hits_between(spark, hits_table, since, end), *registers) or first)

    loads = []
    for model, name, begin in (
        (USERS, "users_cumulated", first), (HOSTS, "hosts_cumulated", first), (DEVICES, "user_devices_cumulated", first_by_browser),
    ):
        devices = register_as_of(spark, base, register) if model is DEVICES else None
        if begin == end:
            acts = model.activity(hits_of_day(spark, hits_table, end), devices)
            loads.append(partial(model.load_day, spark, acts, f"{base}/{name}", end))
        elif begin < end:
            hits = hits_between(spark, hits_table, begin, end)
            loads.append(partial(model.load_days, spark, hits, devices, f"{base}/{name}", days_between(begin, end)))
    if first == end:
        loads.append(partial(load_array_metrics_day, spark, hits_table, f"{base}/array_metrics", end))
        loads.append(partial(load_host_reduced_day, spark, hits_table, f"{base}/host_activity_reduced", end))
    else:
        for month, until in {d.replace(day=1): d for d in days_between(first, end)}.items():
            hits = hits_between(spark, hits_table, month, until)
            arrays, hosts = array_metrics_backfill(hits, month, until), host_reduced_backfill(hits, month, until)
            loads.append(partial(write_period, arrays, f"{base}/array_metrics", "month_start", month))
            loads.append(partial(write_period, hosts, f"{base}/host_activity_reduced", "month", month))
    with ThreadPoolExecutor(max_workers=5) as pool:
        running = [pool.submit(load) for load in loads]
        wait(running)
    for done in running:
        done.result()
    if loads or register != last.devices_delivery:
        newest = max([last.hits_delivery if last else -1, *delivered.values()])
        note = (since, end, newest, register, last.run + 1 if last else 0)
        write_partitions(spark.createDataFrame([note], REFRESHES), notes, ["run"])
    reports = [
        read_partition(spark, f"{base}/users_cumulated", "date", day, USERS_CUMULATED).select(F.lit("users_cumulated").alias("table_name")),
        read_partition(spark, f"{base}/user_devices_cumulated", "date", day, USER_DEVICES_CUMULATED).select(F.lit("user_devices_cumulated").alias("table_name")),
        read_partition(spark, f"{base}/hosts_cumulated", "date", day, HOSTS_CUMULATED).select(F.lit("hosts_cumulated").alias("table_name")),
        read_partition(spark, f"{base}/array_metrics", "month_start", start, ARRAY_METRICS).select(F.lit("array_metrics").alias("table_name")),
        read_partition(spark, f"{base}/host_activity_reduced", "month", start, HOST_ACTIVITY_REDUCED).select(F.lit("host_activity_reduced").alias("table_name")),
    ]
    union = reports[0]
    for r in reports[1:]:
        union = union.unionByName(r)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("loaded_through", F.lit(day))


def daily_activity_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run all daily activity loads through 2023-01-31 in one warehouse; report rows per table."""
    return refresh_day(spark, root, new_warehouse(spark, "daily_activity"), MONTH_END)


def reconcile_days(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    """What the five activity tables in ``base`` say of each day of the month up to ``day``.

    device_users should equal active_users, and host_hits site_hits.
    """
    month = day.replace(day=1)

    def listed(model: DateList, name: str, column: str, count: Column) -> DataFrame:
        state = read_partition(spark, f"{base}/{name}", "date", day, model.schema)
        return state.withColumn("activity_date", F.explode(model.list_col)).groupBy("activity_date").agg(count.alias(column))

    users = read_partition(spark, f"{base}/array_metrics", "month_start", month, ARRAY_METRICS)
    hosts = read_partition(spark, f"{base}/host_activity_reduced", "month", month, HOST_ACTIVITY_REDUCED)
    found = [
        listed(USERS, "users_cumulated", "active_users", F.count(F.lit(1))),
        listed(DEVICES, "user_devices_cumulated", "device_users", F.countDistinct("user_id")),
        listed(HOSTS, "hosts_cumulated", "active_hosts", F.count(F.lit(1))),
        users.select(F.posexplode("metric_array")).groupBy(F.date_add(F.lit(month), F.col("pos")).alias("activity_date"))
        .agg(F.sum("col").alias("site_hits")),
        hosts.select(F.inline(F.arrays_zip("days", "hit_array"))).groupBy(F.date_add(F.lit(month), F.col("days") - 1).alias("activity_date"))
        .agg(F.sum("hit_array").alias("host_hits")),
    ]
    out = spark.createDataFrame([(d,) for d in days_between(month, day)], "activity_date date")
    for counts in found:
        out = out.join(counts, "activity_date", "left")
    return out.select("activity_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in out.columns[1:]])


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALID_HITS_SQL = r"""
(select url, referrer, user_id, device_id, host, cast(event_time as timestamp) as event_time,
        cast(cast(event_time as timestamp) as date) as event_date
 from web_events
 where regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
   and try_cast(event_time as timestamp) is not null)
"""

_USER_DAYS_SQL = f"""
(select distinct cast(user_id as varchar) as user_id, event_date from {VALID_HITS_SQL}
 where user_id is not null and event_date between date '2023-01-01' and date '2023-01-31')
"""

DUPLICATE_ROWS_SQL = """
select url, referrer, user_id, device_id, host, event_time, count(*) as copies
from web_events group by all having count(*) > 1
"""

INGEST_SQL = r"""
select url, referrer, user_id, device_id, host, cast(event_time as timestamp) as event_time,
       cast(cast(event_time as timestamp) as date) as event_date
from (select distinct * from web_events)
where regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  and try_cast(event_time as timestamp) is not null
"""

DEVICES_DEDUP_SQL = first_rows_sql("devices", ["device_id"], DEVICE_REGISTER.fieldNames())

EVENTS_DEVICE_ENRICH_SQL = f"""
select distinct h.user_id, h.device_id, d.browser_type, h.event_time
from {VALID_HITS_SQL} h left join ({DEVICES_DEDUP_SQL}) d on d.device_id = h.device_id
where h.user_id is not null
"""

USER_DEVICES_CUMULATED_STEP_SQL = f"""
select cast(user_id as varchar) as user_id, date '2023-01-31' as date, coalesce(browser_type, 'NA') as browser_type,
       list(distinct cast(event_time as date) order by cast(event_time as date)) as device_activity_datelist
from ({EVENTS_DEVICE_ENRICH_SQL})
where cast(event_time as date) between date '2023-01-01' and date '2023-01-31' group by 1, 3
"""

USERS_CUMULATED_STEP_SQL = f"""
select user_id, list(event_date order by event_date desc) as dates_active, date '2023-01-31' as date
from {_USER_DAYS_SQL} group by 1
"""

HOSTS_CUMULATED_STEP_SQL = f"""
select host, date '2023-01-04' as date, list(distinct event_date order by event_date) as host_activity_datelist
from {VALID_HITS_SQL} where event_date between date '2023-01-01' and date '2023-01-04' group by 1
"""

USER_ACTIVITY_BITS_SQL = f"""
select user_id, mask as datelist_int, lpad(bin(mask), 32, '0') as datelist_bits, date '2023-01-31' as date
from (select user_id, cast(sum(cast(pow(2, 31 - datediff('day', event_date, date '2023-01-31')) as bigint)) as bigint) as mask
      from {_USER_DAYS_SQL} group by 1)
"""

DEVICE_ACTIVITY_BITS_SQL = f"select user_id, datelist_int, date from ({USER_ACTIVITY_BITS_SQL})"

USER_ACTIVITY_SUMMARY_SQL = f"""
select user_id, cast(count(*) as integer) as days_active_month,
       cast(count(*) filter (where event_date >= date '2023-01-25') as integer) as days_active_week,
       count(*) filter (where event_date >= date '2023-01-25') > 0 as is_weekly_active,
       bool_or(event_date = date '2023-01-31') as is_daily_active
from {_USER_DAYS_SQL} group by 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
select cast(days.d as date) as activity_date,
       count(distinct case when ud.event_date = cast(days.d as date) then ud.user_id end) as dau,
       count(distinct case when ud.event_date >= cast(days.d as date) - 6 then ud.user_id end) as wau,
       count(distinct ud.user_id) as mtd
from generate_series(date '2023-01-01', date '2023-01-31', interval 1 day) as days(d)
left join {_USER_DAYS_SQL} ud on ud.event_date <= cast(days.d as date)
group by 1
"""

GROWTH_SQL = f"""
with days as (select cast(d as date) as d from generate_series(date '2023-01-01', date '2023-01-31', interval 1 day) as g(d)),
     users as (select user_id, list(event_date) as active, min(event_date) as first from {_USER_DAYS_SQL} group by 1),
     flags as (select days.d, first, list_contains(active, days.d) as today, list_contains(active, days.d - 1) as before
               from days left join users on first <= days.d)
select d as activity_date, count(*) filter (where first = d) as new_users,
       count(*) filter (where today and before) as retained_users,
       count(*) filter (where today and not before and first < d) as resurrected_users,
       count(*) filter (where before and not today) as churned_users,
       count(*) filter (where not today and not before) as stale_users
from flags group by 1
"""

RETENTION_SQL = f"""
with firsts as (select user_id, min(event_date) as cohort_date from {_USER_DAYS_SQL} group by 1),
     sizes as (select cohort_date, count(*) as cohort_users from firsts group by 1)
select s.cohort_date, cast(n.day_n as integer) as day_n, s.cohort_users,
       (select count(distinct f.user_id) from firsts f join {_USER_DAYS_SQL} u on u.user_id = f.user_id
        where f.cohort_date = s.cohort_date and u.event_date = s.cohort_date + cast(n.day_n as integer)) as retained_users
from sizes s, generate_series(0, 7) as n(day_n)
where s.cohort_date + cast(n.day_n as integer) <= date '2023-01-31'
"""

HOST_ACTIVITY_BITS_SQL = f"""
select host, cast(sum(cast(pow(2, 31 - datediff('day', event_date, date '2023-01-31')) as bigint)) as bigint) as datelist_int,
       cast(count(*) as integer) as days_active, date '2023-01-31' as date
from (select distinct host, event_date from {VALID_HITS_SQL}
      where event_date between date '2023-01-01' and date '2023-01-31') group by 1
"""

HOST_STREAKS_SQL = f"""
with days as (
  select distinct host, event_date from {VALID_HITS_SQL}
  where event_date between date '2023-01-01' and date '2023-01-31'
), islands as (
  select host, event_date, event_date - cast(row_number() over (partition by host order by event_date) as integer) as island
  from days
), runs as (
  select host, count(*) as len, max(event_date) as last_day from islands group by host, island
)
select host,
       cast(coalesce(max(len) filter (where last_day = date '2023-01-31'), 0) as integer) as current_streak,
       cast(max(len) as integer) as longest_streak,
       max(last_day) as last_active_date
from runs group by host
"""

HOST_DAILY_METRICS_SQL = f"""
select host, event_date as activity_date, count(*) as hits, count(distinct user_id) as unique_visitors
from {VALID_HITS_SQL} where user_id is not null and event_date between date '2023-01-01' and date '2023-01-31'
group by 1, 2
"""

SITE_HITS_DAILY_SQL = f"""
select 'site_hits' as metric_name, cast(days.d as date) as month_date, cast(count(h.user_id) as double) as hits
from generate_series(date '2023-01-01', date '2023-01-31', interval 1 day) as days(d)
left join {VALID_HITS_SQL} h on h.event_date = cast(days.d as date) and h.user_id is not null
group by 1, 2
"""

ARRAY_METRICS_DAILY_SQL = f"""
with counts as (select user_id, event_date, count(*) as n from {VALID_HITS_SQL}
                where user_id is not null and event_date between date '2023-01-01' and date '2023-01-31' group by 1, 2),
     users as (select distinct user_id from counts)
select u.user_id, date '2023-01-01' as month_start, 'site_hits' as metric_name,
       list(cast(coalesce(c.n, 0) as float) order by d.d) as metric_array
from users u cross join generate_series(date '2023-01-01', date '2023-01-31', interval 1 day) as d(d)
left join counts c on c.user_id = u.user_id and c.event_date = cast(d.d as date)
group by 1
"""

HOST_REDUCED_DAILY_SQL = f"""
select date '2023-01-01' as month, host,
       list(cast(hits as integer) order by day) as hit_array,
       list(cast(visitors as integer) order by day) as unique_visitors,
       list(day order by day) as days
from (select host, cast(day(event_date) as integer) as day, count(*) as hits, count(distinct user_id) as visitors
      from {VALID_HITS_SQL} where user_id is not null and event_date between date '2023-01-01' and date '2023-01-31'
      group by 1, 2)
group by 2
"""
