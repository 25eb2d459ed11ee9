"""Time series operators that avoid processing a whole series in a single task.

A window partitioned by station or location would send a hot key, which may hold a third of all
rows, to a single task. These operators split each series into slices, process the slices in
parallel, and carry only the required state across slice boundaries. Unless stated otherwise, they
expect at most one row per key and ``observed_at``, as in the deduplicated tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.functions.times import (
    DAY,
    HOUR,
    period_index,
    second_of_day,
    seconds_between,
)
from galewatch.operators.columns import explode_records
from galewatch.operators.joins import lookup_join
from galewatch.session import materialize

Aggregate = Callable[[str], Column]

ROWS_PER_SLICE = 2**17
HOURS_PER_DAY = DAY // HOUR


def assign_overlapping_slices(
    rows: DataFrame, back: int = 0, ahead: int = 0, length: int = DAY
) -> DataFrame:
    """Assign each row a time ``slice``, replicating rows near a boundary into the adjacent slice.

    Every row then shares a slice with all rows up to ``back`` seconds before and ``ahead`` seconds
    after it. ``home`` is false for the replicated rows.
    """
    epoch_seconds = F.unix_seconds("observed_at")
    slices = F.sequence(
        F.floor((epoch_seconds - ahead) / length),
        F.floor((epoch_seconds + back) / length),
    )
    replicated = rows.select("*", F.explode(slices).alias("slice"))
    return replicated.withColumn(
        "home", F.col("slice") == period_index("observed_at", length)
    )


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window per key and slice, ordered by epoch seconds so that range frames are in seconds."""
    return Window.partitionBy(*keys, "slice").orderBy(F.unix_seconds("observed_at"))


def with_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that depend on at most ``back`` seconds before and ``ahead`` seconds after each row.

    Rows outside that range may or may not be in the window.
    """
    sliced = assign_overlapping_slices(
        rows, back, ahead, length=max(DAY, 4 * (back + ahead))
    )
    return (
        sliced.withColumns(dict(build_columns(slice_window(keys))))
        .filter("home")
        .drop("slice", "home")
    )


def resample_hourly(rows: DataFrame, key: str, measure: str, max_gap: int) -> DataFrame:
    """Resample a measure to each whole ``hour``, interpolating linearly across gaps of up to ``max_gap`` seconds.

    ``interpolated`` is false for values observed exactly on the hour.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap": seconds_between("observed_at", F.lead("observed_at").over(window)),
            "change": F.lead(measure).over(window) - F.col(measure),
        }

    intervals = with_bounded_window_columns(
        rows, [key], build_lead_columns, ahead=max_gap
    )
    start_second = F.unix_seconds("observed_at")
    last_second = start_second + F.when(
        F.col("gap") <= max_gap, F.col("gap") - 1
    ).otherwise(0)
    first_hour = F.ceil(start_second / HOUR)
    last_hour = F.floor(last_second / HOUR)
    hours = F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
    elapsed = F.col("hour_number") * HOUR - start_second
    interpolated_value = F.col(measure) + F.col("change") * elapsed / F.col("gap")
    return intervals.select("*", F.explode(hours).alias("hour_number")).select(
        key,
        F.timestamp_seconds(F.col("hour_number") * HOUR).alias("hour"),
        F.when(elapsed > 0, interpolated_value)
        .otherwise(F.col(measure))
        .alias(measure),
        (elapsed > 0).alias("interpolated"),
    )


def resample_hourly_by_day(
    rows: DataFrame, key: str, measure: str, max_gap: int
) -> DataFrame:
    """Group `resample_hourly` output into one row per key and ``day`` index, so that joins shuffle fewer rows.

    The measure becomes an array of 24 hourly values, with nulls for missing hours.
    """
    hourly = resample_hourly(rows, key, measure, max_gap).select(
        key,
        measure,
        period_index("hour", DAY).alias("day"),
        second_of_day("hour").alias("second"),
    )
    hourly_values = (
        F.max(F.when(F.col("second") == second, F.col(measure)))
        for second in range(0, DAY, HOUR)
    )
    return hourly.groupBy(key, "day").agg(F.array(*hourly_values).alias(measure))


def _assign_run_ids(is_run_start: Column, window: WindowSpec) -> Column:
    return F.sum(is_run_start.cast("bigint")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def find_runs(
    rows: DataFrame,
    key: str,
    values: Sequence[str],
    kind: Callable[[Column], Column] = lambda value: value,
    max_pause: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per run of consecutive values with the same ``kind``, for each column in ``values``.

    A gap of more than ``max_pause`` seconds also ends a run. Each run has ``series`` (the index of
    its column in ``values``), ``started_at``, ``ended_at``, ``length``, its ``highest`` value and
    ``next_start`` (the start of the next run). ``keep`` is a filter on these columns. Values must
    not be null.

    Runs are first computed within each day. Only a day's first and last runs can cross a day
    boundary, so the second pass sees at most two rows per day in each key and series partition.
    Every other run gets its own window partition.
    """
    keep = F.lit(True) if keep is None else keep

    def continues_run(window: WindowSpec, value: str, start: str, end: str) -> Column:
        same_run = kind(F.col(value)) == kind(F.lag(value).over(window))
        if max_pause is not None:
            same_run &= seconds_between(F.lag(end).over(window), start) <= max_pause
        return F.coalesce(same_run, F.lit(False))

    day_window = Window.partitionBy(key, "slice").orderBy("observed_at")
    start_flags = {
        f"piece_{name}": ~continues_run(day_window, name, "observed_at", "observed_at")
        for name in values
    }
    records = (
        {"series": F.lit(index), "piece": F.col(f"piece_{name}"), "value": F.col(name)}
        for index, name in enumerate(values)
    )
    daily_runs = (
        rows.withColumn("slice", period_index("observed_at", DAY))
        .withColumns({**start_flags, "next_at": F.lead("observed_at").over(day_window)})
        .withColumns(
            {name: _assign_run_ids(F.col(name), day_window) for name in start_flags}
        )
        .select(key, "slice", "observed_at", "next_at", explode_records(*records))
        .groupBy(key, "slice", "series", "piece")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count("*").alias("length"),
            F.max("value").alias("highest"),
            F.max_by("next_at", "observed_at").alias("next_start"),
        )
    )

    is_first_of_day = F.col("piece") == 1
    is_boundary_run = is_first_of_day | F.col("next_start").isNull()
    cross_day_window = Window.partitionBy(key, "series", "alone").orderBy("started_at")
    return (
        daily_runs.filter(is_boundary_run | keep)
        .withColumn("alone", F.when(~is_boundary_run, F.col("started_at")))
        .withColumns(
            {
                "starts": ~(
                    is_first_of_day
                    & continues_run(
                        cross_day_window, "highest", "started_at", "ended_at"
                    )
                ),
                "next_start": F.coalesce(
                    "next_start", F.lead("started_at").over(cross_day_window)
                ),
            }
        )
        .withColumn("run", _assign_run_ids(F.col("starts"), cross_day_window))
        .groupBy(key, "series", "alone", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("length").alias("length"),
            F.max("highest").alias("highest"),
            F.max_by("next_start", "started_at").alias("next_start"),
        )
        .filter(keep)
        .drop("alone", "run")
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_pause: int,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``max_pause`` seconds apart.

    The intervals should be pre-aggregated to a few per key and day.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros(start) - F.unix_micros(max_previous_end)
    return (
        intervals.withColumn(
            "starts", F.coalesce(gap_micros > max_pause * 1_000_000, F.lit(True))
        )
        .withColumn("span", _assign_run_ids(F.col("starts"), window))
        .groupBy(key, "span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("span")
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, time_column: str, tolerance: int
) -> DataFrame:
    """Add to each probe row the latest ``event`` for its key at or before ``time_column``, or null.

    ``event`` is a struct of the events' non-key columns, and is at most ``tolerance`` seconds old.
    Probes may be skewed on key and time, since each distinct key and second is looked up only once.
    ``probes`` is evaluated twice, so materialize it if it is expensive to compute.
    """
    payload = F.struct(*(name for name in events.columns if name != key)).alias("event")
    keyed_probes = probes.withColumn(
        "asked_at", F.timestamp_seconds(F.unix_seconds(time_column))
    )
    lookup_keys = keyed_probes.filter(F.col(key).isNotNull()).select(
        key, F.col("asked_at").alias("observed_at")
    )
    timeline = assign_overlapping_slices(
        events.select(key, "observed_at", payload), back=tolerance
    ).unionByName(
        lookup_keys.distinct().withColumn("slice", period_index("observed_at", DAY)),
        allowMissingColumns=True,
    )
    running_window = slice_window([key]).rangeBetween(Window.unboundedPreceding, 0)
    latest_events = (
        timeline.withColumn(
            "latest", F.last("event", ignorenulls=True).over(running_window)
        )
        .filter(F.col("event").isNull() & F.col("latest").isNotNull())
        .select(
            key, F.col("observed_at").alias("asked_at"), F.col("latest").alias("event")
        )
    )
    within_tolerance = (
        F.unix_micros(time_column) - F.unix_micros("event.observed_at")
        <= tolerance * 1_000_000
    )
    joined = lookup_join(keyed_probes, latest_events, [key, "asked_at"], "left")
    return joined.withColumn("event", F.when(within_tolerance, F.col("event"))).drop(
        "asked_at"
    )


def assign_balanced_slices(
    rows: DataFrame, key: str, order_by: Sequence[str], size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add a ``slice`` that is non-decreasing in ``order_by``, for series with unbounded rows per day.

    Rows are sorted globally and split into slices of at most ``size`` rows. The result is
    materialized because recomputing it could produce different slice boundaries.
    """
    row_id = F.monotonically_increasing_id()
    return materialize(
        rows.orderBy(key, *order_by).withColumn(
            "slice", F.shiftright(row_id, size.bit_length() - 1)
        )
    )


def with_preceding_aggregate(
    sliced: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_column: str,
    value: str,
    aggregate: Aggregate,
) -> DataFrame:
    """Add ``output_column``: the ``F.sum`` or ``F.max`` of ``value`` over all preceding rows of the key.

    ``slice`` must be non-decreasing in ``order_by``. The result is null for each key's first row.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(key).orderBy("slice").rowsBetween(*preceding_frame)
    )
    carryover = (
        sliced.groupBy(key, "slice")
        .agg(aggregate(value).alias("total"))
        .select(
            key, "slice", aggregate("total").over(preceding_slices).alias("carried")
        )
        .filter(F.col("carried").isNotNull())
    )
    preceding_rows = (
        Window.partitionBy(key, "slice")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    joined = sliced.withColumn(
        output_column, aggregate(value).over(preceding_rows)
    ).join(carryover, [key, "slice"], "left")
    in_slice = F.col(output_column)
    carried = F.col("carried")
    combined = (
        F.coalesce(in_slice + carried, in_slice, carried)
        if aggregate is F.sum
        else F.greatest(in_slice, carried)
    )
    return joined.withColumn(output_column, combined).drop("carried")
