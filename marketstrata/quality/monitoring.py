"""Load monitoring: row counts per load, volume anomalies and source freshness.

A truncated or duplicated export passes every data test that its rows satisfy, so it may show up only in these
metrics. Dates are in UTC. Freshness is measured against the latest load across all sources rather than the
current time, so a report does not change until new data is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.times import to_calendar_date, to_utc_timestamp_ntz
from marketstrata.jobs import job
from marketstrata.operators.frames import create_literal_df, union_all
from marketstrata.sources.declarations import LOADED_AT, SOURCE_FILE, SOURCES
from marketstrata.sources.inputs import RawTableReader, create_raw_reader

# Each day is compared with the median of the previous BASELINE_DAYS. An anomaly is off by more than ANOMALY_FACTOR.
BASELINE_DAYS = 28
ANOMALY_FACTOR = 3
# A count of n rows has random noise of about sqrt(n). An anomaly must also deviate by this multiple of the noise.
_NOISE_MARGIN = 4


def summarise_loaded_files(read_raw: RawTableReader) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, ``source_file`` and ``loaded_at``."""
    load_metadata_df = union_all(
        read_raw(source).select(
            F.lit(source.raw_table).alias("table_name"), SOURCE_FILE, LOADED_AT
        )
        for source in SOURCES
    )
    return (
        load_metadata_df.groupBy(*load_metadata_df.columns)
        .count()
        .toDF("table_name", "source_file", "loaded_at", "row_count")
    )


def _aggregate_daily_loads(file_counts_df: DataFrame) -> DataFrame:
    """Aggregate to one row per table and load day, so downstream windows do not grow with table size."""
    load_day = to_calendar_date(to_utc_timestamp_ntz("loaded_at")).alias("load_day")
    return file_counts_df.groupBy("table_name", load_day).agg(
        F.sum("row_count").alias("row_count")
    )


def _latest_day(date_column: str) -> Column:
    return F.max(date_column).over(Window.partitionBy())


def check_freshness(file_counts_df: DataFrame) -> DataFrame:
    """Return each raw table's last load day, flagging it as stale if its lag exceeds its longest load interval.

    A table that has never been loaded is stale. A table loaded on only one day is treated as static reference data.
    """
    load_interval_days = F.datediff(
        "load_day",
        F.lag("load_day").over(Window.partitionBy("table_name").orderBy("load_day")),
    )
    declared_tables_df = create_literal_df(
        file_counts_df.sparkSession,
        [(source.raw_table,) for source in SOURCES],
        "table_name string",
    )
    is_overdue = (F.col("days_behind") > F.col("longest_pause_days")).eqNullSafe(True)
    return (
        union_all(
            [
                _aggregate_daily_loads(file_counts_df).withColumn(
                    "pause", load_interval_days
                ),
                declared_tables_df,
            ]
        )
        .groupBy("table_name")
        .agg(
            F.count("load_day").alias("load_days"),
            F.max("load_day").alias("last_load_day"),
            F.max("pause").alias("longest_pause_days"),
        )
        .withColumn(
            "days_behind", F.datediff(_latest_day("last_load_day"), "last_load_day")
        )
        .withColumn("is_stale", F.isnull("last_load_day") | is_overdue)
    )


def check_daily_volumes(file_counts_df: DataFrame) -> DataFrame:
    """Classify each table's daily row count since its first load as 'usual', 'gap' (drop) or 'glut' (spike).

    ``verdict`` is null until the table has a full baseline period of history.
    """
    table_window = Window.partitionBy("table_name").orderBy("load_day")
    fill_end_day = F.coalesce(
        F.date_sub(F.lead("load_day").over(table_window), 1), _latest_day("load_day")
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    daily_counts_df = (
        _aggregate_daily_loads(file_counts_df)
        .withColumn(
            "days", F.sequence(F.unix_date("load_day"), F.unix_date(fill_end_day))
        )
        .select(
            "table_name",
            row_count,
            F.posexplode("days").alias("days_since_load", "day"),
        )
        .select(
            "table_name",
            F.date_from_unix_date("day").alias("load_day"),
            F.when(F.col("days_since_load") == 0, row_count)
            .otherwise(0)
            .alias("row_count"),
        )
    )
    rolling_median = F.percentile(row_count, 0.5).over(
        table_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    exceeds_noise = F.abs(row_count - baseline) > _NOISE_MARGIN * F.sqrt(baseline + 1)
    volume_status = (
        F.when(exceeds_noise & (row_count * ANOMALY_FACTOR < baseline), "gap")
        .when(exceeds_noise & (row_count > baseline * ANOMALY_FACTOR), "glut")
        .when(baseline.isNotNull(), "usual")
    )
    has_baseline = F.row_number().over(table_window) > BASELINE_DAYS
    return daily_counts_df.withColumn(
        "usual_rows", F.when(has_baseline, rolling_median)
    ).withColumn("verdict", volume_status)


@job
def raw_source_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per load and source file, to trace a volume anomaly back to its file."""
    return summarise_loaded_files(create_raw_reader(spark, data_dir))


@job
def raw_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each source lags behind the latest load and whether it is stale."""
    return check_freshness(summarise_loaded_files(create_raw_reader(spark, data_dir)))


@job
def raw_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's daily load volume with its baseline to detect missing or duplicated exports."""
    return check_daily_volumes(
        summarise_loaded_files(create_raw_reader(spark, data_dir))
    )
