"""Read the jobs' Parquet input tables by name, and write tables clustered for lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from emberwick.functions.columns import named

# Schemas of the tables that also arrive as CSV exports or streams, which are read without schema inference.
RETAIL_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price decimal(10,2), customer_id bigint, country string"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string"
FLIGHT_STATES_SCHEMA = (
    "time_ingest timestamp_ntz, icao24 string, callsign string, last_contact timestamp_ntz, "
    "longitude double, latitude double, geo_altitude double, on_ground boolean, velocity double"
)
SENSOR_READINGS_SCHEMA = (
    "series_id bigint, kind string, measured_at timestamp_ntz, received_at timestamp_ntz, heart_rate double, "
    "systolic_bp double, oxygen double, resp_rate double, temperature double, demand_mw double"
)
INBOX_MESSAGES_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, channel string, email_address string, "
    "preferred_install_date string, body string, spam int, topic int"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_messages(
    spark: SparkSession, data_dir: str, channel: str | None = None, *columns: str
) -> DataFrame:
    """Read distinct rows of ``message_id``, the given ``columns`` and ``body``, optionally filtered by channel."""
    messages = read_table(spark, data_dir, "inbox_messages")
    if channel is not None:
        messages = messages.filter(F.col("channel") == channel)
    return messages.select("message_id", *columns, "body").distinct()


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final report to double, for use in charts and models."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )


def write_clustered(df: DataFrame, key: str, path: str) -> None:
    """Write a table sorted by ``key``, so that lookups can use Parquet statistics for data skipping.

    This takes the place of a database index. Rows are range-partitioned on the key and a salt, so a
    hot key is spread over several adjacent files and no single task has to write it.
    """
    salted = df.withColumn(
        "_salt", F.xxhash64(*map(named, df.columns), F.spark_partition_id())
    )
    partitioned = salted.repartitionByRange(named(key), "_salt").drop("_salt")
    partitioned.sortWithinPartitions(named(key)).write.parquet(path)
