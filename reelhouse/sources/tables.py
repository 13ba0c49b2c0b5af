"""Input tables of the catalogue and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven catalogue columns of an export, in export order.
CATALOG_COLUMNS = (
    "show_id", "type", "title", "director", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
)

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "release_year" else T.StringType(), True) for c in CATALOG_COLUMNS]
)

STAGING_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + [T.StructField("source_seq", T.LongType(), True)])

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + CATALOG_SCHEMA.fields
)

STAGING_COLUMNS = CATALOG_COLUMNS + ("source_seq",)
UPDATE_COLUMNS = ("batch_id", "exported_at", "received_at") + CATALOG_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged export ``catalog_raw`` with its twelve columns in order."""
    return read_table(spark, data_dir, "catalog_raw").select(*STAGING_COLUMNS)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_updates").select(*UPDATE_COLUMNS)


def read_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "removals").select("removal_id", "dimension", "member", "requested_at")


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes when the files of an input table do: their number, size and time of writing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = files.getContentSummary(path)
    return f"{total.getFileCount()}-{total.getLength()}-{files.getFileStatus(path).getModificationTime()}"


# Declared tables of the warehouse, in column order.
STAR_SCHEMAS = {
    "dim_content": "content_id bigint NOT NULL, show_id string NOT NULL, type string NOT NULL, title string NOT NULL, "
                   "rating string NOT NULL, duration string, description string, first_seq bigint",
    "dim_director": "director_id bigint NOT NULL, director_name string NOT NULL, first_seq bigint",
    "dim_country": "country_id bigint NOT NULL, country_name string NOT NULL, first_seq bigint",
    "dim_category": "category_id bigint NOT NULL, category_name string NOT NULL, first_seq bigint",
    "dim_date": "date_id bigint NOT NULL, date_added date NOT NULL, year_added int NOT NULL, month_added int NOT NULL, "
                "month_name string NOT NULL, quarter int NOT NULL, weekday_name string NOT NULL, first_seq bigint",
    "fact_catalog": "fact_id bigint NOT NULL, content_id bigint NOT NULL, director_id bigint, country_id bigint, "
                    "category_id bigint, date_id bigint, release_year int NOT NULL, source_seq bigint, first_seq bigint",
}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stage catalogue CSV files: the well-formed records of all files under ``path``.

    Files are UTF-8, comma-separated and double-quoted (inner quotes doubled), each with a header row of
    its own: columns are taken by name, file by file, so layouts may differ (extra columns such as ``cast`` are dropped). Quoted fields may hold
    newlines, and a large file is parsed by many tasks. Empty fields are NULL, ``release_year`` is an int when it is only digits,
    and ``source_seq`` numbers records by file path, then position in the file. ``csv_export.parse_export`` also gives the malformed records.
    """
    from reelhouse.sources.csv_export import file_lines, parse_export

    return parse_export(file_lines(spark, path)).staged.select(*STAGING_COLUMNS)
