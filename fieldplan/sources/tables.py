"""Declared schemas and readers for the raw planning extracts.

Each extract is read with a declared schema, never an inferred one.  Parquet
and header CSV are both accepted; CSV rows that do not fit are left out, and a
missing input is an error rather than an empty table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldplan.functions.numeric import EXACT
from fieldplan.session import fresh_path

SALES_SPINE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("sales", T.DecimalType(18, 2)),
    T.StructField("volume", T.DecimalType(18, 3)),
    T.StructField("account_sales", T.DecimalType(18, 2)),
    T.StructField("account_volume", T.DecimalType(18, 3)),
    T.StructField("account_status", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("streak", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FIELD_ACTIVITY = T.StructType([
    T.StructField("ship_to_account_number", T.LongType()),
    T.StructField("invoice_month_year", T.StringType()),
    T.StructField("rep_id", T.LongType()),
    T.StructField("num_visit_calls", T.DoubleType()),
    T.StructField("num_educations", T.DoubleType()),
    T.StructField("num_samples", T.DoubleType()),
    T.StructField("num_tprs", T.DoubleType()),
    T.StructField("ecc_sales_usd", T.DoubleType()),
    T.StructField("ecc_lbs", T.DoubleType()),
    T.StructField("home_delivery_sales_usd", T.DoubleType()),
    T.StructField("home_delivery_lbs", T.DoubleType()),
    T.StructField("call_notes", T.StringType()),
])

ACTION_SUMMARY = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("territory", T.StringType()),
    T.StructField("total_visits", T.DoubleType()),
    T.StructField("total_educations", T.DoubleType()),
    T.StructField("total_samples", T.DoubleType()),
    T.StructField("total_tprs", T.DoubleType()),
    T.StructField("last_visit", T.DateType()),
    T.StructField("last_education", T.DateType()),
    T.StructField("last_sample", T.DateType()),
    T.StructField("last_tpr", T.DateType()),
])

ACCOUNT_DIRECTORY = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("territory_code", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("rep_name", T.StringType()),
])

PRIOR_POOL = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("in_sample_pool_recently", T.IntegerType()),
    T.StructField("in_education_pool_recently", T.IntegerType()),
])

PRODUCTION_REPORT = T.StructType([
    T.StructField("clinic_id", T.LongType()),
    T.StructField("clinic_name", T.StringType()),
    T.StructField("disease_category", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("scenario_clinic_disease_category", T.StringType()),
    T.StructField("top_disease_category_in_clinic_flag", T.BooleanType()),
    T.StructField("clinic_tier", T.StringType()),
    T.StructField("tier_group", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("opportunity_ranking_within_clinic", T.LongType()),
    T.StructField("opportunity_ranking_within_tm", T.LongType()),
    T.StructField("clinic_territory", T.StringType()),
    T.StructField("clinic_sales_rep_or_tm", T.StringType()),
    T.StructField("action_recommendation", T.StringType()),
    T.StructField("has_sample", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("disease_category_share_pct", T.DoubleType()),
    T.StructField("disease_category_education_flag", T.IntegerType()),
    T.StructField("disease_category_sample_flag", T.IntegerType()),
    T.StructField("disease_category_opportunity_classification", T.StringType()),
    T.StructField("expected_sales_next_6_months", T.DoubleType()),
    T.StructField("expected_volume_next_6_months", T.DoubleType()),
    T.StructField("expected_sales_next_12_months", T.DoubleType()),
    T.StructField("expected_volume_next_12_months", T.DoubleType()),
    T.StructField("monthly_opportunity", T.StringType()),
    T.StructField("monthly_opportunity_volume", T.StringType()),
    T.StructField("clinic_total_monthly_opportunity", T.DoubleType()),
    T.StructField("clinic_total_monthly_opportunity_volume", T.DoubleType()),
    T.StructField("scheduled_month", T.DateType()),
])

SCHEMAS = {
    "sales_spine": SALES_SPINE,
    "field_activity": FIELD_ACTIVITY,
    "action_summary": ACTION_SUMMARY,
    "account_directory": ACCOUNT_DIRECTORY,
    "prior_pool": PRIOR_POOL,
    "production_report": PRODUCTION_REPORT,
}

INPUT_TABLES = tuple(SCHEMAS)

MEASURES = ("sales", "volume", "account_sales", "account_volume")


#: What the CSV parser puts for a cell without any characters; no text equals it, so a quoted empty text stays one.
NO_CELL = "\0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV extract with its declared types.

    Cells are read as text and then converted, so the same rows are left out
    whatever columns a query reads: those with a value that does not fit its
    column.  Quoted cells may hold commas, quotes and line breaks.  An empty
    cell is NULL, a quoted empty cell is an empty text.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = (
        spark.read.schema(text).option("header", True).option("encoding", "UTF-8").option("multiLine", True)
        .option("escape", '"').option("nullValue", NO_CELL).option("emptyValue", "").csv(path)
    )
    typed = [f for f in schema if f.dataType != T.StringType()]
    fits = [F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull() for f in typed]
    return raw.filter(reduce(and_, fits, F.lit(True))).select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read one extract with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the file suffix.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    return read_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).parquet(path)


def import_csv(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named extracts ``folder/NAME.csv``, parsed once and stored as Parquet for the steps of a run."""
    imported = {}
    for name in names:
        path = fresh_path(spark, name)
        read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]).write.option("compression", "zstd").parquet(path)
        imported[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return imported


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, name), SCHEMAS[name])


def exact_measures(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Cast the money and volume columns that the table has to decimal(38,6) in place."""
    return df.withColumns({c: F.col(c).cast(EXACT) for c in cols if c in df.columns})


def load_sales_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales spine as every later step receives it: exact decimal measures."""
    return exact_measures(read_table(spark, data_dir, "sales_spine"))
