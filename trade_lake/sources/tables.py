"""Input table schemas and readers. Each table is a `<table>.parquet` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from trade_lake import model, storage
from trade_lake.model import Table
from trade_lake.sources.trade import Lines

# Session config key that enables repartitioning in `read_repartitioned`; disabled by default.
REPARTITION_SETTING = "spark.trade_lake.spreadInputs"

# Minimum rows per range; smaller ranges do not justify the overhead of a separate task.
MIN_ID_RANGE_SIZE = 2000

_RAW_FIELDS = dict.fromkeys(model.SOURCE_FIELDS, "string")

# Lines from the monthly files, split into fields but not cleaned.
RAW_LINES = Table(
    "customs_lines", {"line_id": "bigint", "archivo": "string", **_RAW_FIELDS}
)

# Undecoded contents of the monthly files, one row per record.
RAW_RECORDS = Table(
    "customs_csv", {"line_id": "bigint", "archivo": "string", "contenido": "binary"}
)

# Full replacement lines issued after the original monthly file.
AMENDMENTS = Table(
    "customs_amendments",
    {"amendment_id": "bigint", "emitido": "timestamp", **_RAW_FIELDS},
)

DESTINATIONS = Table(
    "destinations", dict.fromkeys(model.DICTIONARY_FIELDS.values(), "string")
)

# The fact table and unioned dimensions from a legacy load. Key constraints were not enforced.
ARCHIVE_FACTS = Table(
    "archive_facts",
    {
        "id_fact": "bigint",
        **{dimension.fact_key: "bigint" for dimension in model.DIMENSIONS},
        "despacho_id": "string",
        "item_nro": "int",
        "sub_item_nro": "int",
        "es_primer_subitem": "boolean",
        **dict.fromkeys(model.DATE_FIELDS, "date"),
        **dict.fromkeys(
            ("fob_usd", "kilo_neto", "impuesto_iva", "tasa_valoracion"),
            model.MONEY_TYPE,
        ),
    },
)
ARCHIVE_MEMBERS = Table(
    "archive_dims", {"member_id": "bigint", "dim_name": "string", "clave": "string"}
)


def input_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table: Table = RAW_LINES
) -> DataFrame:
    """Read an input table, optionally repartitioning it for jobs that parse or rewrite entire rows.

    Spark cannot split a Parquet row group. If a table has too few row groups to use all cores, set
    `REPARTITION_SETTING` to true to repartition it into equal row ranges, at the cost of a count and a shuffle.
    """
    df = read_input(spark, data_dir, table)
    if spark.conf.get(REPARTITION_SETTING, "false").lower() != "true":
        return df
    num_partitions = spark.sparkContext.defaultParallelism
    range_size = max(df.count() // num_partitions + 1, MIN_ID_RANGE_SIZE)
    partition_offset = pmod(F.hash("_metadata.file_path"), lit(num_partitions))
    return df.repartitionById(
        num_partitions,
        partition_offset + (col("_metadata.row_index") / range_size).cast("int"),
    )


def read_trade(spark: SparkSession, data_dir: str) -> Lines:
    """Read the raw lines in a data directory, parsing fields on demand."""
    return Lines(read_input(spark, data_dir, RAW_LINES))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the optional destination code lookup table, or return None if it does not exist."""
    table_exists = storage.exists(spark, input_path(data_dir, DESTINATIONS))
    return read_input(spark, data_dir, DESTINATIONS) if table_exists else None
