"""Reading the warehouse tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "statement_files",
    "controle_arquivos",
    "transacoes",
    "loja",
    "produto",
    "pagamento",
    "rate_cards",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``tables_dir`` as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_statement_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of statement files, in at least as many parts as there are cores.

    Spark can't split a row group, and one holds hundreds of files whose lines
    take far longer to check than to read. Tables with more row groups than
    cores are read as they are, without a shuffle."""
    files = read_table(spark, tables_dir, "statement_files")
    cores = spark.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores, "file_path")
