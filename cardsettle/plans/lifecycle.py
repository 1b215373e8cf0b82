"""Create, empty and drop the six warehouse tables as catalog tables, with
their declared columns, keys and comments. Creating is idempotent and never
destroys data; emptying and dropping are separate, explicit calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.plans.warehouse import STAR_TABLES, TABLE_COMMENTS, TABLE_DDL, TABLE_KEYS, schema


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(location)}'")


def create_tables(spark: SparkSession, database: str) -> None:
    """CREATE TABLE IF NOT EXISTS for each star table: existing tables and
    their rows are left alone."""
    for table in STAR_TABLES:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema(TABLE_DDL[table]).fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet "
            f"COMMENT '{_quote(TABLE_COMMENTS[table])}' "
            f"TBLPROPERTIES ('primary_key' = '{TABLE_KEYS[table]}')"
        )


def truncate_tables(spark: SparkSession, database: str) -> None:
    for table in STAR_TABLES:
        if spark.catalog.tableExists(f"{database}.{table}"):
            spark.sql(f"TRUNCATE TABLE `{database}`.`{table}`")


def drop_tables(spark: SparkSession, database: str) -> None:
    for table in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")


def insert_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Append DataFrames to the catalog tables, matching columns by name."""
    for table, df in tables.items():
        target = schema(TABLE_DDL[table])
        df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.insertInto(f"{database}.{table}")


def describe(spark: SparkSession, database: str, step: str) -> list[tuple]:
    """State of the six tables after ``step``: existence, column count, rows,
    comment and declared key."""
    out = []
    for table in STAR_TABLES:
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            out.append((step, table, False, None, None, None, None))
            continue
        info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        columns = len(spark.table(name).columns)
        rows = spark.table(name).count()
        props = info.get("Table Properties", "")
        key = TABLE_KEYS[table] if f"primary_key={TABLE_KEYS[table]}" in props else None
        out.append((step, table, True, columns, rows, info.get("Comment"), key))
    return out


LIFECYCLE_SCHEMA = (
    "step string, table_name string, table_exists boolean, columns int, row_count bigint, "
    "table_comment string, primary_key string"
)


def lifecycle(spark: SparkSession, database: str, location: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Create twice, fill from ``tables``, empty, drop twice; report the
    state of every table after each step."""
    create_database(spark, database, location)
    states = []
    create_tables(spark, database)
    states += describe(spark, database, "create")
    create_tables(spark, database)
    states += describe(spark, database, "create_again")
    insert_tables(spark, database, tables)
    states += describe(spark, database, "insert")
    truncate_tables(spark, database)
    states += describe(spark, database, "truncate")
    drop_tables(spark, database)
    drop_tables(spark, database)
    states += describe(spark, database, "drop")
    return spark.createDataFrame(states, LIFECYCLE_SCHEMA)
