"""Structured Streaming jobs over arriving fact rows and statement files.

* :func:`start_mdr_by_product_stream` keeps the fee-by-product report current
  as fact rows arrive. It uses Spark's own streaming state: sales are
  de-duplicated with ``dropDuplicates`` on the sale key across all batches
  (so a sale's forecast and settlement rows arriving months apart count
  once) and aggregated per product. No watermark is set on purpose: late
  rows must still count, so the de-duplication state keeps every sale key,
  on disk.
* :func:`start_rule_failure_stream` keeps per-rule failure counts current as
  statement files arrive. Each micro-batch is checked with the batch rule
  job and its per-file counts are written under its batch id, so a replayed
  batch rewrites the same rows and never counts twice.
* :func:`start_load_stream` loads each arriving statement file once. Every
  micro-batch consults the ledger first, so a replayed batch skips the
  files its first attempt already committed.

Each writer keeps its progress in a checkpoint folder; starting again with
the same folder resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsettle import layout
from cardsettle.operators import fees, quality
from cardsettle.operators.ledger import ledger_status
from cardsettle.plans.load import load_files
from cardsettle.plans.warehouse import Warehouse, new_load_id, now
from cardsettle.session import keep_state_on_disk
from cardsettle.sources.folders import read_empty_files

FACT_STREAM_COLUMNS = ["nsu_host_transacao", "valor_bruto_venda", "valor_liquido_venda", "codigo_produto"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ---------------------------------------------------------------------------
# Fee by product over arriving facts
# ---------------------------------------------------------------------------


def mdr_by_product_updates(facts: DataFrame, produto: DataFrame) -> DataFrame:
    """Streaming aggregate of sales per product, sales counted once across
    every batch. ``facts`` is a streaming DataFrame of fact rows."""
    sales = (
        facts.select(*FACT_STREAM_COLUMNS)
        .join(F.broadcast(produto.select("codigo_produto", "descricao")), "codigo_produto")
        .dropDuplicates(fees.PRODUCT_SALE_KEY)
    )
    return sales.groupBy("codigo_produto", "descricao").agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.sum("valor_bruto_venda").alias("valor_total"),
        F.sum("valor_liquido_venda").alias("valor_liquido"),
        F.sum(F.col("valor_bruto_venda") - F.col("valor_liquido_venda")).alias("mdr_nominal"),
    )


def _report_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        "codigo_produto",
        "descricao",
        F.col("total_transacoes").cast("bigint").alias("total_transacoes"),
        F.col("valor_total").cast("decimal(25,2)").alias("valor_total"),
        F.col("valor_liquido").cast("decimal(25,2)").alias("valor_liquido"),
        fees.rate_pct(F.col("valor_total") - F.col("valor_liquido"), F.col("valor_total")).alias("mdr_percentual"),
        F.col("mdr_nominal").cast("decimal(25,2)").alias("mdr_nominal"),
    )


def start_mdr_by_product_stream(
    facts: DataFrame,
    produto: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the report stream; each batch writes the full current report
    under ``output/batch_id=<n>``. Read it with :func:`read_latest_snapshot`."""
    keep_state_on_disk(facts.sparkSession)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        _report_columns(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        mdr_by_product_updates(facts, produto)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
    )
    return _trigger(writer, available_now, interval).start()


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The report as of the latest committed batch, largest fee first."""
    snaps = spark.read.parquet(output)
    latest = snaps.agg(F.max("batch_id")).first()[0]
    return (
        snaps.where(F.col("batch_id") == F.lit(latest))
        .drop("batch_id")
        .orderBy(F.desc("mdr_nominal"), "codigo_produto")
    )


# ---------------------------------------------------------------------------
# Rule failures over arriving statement files
# ---------------------------------------------------------------------------


def start_rule_failure_stream(
    files: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    **gate_options,
) -> StreamingQuery:
    """Check every arriving statement file; per-file rule counts of batch n
    go to ``output/batch_id=<n>``. Read totals with :func:`read_rule_failures`."""

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        errors = quality.validation_errors(batch, **gate_options)
        errors.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(check_batch)
    return _trigger(writer, available_now, interval).start()


def read_rule_failures(spark: SparkSession, output: str) -> DataFrame:
    """Per rule: files and lines failing it over all committed batches. A file
    path seen in two batches counts once, from its first batch."""
    per_file = spark.read.parquet(output)
    first = per_file.groupBy("file_path").agg(F.min("batch_id").alias("batch_id"))
    return quality.rule_failure_counts(per_file.join(first, ["file_path", "batch_id"], "left_semi"))


# ---------------------------------------------------------------------------
# Loading arriving statement files
# ---------------------------------------------------------------------------


def start_load_stream(
    files: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    landing: str | None = None,
    **gate_options,
) -> StreamingQuery:
    """Load each arriving statement file unless its name is already loaded.

    Spark's file source never hands over empty files. With ``landing``, the folder
    that ``files`` comes from, the stream also takes the empty statements there
    that no run has tried since they arrived; the ledger says which were. It lists
    the folder as often as the file source does: once if it only takes what is
    there (``available_now``), else for every batch."""
    listed = False

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal listed
        arrived = batch
        if landing and not (available_now and listed):
            arrived = batch.unionByName(_untried_empty_files(batch.sparkSession, landing, warehouse))
        todo = _not_loaded(arrived, warehouse)
        if not todo.isEmpty():
            load_files(warehouse, arrived.join(todo, "file_name", "left_semi"), _dt.date.today(), **gate_options)
        listed = True

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    return _trigger(writer, available_now, interval).start()


def _attempts(names: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ledger rows of the given file names. A batch has few names and the ledger
    has every load ever made, so it is cut down to them before anything else."""
    return warehouse.ledger().join(names.select(F.col("file_name").alias("nome_arquivo")), "nome_arquivo", "left_semi")


def _untried_empty_files(spark: SparkSession, landing: str, warehouse: Warehouse) -> DataFrame:
    """Empty files of the landing folder without an attempt since they arrived."""
    empty = read_empty_files(spark, landing, layout.REMOTE)
    tried = _attempts(empty, warehouse).groupBy(F.col("nome_arquivo").alias("file_name")).agg(F.max("data_processamento").alias("tried_at"))
    return empty.join(tried, "file_name", "left").where("tried_at is null or tried_at < modified_at").drop("tried_at")


def _not_loaded(arrived: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Statement names in ``arrived`` that aren't loaded. They are stored, so the
    ledger is read once for a batch, not again by every step of its load."""
    spark = arrived.sparkSession
    staging = f"{warehouse.root}/staging/arrived={new_load_id(now())}"
    arrived.where(quality.is_statement_name(F.col("file_name"))).select("file_name").distinct().write.parquet(f"{staging}/names")
    names = spark.read.schema("file_name string").parquet(f"{staging}/names")
    status = ledger_status(_attempts(names, warehouse)).where(F.col("status_processamento") == layout.STATUS_OK)
    loaded = status.select(F.col("nome_arquivo").alias("file_name"))
    names.join(loaded, "file_name", "left_anti").write.parquet(f"{staging}/todo")
    return spark.read.schema("file_name string").parquet(f"{staging}/todo")


def loaded_rows(files: DataFrame, warehouse: Warehouse, earlier: DataFrame) -> DataFrame:
    """file_name, status, fact_rows of every statement name in ``files``: what its
    ledger status is, and how many facts it has from loads that aren't in
    ``earlier`` (load_id)."""
    ids = warehouse.ledger().select(F.col("nome_arquivo").alias("file_name"), F.col("id").alias("file_id"))
    new = warehouse.facts().join(earlier, "load_id", "left_anti").groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    rows = new.join(ids, "file_id").groupBy("file_name").agg(F.sum("n").alias("fact_rows"))
    return load_stream_status(files, warehouse).join(rows, "file_name", "left").select("file_name", "status", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def load_stream_status(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ledger status of every statement name seen by the stream."""
    names = files.where(quality.is_statement_name(F.col("file_name"))).select("file_name").distinct()
    status = ledger_status(warehouse.ledger()).select(
        F.col("nome_arquivo").alias("file_name"), F.col("status_processamento").alias("status")
    )
    return names.join(status, "file_name", "left")
