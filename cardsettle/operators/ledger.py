"""The file ledger and the landing folders: current status per file, audit
times, the inventory of both folders and the daily work plan.

The ledger keeps one row per load attempt. A file's current row is its latest
attempt, except that a failed attempt never hides an earlier success: the
facts of the success are still the ones in the warehouse. All per-name
results are single aggregations with map-side partial aggregation, so a name
with very many attempts is not a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.functions.text import yyyymmdd
from cardsettle.operators.quality import is_statement_name

DESYNC = "DESINCRONIZADO"


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Current status, error and time of every file name in the ledger.

    Attempts are ordered by processing time, ties by the larger id. The chosen
    row is the latest one, unless the latest non-failed attempt is a success:
    then every later attempt failed, and failures never replace a success."""
    row = F.struct(
        F.col("data_processamento"),
        F.col("id"),
        F.col("status_processamento"),
        F.col("erro_processamento"),
    )
    agg = ledger.groupBy("nome_arquivo").agg(
        F.max(row).alias("last"),
        F.max(F.when(F.col("status_processamento") != layout.STATUS_FAILED, row)).alias("last_not_failed"),
    )
    chosen = F.when(
        F.col("last_not_failed.status_processamento") == layout.STATUS_OK, F.col("last_not_failed")
    ).otherwise(F.col("last"))
    return agg.select("nome_arquivo", chosen.alias("c")).select(
        "nome_arquivo",
        F.col("c.status_processamento").alias("status_processamento"),
        F.col("c.erro_processamento").alias("erro_processamento"),
        F.col("c.data_processamento").alias("data_processamento"),
        F.col("c.id").alias("id"),
    )


def latest_success(ledger: DataFrame) -> DataFrame:
    """Per file name, the id of its latest successful attempt: the load whose
    facts are the file's visible facts."""
    ok = ledger.where(F.col("status_processamento") == layout.STATUS_OK)
    return ok.groupBy("nome_arquivo").agg(F.max(F.struct("data_processamento", "id")).alias("m")).select(
        "nome_arquivo", F.col("m.id").alias("id")
    )


def processed_files(ledger: DataFrame) -> DataFrame:
    """Names whose current ledger status is loaded."""
    return (
        ledger_status(ledger)
        .where(F.col("status_processamento") == layout.STATUS_OK)
        .select("nome_arquivo")
    )


def audit_columns(ledger: DataFrame) -> DataFrame:
    """First and last handling time and number of attempts per file name."""
    return ledger.groupBy("nome_arquivo").agg(
        F.min("data_processamento").cast("timestamp_ntz").alias("created_at"),
        F.max("data_processamento").cast("timestamp_ntz").alias("updated_at"),
        F.count(F.lit(1)).alias("attempts"),
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """Every file of both folders, whether its name marks a statement, whether
    it is well formed, and the generation date a well-formed name carries."""
    strict = F.coalesce(F.col("file_name").rlike(layout.STRICT_NAME_PATTERN), F.lit(False))
    stamp = F.regexp_extract("file_name", layout.STRICT_NAME_PATTERN, 1)
    return files.select(
        "folder",
        "file_name",
        "size_bytes",
        is_statement_name(F.col("file_name")).alias("is_statement"),
        strict.alias("strict_name"),
        F.when(strict, yyyymmdd(stamp)).alias("generation_date"),
    )


def folder_presence(files: DataFrame) -> DataFrame:
    """Distinct statement names with flags for presence in each folder (the
    distinct union of both listings)."""
    listing = files.where(is_statement_name(F.col("file_name"))).select("file_name", "folder")
    return listing.groupBy("file_name").agg(
        F.bool_or(F.col("folder") == layout.REMOTE).alias("in_remote"),
        F.bool_or(F.col("folder") == layout.ARCHIVE).alias("in_archive"),
    )


def plan_action(in_remote, in_archive, status):
    """The planner's decision table; the first matching line wins."""
    remote_only = in_remote & ~in_archive
    return (
        F.when(remote_only & status.isNull(), "process")
        .when(in_archive & status.isNull(), "process")
        .when(status == layout.STATUS_FAILED, "process")
        .when(remote_only & (status == layout.STATUS_OK), "report")
        .when(in_remote & (status == layout.STATUS_RUNNING), "process")
        .otherwise("skip")
    )


def file_plan(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Process, report or skip for every statement name in the folders."""
    names = folder_presence(files)
    status = ledger_status(ledger).select(
        F.col("nome_arquivo").alias("file_name"), F.col("status_processamento").alias("ledger_status")
    )
    plan = names.join(status, "file_name", "left")
    return plan.select(
        "file_name",
        "in_remote",
        "in_archive",
        "ledger_status",
        plan_action(F.col("in_remote"), F.col("in_archive"), F.col("ledger_status")).alias("action"),
    )


def processing_spans(copies: DataFrame, ledger: DataFrame, n_days: int) -> DataFrame:
    """Days on which daily runs would process each statement copy if none of
    them accepted its name: from ``first`` up to but not including ``until``.

    ``copies`` lists file_name, file_path, folder and the number of the ``day``
    each arrived on. A name is processed from the first day the planner says
    so, and as a failed one on every later day, always from its preferred copy
    of those that have arrived."""
    status = ledger_status(ledger).select(F.col("nome_arquivo").alias("file_name"), "status_processamento")
    names = Window.partitionBy("file_name")
    preferred = names.orderBy(F.col("folder") != layout.ARCHIVE, "file_path").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = [F.min(F.when(F.col("folder") == folder, F.col("day"))).over(names) for folder in (layout.REMOTE, layout.ARCHIVE)]
    listed = copies.where(is_statement_name(F.col("file_name"))).select(
        "file_name",
        "file_path",
        "day",
        arrivals[0].alias("in_remote"),
        arrivals[1].alias("in_archive"),
        F.coalesce(F.min("day").over(preferred), F.lit(n_days)).alias("until"),
    )

    def begins(arrival: str):
        present = [F.coalesce(F.col(c) <= F.col(arrival), F.lit(False)) for c in ("in_remote", "in_archive")]
        return F.when(plan_action(*present, F.col("status_processamento")) == "process", F.col(arrival))

    begin = F.least(begins("in_remote"), begins("in_archive"))
    spans = listed.join(status, "file_name", "left").where(begin.isNotNull()).withColumn("first", F.greatest("day", begin))
    return spans.where("first < until").select("file_name", "file_path", "first", "until")


def file_desync(plan: DataFrame) -> DataFrame:
    """Files recorded as loaded, still in the remote folder, not archived."""
    return plan.where(F.col("action") == "report").select(
        "file_name",
        F.lit(DESYNC).alias("status"),
        F.lit("loaded according to the ledger but missing from the archive folder").alias("message"),
    )
