"""Loading statement files into the warehouse, all or nothing per file.

One run handles any number of files in one set of Spark jobs: choose one
copy per name, gate, check every line against every rule, decide each file's
verdict, then write facts and new dimension keys of the accepted files, the
rule violations, the ledger rows, and last the commit marker that makes the
run visible. The checked lines are written once to the run's staging folder,
so verdicts and fact rows are derived from the same stored rows instead of
re-parsing the files, and lost executors recompute from storage, not from
the raw statements.

Only per-file verdicts and small per-run counts ever reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle import layout
from cardsettle.operators import ledger as ledger_ops
from cardsettle.operators import quality, star
from cardsettle.plans import fee_summary
from cardsettle.plans.warehouse import Warehouse, new_load_id, now, sale_month
from cardsettle.sources.folders import read_landing, write_files


def uuid_like(*parts: Column) -> Column:
    """Deterministic id in UUID layout from the md5 of ``parts``, so a task
    retried after a lost executor writes the same ids."""
    h = F.md5(F.concat_ws("/", *parts))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def archive_path(file_name: Column, generated: Column) -> Column:
    """Where a loaded file is archived: ``arquivo/extratos/<yyyy>/<mm>/<name>``."""
    return F.concat_ws("/", F.lit("arquivo/extratos"), F.date_format(generated, "yyyy"), F.date_format(generated, "MM"), file_name)


#: Kinds of commits of a delete: its rows are hidden; its fact partitions are rewritten.
HIDDEN, REWRITTEN = "hidden", "rewritten"


#: A daily run checks about so many files in one task, fewer while cores are free.
FILES_PER_TASK = 1000


@dataclass
class LoadRun:
    """Outcome of one run: its id, where its staged rows and per-file report
    are stored, and whether it accepted any file."""

    warehouse: Warehouse
    load_id: str
    staging: str

    def report(self) -> DataFrame:
        """file_name, file_path, status, detail_rows, errors per loaded name."""
        return self.warehouse.spark.read.parquet(f"{self.staging}/report")


def load_files(
    wh: Warehouse,
    files: DataFrame,
    run_date: _dt.date,
    run_at: _dt.datetime | None = None,
    load_id: str | None = None,
    **gate_options,
) -> LoadRun:
    """Load every statement-named file of ``files`` (one copy per name, the
    archive copy preferred) as one committed run of the warehouse."""
    spark = wh.spark
    run_at = run_at or now()
    load_id = load_id or new_load_id(run_at)
    staging = f"{wh.root}/staging/load_id={load_id}"
    wh.create()

    loja = wh.dimension("loja")
    # Stage the chosen copies' keys, their gate rows (one small row per copy)
    # and the checked lines once; verdicts and everything written below read
    # these stored rows, so each file is decoded only for the gate and for
    # its lines.
    star.chosen_copies(files).select("file_path").write.mode("overwrite").parquet(f"{staging}/copies")
    chosen = spark.read.parquet(f"{staging}/copies")
    copies = files.join(chosen, "file_path", "left_semi")
    gate, checked = _stored_checks(copies, staging, **gate_options)
    run = [F.lit(load_id).alias("load_id"), F.lit(run_date).alias("run_date"), F.lit(run_at).cast("timestamp_ntz").alias("run_at")]
    conflicts = quality.conflicts_of_checked(checked, loja).select("*", run[0])
    faults = quality.without_known_stores(quality.line_faults(checked, "file_name"), loja).select("*", run[0])
    _record_runs(wh, gate.select("*", *run), faults, conflicts, checked, loja, staging)
    wh.commit(load_id, run_at)
    fee_summary.follow(wh)
    return LoadRun(wh, load_id, staging)


def _stored_checks(copies: DataFrame, staging: str, **gate_options) -> tuple[DataFrame, DataFrame]:
    """Gate rows and checked lines of ``copies``, stored in the staging folder."""
    stored = []
    for name, df in zip(("gate", "checked"), star.checked_copies(copies, **gate_options), strict=True):
        df.write.mode("overwrite").parquet(f"{staging}/{name}")
        stored.append(copies.sparkSession.read.schema(df.schema).parquet(f"{staging}/{name}"))
    return stored[0], stored[1]


def _record_runs(
    wh: Warehouse, attempts: DataFrame, faults: DataFrame, conflicts: DataFrame, checked: DataFrame, loja: DataFrame, staging: str
) -> None:
    """Decide every attempt and write the facts, new dimension keys,
    violations, report and ledger rows of its run; the caller commits.

    ``attempts`` has the gate row of each copy tried, with ``load_id``,
    ``run_date`` and ``run_at`` of the run that tried it. ``faults`` and
    ``conflicts`` have what was wrong with it then. A copy may be tried by many
    runs but is accepted by one at most."""
    spark = wh.spark
    attempt = ["file_path", "load_id"]
    verdicts = quality.verdicts_of(attempts, faults, conflicts, attempt)
    attempts.join(verdicts, attempt).write.mode("overwrite").parquet(f"{staging}/decided")
    decided = spark.read.parquet(f"{staging}/decided")
    status = F.when(F.col("accepted"), F.lit(layout.STATUS_OK)).otherwise(F.lit(layout.STATUS_FAILED))
    generated = F.coalesce(F.col("header_date"), F.col("run_date"))
    ledger_id = uuid_like(F.col("load_id"), F.col("file_name"))
    ledger_rows = decided.select(
        ledger_id.alias("id"),
        F.col("file_name").alias("nome_arquivo"),
        generated.alias("data_geracao"),
        F.col("run_at").alias("data_processamento"),
        status.alias("status_processamento"),
        F.when(~F.col("accepted"), F.col("messages")).alias("erro_processamento"),
        F.when(
            F.col("accepted"),
            F.when(F.col("folder") == layout.ARCHIVE, F.col("file_path")).otherwise(archive_path(F.col("file_name"), generated)),
        ).alias("caminho_arquivo"),
        F.col("run_at").alias("created_at"),
        F.col("run_at").alias("updated_at"),
        "load_id",
    )

    loaded = decided.where("accepted").select("file_path", ledger_id.alias("file_id"), "load_id", "run_at")
    accepted = checked.join(loaded, "file_path")
    facts = (
        accepted.withColumn("id", uuid_like(F.col("file_id"), F.col("line_no").cast("string")))
        .withColumn("data_transacao", F.col("data_transacao").cast("timestamp_ntz"))
        .withColumn("created_at", F.col("run_at"))
        .withColumn("updated_at", F.col("run_at"))
        .withColumn("sale_month", sale_month(F.col("data_transacao")))
    )
    if not loaded.isEmpty():
        wh.append("transacoes", facts)
        _append_new_dimensions(wh, accepted, loja)

    no_value = F.lit(None).cast("string").alias("value")
    lines = faults.select("load_id", "file_name", "file_path", "line_no", "rule", "value")
    whole_file = attempts.select("load_id", "file_name", "file_path", F.lit(0).alias("line_no"), F.col("reason").alias("rule"), no_value)
    rejected = whole_file.where("rule is not null")
    disputed = whole_file.join(conflicts.where("kind = 'new_conflict'"), attempt, "left_semi").withColumn("rule", F.lit("new_conflict"))
    wh.append("violations", lines.unionByName(rejected).unionByName(disputed))

    report = decided.select(
        "file_name",
        "file_path",
        status.alias("status"),
        F.col("detail_count").cast("bigint").alias("detail_rows"),
        F.when(~F.col("accepted"), F.col("messages")).alias("errors"),
    )
    report.hint("rebalance").write.mode("overwrite").parquet(f"{staging}/report")
    wh.append("controle_arquivos", ledger_rows)


def _append_new_dimensions(wh: Warehouse, accepted: DataFrame, loja: DataFrame) -> None:
    """Insert store, product, payment and calendar keys not yet present, as
    rows of the first run that has them; existing rows are never updated."""

    def insert(table: str, rows: DataFrame, key: str, found_in: str) -> None:
        first = accepted.groupBy(F.col(found_in).alias(key)).agg(F.min(F.struct("load_id", "run_at")).alias("run"))
        audit = [F.col("run.run_at").alias("created_at"), F.col("run.run_at").alias("updated_at"), F.col("run.load_id").alias("load_id")]
        new_id = uuid_like(F.lit(table), F.col(key).cast("string")).alias("id")
        wh.append(table, rows.join(first, key).select(new_id, *rows.columns, *audit))

    insert("loja", star.new_stores(accepted, loja, ("load_id", "file_name")), layout.STORE_KEY, f"s_{layout.STORE_KEY}")
    insert("produto", star.new_products(accepted, wh.dimension("produto")), "codigo_produto", "codigo_produto")
    insert("pagamento", star.new_payments(accepted, wh.dimension("pagamento")), "codigo_bandeira", "codigo_bandeira")
    dates = star.dim_calendar(accepted).join(wh.dimension("tempo").select("data"), "data", "left_anti")
    insert("tempo", dates, "data", "data_transacao")


@dataclass
class DailyRun:
    """Outcome of one daily run: the plan it followed and its load."""

    warehouse: Warehouse
    plan_path: str
    load: LoadRun | None

    def plan(self) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.plan_path)

    def outcome(self) -> DataFrame:
        """file_name, action, outcome ('SUCESSO'/'ERRO' for processed names)."""
        plan = self.plan()
        if self.load is None:
            return plan.select("file_name", "action", F.lit(None).cast("string").alias("outcome"))
        rep = self.load.report().select("file_name", F.col("status").alias("outcome"))
        return plan.join(rep, "file_name", "left").select(
            "file_name", "action", F.when(F.col("action") == "process", F.col("outcome")).alias("outcome")
        )

    def desync(self) -> DataFrame:
        return ledger_ops.file_desync(self.plan())


def daily_run(
    wh: Warehouse,
    files: DataFrame,
    run_date: _dt.date,
    run_at: _dt.datetime | None = None,
    **gate_options,
) -> DailyRun:
    """Plan from the folders and the ledger, then load the names to process.

    The plan is stored before anything is loaded, so it stays the plan this
    run followed. Loaded names are skipped; failed ones are retried."""
    run_at = run_at or now()
    wh.create()
    finish_deletes(wh)
    plan_id = new_load_id(run_at)
    plan_path = f"{wh.root}/plans/run={plan_id}"
    ledger_ops.file_plan(files, wh.ledger()).write.mode("overwrite").parquet(plan_path)
    run = DailyRun(wh, plan_path, None)
    to_process = run.plan().where(F.col("action") == "process").select("file_name")
    n_names = to_process.count()
    if not n_names:
        fee_summary.follow(wh)
        return run
    # New files lie together at the end of a stored listing, where one task would
    # read and check them all. They are dealt out by path, to every core.
    parts = min(n_names, max(wh.spark.sparkContext.defaultParallelism, n_names // FILES_PER_TASK))
    chosen = files.join(to_process, "file_name", "left_semi").repartition(parts, "file_path")
    run.load = load_files(wh, chosen, run_date, run_at, **gate_options)
    return run


def archive_loaded(wh: Warehouse, files: DataFrame, archive: str) -> DataFrame:
    """Copy loaded statements that only the remote folder has below ``archive``.

    ``files`` lists both folders. Every name with status SUCESSO and no archive
    file gets one at <yyyy>/<mm>/<name>, by the generation date in the ledger.
    It doesn't matter which run loaded it, so the next run makes up for one that
    stopped between its commit and this step. Returns ``target`` and ``new`` of
    the files it dealt with."""
    ledger = wh.ledger()
    loaded = ledger_ops.ledger_status(ledger).where(F.col("status_processamento") == layout.STATUS_OK).join(ledger.select("id", "data_geracao"), "id")
    folder = F.concat_ws("/", F.lit(archive.rstrip("/")), F.date_format("data_geracao", "yyyy/MM"), "nome_arquivo")
    missing = ledger_ops.folder_presence(files).where("in_remote and not in_archive")
    targets = missing.join(loaded.select(F.col("nome_arquivo").alias("file_name"), folder.alias("target")), "file_name").select("file_name", "target")
    copies = star.chosen_copies(files).join(targets, "file_name")
    done = f"{wh.root}/archived/run={new_load_id(now())}"
    write_files(copies).write.parquet(done)
    return wh.spark.read.schema("target string, new boolean").parquet(done)


def run_on_folders(wh: Warehouse, remote: str | Sequence[str], archive: str, run_date: _dt.date, **gate_options) -> DailyRun:
    """The daily run on real folders: load what is new or failed, then archive
    what is loaded."""
    files = read_landing(wh.spark, remote, archive)
    run = daily_run(wh, files, run_date, **gate_options)
    archive_loaded(wh, files, archive)
    return run


def archived_statements(wh: Warehouse, remote: str | Sequence[str], archive: str) -> DataFrame:
    """file_name, status, archive_path, content_md5 of every statement name in the
    folders; the latter two are of its first archive file by path."""
    files = read_landing(wh.spark, remote, archive)
    names = files.where(quality.is_statement_name(F.col("file_name")))
    archived = F.when(F.col("folder") == layout.ARCHIVE, F.struct(F.col("file_path").alias("path"), F.md5("content").alias("md5")))
    first = names.groupBy("file_name").agg(F.min(archived).alias("archived"))
    status = ledger_ops.ledger_status(wh.ledger()).select(F.col("nome_arquivo").alias("file_name"), F.col("status_processamento").alias("status"))
    return first.join(status, "file_name", "left").select("file_name", "status", F.col("archived.path").alias("archive_path"), F.col("archived.md5").alias("content_md5"))


def run_summary(run: DailyRun) -> DataFrame:
    """Counts of one daily run: names planned per action, lines validated,
    files accepted and rejected."""
    plan = run.plan()
    counts = plan.agg(
        F.count(F.lit(1)).alias("files_seen"),
        F.count_if(F.col("action") == "process").alias("to_process"),
        F.count_if(F.col("action") == "report").alias("to_report"),
        F.count_if(F.col("action") == "skip").alias("to_skip"),
    )
    if run.load is None:
        loaded = run.warehouse.spark.createDataFrame([(0, 0, 0)], "rows_validated bigint, accepted_files bigint, rejected_files bigint")
    else:
        loaded = run.load.report().agg(
            F.coalesce(F.sum("detail_rows"), F.lit(0)).cast("bigint").alias("rows_validated"),
            F.count_if(F.col("status") == layout.STATUS_OK).alias("accepted_files"),
            F.count_if(F.col("status") == layout.STATUS_FAILED).alias("rejected_files"),
        )
    # Both sides are single-row aggregates.
    return counts.join(loaded, how="inner").select(
        "files_seen", "to_process", "to_report", "to_skip", "rows_validated", "accepted_files", "rejected_files"
    )


def reload_file(wh: Warehouse, files: DataFrame, file_name: str, run_date: _dt.date, run_at: _dt.datetime | None = None) -> LoadRun:
    """Load one named file again; an accepted reload supersedes its earlier
    facts, a rejected one leaves them visible."""
    one = files.where(F.col("file_name") == F.lit(file_name))
    return load_files(wh, one, run_date, run_at)


def visible_facts_of(wh: Warehouse, file_name: str) -> DataFrame:
    """The facts currently visible for one file name."""
    ids = wh.ledger().where(F.col("nome_arquivo") == F.lit(file_name)).select(F.col("id").alias("file_id"))
    return wh.facts().join(ids, "file_id", "left_semi")


def delete_file(wh: Warehouse, file_name: str, at: _dt.datetime | None = None) -> DataFrame:
    """Delete one file's facts and ledger rows; dimensions stay.

    A committed tombstone hides all of them at once. Only then are the fact
    partitions of the file's loads rewritten without its rows. Their other rows
    are stored before the commit, so a rewrite that was stopped can be done
    again (see :func:`finish_deletes`). Returns one row: file_name, deleted (the
    name had ledger rows), facts_removed."""
    spark = wh.spark
    wh.create()
    finish_deletes(wh)
    del_id = new_load_id(at or now())
    staging = _delete_staging(wh, del_id)
    name = F.lit(file_name)
    attempts = wh.raw("controle_arquivos").where(F.col("nome_arquivo") == name)
    attempts.select(F.col("id").alias("file_id"), "load_id").write.mode("overwrite").parquet(f"{staging}/ids")
    ids = spark.read.parquet(f"{staging}/ids")
    visible = wh.ledger().where(F.col("nome_arquivo") == name).agg(
        F.count(F.lit(1)).alias("n"), F.max("data_processamento").alias("last")
    ).first()
    known = visible["n"] > 0
    # The tombstone hides rows processed up to its time, so it must not be
    # older than the latest row it deletes.
    at = max(at or now(), visible["last"] or _dt.datetime.min)

    # One file has a few attempts; their loads are the only partitions to read.
    loads = [r[0] for r in ids.select("load_id").distinct().collect()]
    facts = wh.raw("transacoes").where(F.col("load_id").isin(loads))
    touched = facts.join(ids, ["load_id", "file_id"], "left_semi").groupBy("load_id", "sale_month").agg(F.count(F.lit(1)).alias("n"))
    touched.write.mode("overwrite").parquet(f"{staging}/touched")
    touched = spark.read.parquet(f"{staging}/touched")
    removed = touched.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).first()[0]
    keep = facts.join(touched.select("load_id", "sale_month"), ["load_id", "sale_month"], "left_semi")
    keep.join(ids, ["load_id", "file_id"], "left_anti").write.mode("overwrite").parquet(f"{staging}/facts")

    if known:
        wh.delete_ledger_rows(file_name, del_id, at)
        wh.commit(del_id, at, HIDDEN)
        finish_deletes(wh)
        fee_summary.follow(wh)

    return spark.createDataFrame(
        [(file_name, known, int(removed or 0))], "file_name string, deleted boolean, facts_removed bigint"
    )


def _delete_staging(wh: Warehouse, del_id: str) -> str:
    return f"{wh.root}/staging/delete={del_id}"


def finish_deletes(wh: Warehouse) -> None:
    """Rewrite the fact partitions of committed deletes that have not been
    rewritten yet. Doing it again gives the same partitions, and every daily run
    and delete begins with it."""
    commits = wh.commits().where(F.col("kind").isin(HIDDEN, REWRITTEN))
    open_deletes = commits.groupBy("load_id").agg(F.min("committed_at").alias("at"), F.max(F.col("kind") == REWRITTEN).alias("done"))
    for row in open_deletes.where("not done").orderBy("at").collect():
        staging = _delete_staging(wh, row["load_id"])
        kept = wh.spark.read.parquet(f"{staging}/facts")
        touched = wh.spark.read.parquet(f"{staging}/touched").select("load_id", "sale_month")
        emptied = touched.join(kept.select("load_id", "sale_month").distinct(), ["load_id", "sale_month"], "left_anti")
        wh.overwrite_partitions("transacoes", kept, [r.asDict() for r in emptied.collect()])
        wh.commit(row["load_id"], row["at"], REWRITTEN)


def backfill_by_day(wh: Warehouse, files: DataFrame, **gate_options) -> DataFrame:
    """Replay the landing history one day at a time, as the daily run would.

    On day d the folders hold the copies that arrived by d, and the run starts
    from what all earlier days left. One row per day: run_day, processed,
    accepted, rejected. The warehouse ends up as after that many daily runs.

    Every copy is parsed and checked once. What earlier days can change about a
    later verdict is only which stores are known, so the days are settled on
    small tables, one row per copy or per new store in it (see
    :func:`_acceptance_days`). The day list is the only thing collected; it
    grows with the length of the history, not the data."""
    spark = wh.spark
    wh.create()
    finish_deletes(wh)
    at = now()
    batch = new_load_id(at)
    staging = f"{wh.root}/staging/load_id={batch}"

    arrival = F.to_date("modified_at").alias("run_date")
    days = [r[0] for r in files.select(arrival).where("run_date is not null").distinct().orderBy("run_date").collect()]
    runs = [(i, day, f"{batch}-{i:05}", at + _dt.timedelta(microseconds=i)) for i, day in enumerate(days)]
    calendar = spark.createDataFrame(runs, "day int, run_date date, load_id string, run_at timestamp_ntz")
    listing = files.select("file_name", "file_path", "folder", arrival).join(F.broadcast(calendar), "run_date")
    ledger_ops.processing_spans(listing, wh.ledger(), len(days)).write.parquet(f"{staging}/spans")
    spans = spark.read.parquet(f"{staging}/spans")

    loja = wh.dimension("loja")
    gate, checked = _stored_checks(files.join(spans.select("file_path"), "file_path", "left_semi"), staging, **gate_options)
    accepted, known = _acceptance_days(spans, gate, checked, loja, len(days), staging)

    last = F.least(F.col("until") - 1, F.col("accepted_on"))
    tried = spans.join(accepted.select("file_name", "accepted_on"), "file_name", "left").withColumn("last", last).where("first <= last")
    tried = tried.select("file_path", F.explode(F.sequence("first", "last")).alias("day")).join(F.broadcast(calendar), "day")
    tried.write.parquet(f"{staging}/tried")
    tried = spark.read.parquet(f"{staging}/tried")

    def as_of_each_day(found: DataFrame) -> DataFrame:
        found = found.join(tried.select("file_path", "load_id", "day"), "file_path").join(known, layout.STORE_KEY, "left")
        return found.withColumn("is_known", F.coalesce(F.col("known_from") <= F.col("day"), F.lit(False)))

    faults = quality.without_known_stores(quality.line_faults(checked, "file_name"), loja)
    faults = as_of_each_day(faults).where("rule != 'C3' or not is_known")
    conflicts = as_of_each_day(quality.conflicts_of_checked(checked, loja)).where("not is_known")
    _record_runs(wh, gate.join(tried, "file_path"), faults, conflicts, checked, loja, staging)
    wh.commit_runs([(load_id, run_at) for _, _, load_id, run_at in runs])
    fee_summary.follow(wh)

    counts = spark.read.parquet(f"{staging}/decided").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    return calendar.join(counts, "load_id", "left").select(
        F.col("run_date").alias("run_day"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("processed", "accepted", "rejected")]
    )


def _acceptance_days(spans: DataFrame, gate: DataFrame, checked: DataFrame, loja: DataFrame, n_days: int, staging: str) -> tuple[DataFrame, DataFrame]:
    """(file_name, file_path, accepted_on) of the names that are accepted some
    day, and (store, known_from) of the stores they bring.

    A copy whose only faults concern new stores passes once other files have
    made those stores known. Acceptance on a day depends on earlier days alone,
    so repeating the step settles one more day at least each time, and what no
    longer changes is the outcome of the daily runs. The number of steps is the
    length of the longest chain of files that wait for each other."""
    spark = checked.sparkSession
    other_faults = (F.size("failures") > 0) | (F.size(F.array_remove("checks", "C3")) > 0)
    broken = checked.where(other_faults).select("file_path").union(gate.where("reason is not null").select("file_path"))
    spans.join(broken, "file_path", "left_anti").write.parquet(f"{staging}/sound")
    sound = spark.read.parquet(f"{staging}/sound")
    attributes = [f"s_{a}" for a in layout.STORE_ATTRIBUTES]
    stores = checked.groupBy("file_path", F.col(f"s_{layout.STORE_KEY}").alias(layout.STORE_KEY), *attributes)
    stores = stores.agg(F.max(F.array_contains("checks", "C3")).alias("bad_id")).join(loja, layout.STORE_KEY, "left_anti")
    stores = stores.groupBy("file_path", layout.STORE_KEY)
    stores.agg((F.max("bad_id") | (F.count(F.lit(1)) > 1)).alias("waits")).write.parquet(f"{staging}/new-stores")
    stores = spark.read.parquet(f"{staging}/new-stores")

    known = spark.createDataFrame([], f"{layout.STORE_KEY} string, known_from int")
    step = 0
    while True:
        waiting = stores.where("waits").join(known, layout.STORE_KEY, "left").groupBy("file_path")
        waiting = waiting.agg(F.max(F.coalesce("known_from", F.lit(n_days))).alias("ready"))
        passing = sound.join(waiting, "file_path", "left").withColumn("accepted_on", F.greatest("first", "ready")).where("accepted_on < until")
        passing = passing.groupBy("file_name").agg(F.min(F.struct("accepted_on", "file_path")).alias("p")).select("file_name", "p.*")
        passing.write.parquet(f"{staging}/accepted-{step}")
        accepted = spark.read.parquet(f"{staging}/accepted-{step}")
        found = accepted.join(stores, "file_path").groupBy(layout.STORE_KEY).agg((F.min("accepted_on") + 1).alias("known_from"))
        found.write.parquet(f"{staging}/known-{step}")
        found = spark.read.parquet(f"{staging}/known-{step}")
        if found.exceptAll(known).isEmpty() and known.exceptAll(found).isEmpty():
            return accepted, known
        known, step = found, step + 1
