"""Streaming jobs: results after the stream drains equal the batch jobs,
and a restart from the checkpoint neither loses nor double counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardsettle.operators import fees, quality
from cardsettle.sources.tables import read_table
from cardsettle.streaming import jobs as streams


def _arrive(df, folder, parts):
    """Write ``df`` split into ``parts`` groups, one Parquet folder each."""
    keyed = df.withColumn("_g", F.abs(F.hash(*df.columns[:2])) % parts)
    for g in range(parts):
        keyed.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(f"{folder}/part-{g:03d}")


def test_fee_stream_equals_batch_report_across_a_restart(spark, scratch, sf0001):
    facts = read_table(spark, sf0001, "transacoes")
    produto = read_table(spark, sf0001, "produto")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    first, second = facts.randomSplit([0.5, 0.5], seed=7)
    _arrive(first, f"{landing}/a", 3)
    src = lambda: spark.readStream.schema(facts.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*")
    streams.start_mdr_by_product_stream(src(), produto, out, ck).awaitTermination()
    _arrive(second, f"{landing}/b", 3)
    # The same facts arriving again must not change the report.
    _arrive(first, f"{landing}/c", 1)
    streams.start_mdr_by_product_stream(src(), produto, out, ck).awaitTermination()
    # RocksDB writes changes and snapshots; state in memory would be .delta files.
    kept = {name.rsplit(".", 1)[-1] for _, _, names in os.walk(f"{ck}/state/0") for name in names if not name.startswith(".")}
    assert kept & {"changelog", "zip"} and "delta" not in kept
    got = streams.read_latest_snapshot(spark, out).collect()
    assert got == fees.mdr_by_product(facts, produto).collect()


def test_rule_stream_equals_batch_counts(spark, scratch, sf0001):
    files = read_table(spark, sf0001, "statement_files")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _arrive(files, f"{landing}/a", 4)
    src = lambda: spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*")
    streams.start_rule_failure_stream(src(), out, ck).awaitTermination()
    streams.start_rule_failure_stream(src(), out, ck).awaitTermination()
    got = sorted(streams.read_rule_failures(spark, out).collect())
    want = sorted(quality.rule_failure_counts(quality.validation_errors(files)).collect())
    assert got == want
