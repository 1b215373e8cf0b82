"""Allow and block rules for urls, by host and path.

A host is written with its labels reversed (``www.example.net`` is
``net.example.www.``), so a host and all its subdomains are one interval of the
sorted keys, and intervals of different rules are nested or apart. Urls and
rules are sorted together by range; a sweep over each range keeps a stack of the
rules that are open at the current key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged

DEFAULT_VERDICT = "allow"
_OPEN, _RULE, _URL = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first ``://`` up to ``/``, ``?`` or ``#``
    with A-Z in lower case, then up to ``?`` or ``#``. Both are empty for null
    and for urls without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the urls of sorted ranges. The stack holds (key, path, rule, verdict)."""
    stack, current = [], None
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = (batch.column(name).to_pylist() for name in ("range", "kind", "key", "path", "rule", "verdict"))
        for i, (part, kind, key, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            if part != current:
                stack, current = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if kind != _URL:
                stack.append((key, path, rule, verdict))
                continue
            fitting = max((x for x in stack if path.startswith(x[1])), key=lambda x: len(x[2]), default=(None, None, None, DEFAULT_VERDICT))
            rows.append(i)
            rules.append(fitting[2])
            verdicts.append(fitting[3])
        kept = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([kept.column("page_id"), kept.column("host"), kept.column("path"), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has (host, path, verdict). A rule fits its host and all
    subdomains if the url's path begins with its path, and the longest that fits
    decides; without one, the url is allowed and ``rule`` is null. Of equal
    rules the greatest verdict counts (block before allow). Rules with a null
    are left out. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), F.lit(_URL).alias("kind"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", F.lit(_RULE).alias("kind"), F.concat("host", "path").alias("rule"), "verdict")
    rules = staged(rules.withColumn("key", _reversed_host(F.col("host"))), "url-rules")

    # The page id spreads the urls of one host over as many ranges as they need.
    events = urls.withColumn("key", _reversed_host(F.col("host"))).unionByName(rules)
    ranges = staged(events.repartitionByRange("key", "kind", "page_id").withColumn("range", F.spark_partition_id()), "url-ranges")

    # A range may begin inside intervals: those of the hosts above its first key.
    begins = ranges.groupBy("range").agg(F.min(F.struct("key", "kind")).alias("first"))
    labels = F.split(F.rtrim(F.col("first.key"), F.lit(".")), r"\.")
    above = begins.select("range", "first", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"))
    begun = above.join(rules, "key").where((F.col("key") < F.col("first.key")) | (F.col("first.kind") == _URL))
    events = ranges.unionByName(begun.drop("first").withColumn("kind", F.lit(_OPEN)))
    # Open rules come first, the outermost before those inside it.
    first = F.when(F.col("kind") == _OPEN, 0).otherwise(1)
    events = events.repartition("range").sortWithinPartitions("range", first, "key", "kind", "page_id")
    schema = pages.select("page_id", *(F.lit("").alias(name) for name in ("host", "path", "rule", "verdict"))).schema
    return events.mapInArrow(_sweep, ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema))
