"""Passages of benchmark items inside documents, found with DataFrame functions only.

An item is cut into windows of ten words; a shorter item is one window. The
search is a prefix-filtered set join. A window is the set of its five-word
shingles, ordered from the rarest in the corpus to the most frequent. A document
that contains the window contains all of them, so the necessary prefix is a
single shingle: the rarest. Documents that have it are candidates at one exact
position; the bounds of the text and then the words themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Tables of up to so many shingles (some 30 MB) are broadcast; larger ones are joined by shuffle.
BROADCAST_SHINGLES = 500_000
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks the row that closes each document's shingles and carries its word count.
_END = 0


def folded_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _shingles(words: Column, size: int) -> Column:
    """(at, shingle) for every run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("shingle")))


def _bounded(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_SHINGLES else df


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(window_id, words, items, shingles) for every distinct window of ``items`` (item_id, text)."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), folded_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    windows = words.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), WINDOW_WORDS).alias("words"))
    windows = windows.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    cut = F.when(F.size("words") >= SHINGLE_WORDS, _shingles(F.col("words"), SHINGLE_WORDS))
    for size in range(1, SHINGLE_WORDS):
        cut = cut.when(F.size("words") == size, _shingles(F.col("words"), size))
    return windows.select(F.xxhash64("words").alias("window_id"), "words", "items", cut.alias("shingles"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``: its words, how
    many of them some occurrence of a window covers, and the sorted ids (as
    strings) of the items whose windows occur.

    Null and empty texts have no words. Items without an id make words count as
    hit but are not listed. Rows that repeat an id get the hits of all of them;
    rows without an id get none. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    windows = staged(benchmark_windows(items), "windows")
    sought = windows.select("window_id", F.explode("shingles").alias("s")).select("window_id", "s.at", "s.shingle")
    sizes = [row[0] for row in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]

    end = F.struct(F.size("words").alias("at"), F.lit(_END).cast("long").alias("shingle"))
    places = docs.select("doc_id", folded_words(F.col("text")).alias("words"))
    places = places.select("doc_id", F.explode(F.concat(*(_shingles(F.col("words"), size) for size in sizes), F.array(end))).alias("s")).select("doc_id", "s.at", "s.shingle")
    ends = docs.sparkSession.range(1).select(F.lit(_END).cast("long").alias("shingle"))
    found = staged(places.join(_bounded(staged(sought.select("shingle").union(ends).distinct(), "sought")), "shingle"), "found")

    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "shingle", "at")
    prefixes = sought.join(frequency, "shingle", "left").groupBy("window_id").agg(F.min(rarity).alias("rarest"))
    prefixes = prefixes.select("window_id", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("offset"))
    prefixes = staged(prefixes.join(windows.select("window_id", "words", "items"), "window_id"), "prefixes")

    starts = found.join(_bounded(prefixes), "shingle").select("doc_id", (F.col("at") - F.col("offset")).alias("start"), F.col("words").alias("window"), "items").where("start >= 0")
    starts = starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "window", "items")).alias("places"))
    checked = docs.join(starts, "doc_id").select("doc_id", folded_words(F.col("text")).alias("words"), "places")
    fits = F.filter("places", lambda p: (p.start + F.size(p.window) <= F.size("words")) & (F.slice("words", p.start + 1, F.size(p.window)) == p.window))
    # explode() keeps the optimizer from copying the search for words into later expressions.
    hits = checked.select("doc_id", F.explode(fits).alias("p")).select("doc_id", F.sequence("p.start", F.col("p.start") + F.size("p.window") - 1).alias("hit"), "p.items")
    hits = hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    counts = found.where(F.col("shingle") == _END).select("doc_id", F.col("at").cast("long").alias("n_words"))
    return counts.join(hits, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
