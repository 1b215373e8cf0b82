"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Every stage takes (spark, docs, sf_dir) and
works on all that the one before it kept. The first gives every row a key of its
own, by which all others decide, since ids may be missing or repeated. All but
the last return the columns of ``documents`` and that key; each result is written
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.llm.contamination import find_contamination
from cardsettle.llm.jobs import default_tokenizer
from cardsettle.llm.language import UNDETERMINED, identify_languages, is_held_out
from cardsettle.llm.near_duplicates import near_duplicate_groups
from cardsettle.llm.packing import pack, token_pieces
from cardsettle.llm.repeats import remove_repeats
from cardsettle.llm.staging import bound_arrow_batches, staged
from cardsettle.sources.tables import read_table


ROW_KEY = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row that grows with its id; rows without
    an id come last. A column ``row_key`` is replaced. Rows that share an id are
    spread by their text and by chance, so that no task gets all of them."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.rand(0))
    return ordered.withColumn(ROW_KEY, F.monotonically_increasing_id())


def _by_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; set ``lang`` where it is missing. It stays
    so if no document has a label to learn from."""
    bound_arrow_batches(spark)
    keyed = with_row_keys(docs)
    # Under other names, columns of the documents can't be taken for those of the result.
    names = {name: name if name == "text" else f"own_{name}" for name in keyed.columns}
    found = identify_languages(keyed.withColumnsRenamed(names), docs.where(~is_held_out(F.col("doc_id"))), keep=list(names.values()))
    known = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    kept = found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn("own_lang", F.coalesce("own_lang", known))
    return kept.select(*(F.col(own).alias(name) for name, own in names.items()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group."""
    first = near_duplicate_groups(_by_key(docs)).where("doc_id = group_id").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(first, ROW_KEY).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeats(_by_key(docs)).where("n_removed < n_words").select(F.col("doc_id").alias(ROW_KEY), "text")
    kept = docs.drop("text").join(cut, ROW_KEY).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    clean = find_contamination(_by_key(docs), read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(clean, ROW_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    both = F.struct(F.col(ROW_KEY).alias("key"), F.col("doc_id").alias("id"))
    pieces = token_pieces(docs.select(both.alias("doc_id"), "text"), default_tokenizer())
    pieces = pieces.select(F.col("doc_id.key").alias("doc_id"), F.col("doc_id.id").alias("id"), *pieces.columns[1:])
    packed = pack(staged(pieces, "pieces"))
    return packed.select(F.col("id").alias("doc_id"), *packed.columns[2:], F.col("doc_id").alias(ROW_KEY))


STAGES = [
    ("language", keep_identified_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
