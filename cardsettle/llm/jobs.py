"""The corpus jobs over the tables of one folder.

Each function takes (spark, tables_dir) and returns one row per document, page,
piece or neighbour. Where an operator returns texts or lists, the job reports
digests of them, by which two runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.llm.chat import format_conversations, read_turns, unescape
from cardsettle.llm.contamination import find_contamination
from cardsettle.llm.conversation_trie import conversation_paths, prefix_nodes
from cardsettle.llm.language import identify_languages, is_held_out
from cardsettle.llm.licenses import scan_licenses
from cardsettle.llm.near_duplicates import near_duplicate_groups
from cardsettle.llm.neighbours import nearest_neighbours
from cardsettle.llm.overlap_groups import overlap_groups
from cardsettle.llm.packing import pack, token_pieces
from cardsettle.llm.quality import score_quality
from cardsettle.llm.repeats import remove_repeats
from cardsettle.llm.staging import staged
from cardsettle.llm.url_rules import judge_urls
from cardsettle.sources.tables import read_table

#: Scores from here on predict quality 1.
GOOD_QUALITY = 0.7
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _joined(items: Column) -> Column:
    return F.array_join(F.array_sort(items), ",")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the words and benchmark items that they have in common."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(_joined(F.col("items")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-identical documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the url rules allow."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(staged(pieces, "pieces"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier ones have, and a digest of the rest."""
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted ``turns``: all turns,
    and the texts under the loss mask."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("text").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                found = read_turns(text)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
                everything = "".join(f"{role}\n{content}\n" for role, content in found)
                rows.append((len(found), hashlib.sha256(everything.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, kinds)], ["conv_id", *names])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return format_conversations(turns).select("conv_id", "text", "loss").mapInArrow(read_back, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        _joined(F.col("base_labels")).alias("base_labels"),
        _joined(F.col("labels")).alias("labels"),
        "score",
    )


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of those that share nearly all its shingles."""
    return overlap_groups(read_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def _digests_of_ids(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the comma-joined ids of each node, in
    ascending order. Ids are joined by ranges first and then hashed one range
    after the other, so a node may have any number of them."""

    def hash_in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for other, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if other == node:
                    digest.update(b",")
                else:
                    found.append((node, digest))
                    node, digest = other, hashlib.sha256()
                digest.update(ids.encode())
            yield result(found)
        yield result([(node, digest)])

    def result(found: list) -> pa.RecordBatch:
        found = [(node, digest.hexdigest()) for node, digest in found if digest]
        return pa.RecordBatch.from_arrays([pa.array([node for node, _ in found], pa.binary()), pa.array([digest for _, digest in found], pa.string())], ["node", "ends_sha256"])

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = members.groupBy("node", F.floor(F.col("conv_id") / 65536).alias("range")).agg(ids.alias("ids"))
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(hash_in_turn, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, with a digest of those that end at each node."""
    paths = staged(conversation_paths(turns, conversations), "paths")
    ends = _digests_of_ids(paths.select(F.substring("path", -16, 16).alias("node"), "conv_id"))
    nodes = prefix_nodes(paths).join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
