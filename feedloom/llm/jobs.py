"""Runnable jobs ``(spark, folder) -> DataFrame`` over a folder of parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html). Jobs that write files put them in a new folder under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.conversation_tree import conversation_tree, numbered_turns
from feedloom.llm.languages import identify_languages, learn_dictionaries
from feedloom.llm.mixing import mix_sources
from feedloom.llm.near_duplicates import near_duplicates
from feedloom.llm.packing import pack_documents
from feedloom.llm.repeated_passages import without_repeated_passages
from feedloom.llm.token_counts import count_tokens
from feedloom.llm.token_files import read_token_files, tokenizer_file, write_token_files
from feedloom.llm.url_filter import judge_urls
from feedloom.llm.vectors import near_vectors, top_inner_products
from feedloom.llm.warc import read_warc, write_warc
from feedloom.llm.whitening import whitened_vectors
from feedloom.session import work_folder

#: Sites to leave out, and the parts of them to keep: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are similar to 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids and list what the files hold."""
    out = work_folder(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, out)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products with all vectors, for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages that earlier documents hold."""
    return without_repeated_passages(_table(spark, folder, "documents"), window=50).select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from each document."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and list their records."""
    out = work_folder(spark, "warc")
    write_warc(_table(spark, folder, "pages"), out)
    return read_warc(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 token ids."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def _continued(turns: DataFrame) -> DataFrame:
    """Conversations that continue others: each takes over the first turns of the one whose id
    is the next lower multiple of five, up to eight by its own id, and goes on with its own
    turns behind as many."""
    shared = lambda conversation: (F.crc32(conversation.cast("string")) % 9).cast("long")
    first = F.pmod("conv_id", F.lit(5)) == 0
    names = turns.select("conv_id").distinct()
    own = turns.where(first | (F.col("position") > shared(F.col("conv_id"))))
    taken = turns.where(first & (F.col("position") <= 8)).withColumn("conv_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.col("conv_id") + i)))
    taken = taken.where(F.col("position") <= shared(F.col("conv_id"))).join(names, "conv_id", "left_semi")
    return own.unionByName(taken.select(own.columns)).unionByName(names, allowMissingColumns=True)


def shared_conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """What storing the common beginnings of conversations once would save, per beginning."""
    tree = conversation_tree(_continued(numbered_turns(_table(spark, folder, "conversations"))))
    return tree.withColumnRenamed("saved_bytes", "saved_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which ones have more than 512."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors, in steps of 1/64, on their first 16 principal components with variance 1."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    steps = F.transform(x, lambda v: F.floor(64 * v).cast("long") + 1_000_000)
    return whitened_vectors(_table(spark, folder, "embeddings").select("vec_id", F.when(sound, steps).alias("embedding")), components=16)
