"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns documents; the last
one returns the pieces of the packed sequences. Between stages the documents are written as
Parquet, so a stage that fails starts again from its own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.languages import language_of, learn_dictionaries
from feedloom.llm.mixing import mixed_documents
from feedloom.llm.near_duplicates import near_duplicates
from feedloom.llm.packing import pack_documents
from feedloom.llm.repeated_passages import without_repeated_passages
from feedloom.llm.token_files import tokenizer_file
from feedloom.session import work_folder


def _like(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the length of texts that a stage has changed."""
    return (docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs).select(*columns)


def _beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each document as one column, ``doc``, beside new ones, so that its own can have any name."""
    return docs.select(F.struct("*").alias("doc"), *[column.alias(name) for name, column in columns.items()])


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a clear language; those without text or letters go."""
    found = _beside(docs, language=language_of(learn_dictionaries(docs))("text"))
    return found.where("not language.rejected").select("doc.*")


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Of repeated rows one stays. Documents without doc_id stay, as no group can name them.
    """
    kept = near_duplicates(docs, shingle_words=5, percent=80).where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    named = _beside(docs, doc_id=F.col("doc_id"), text=F.xxhash64("text")).join(kept, "doc_id")
    once = named.where("rows = 1").unionByName(named.where("rows > 1").dropDuplicates(["doc_id", "text"]))
    return once.select("doc.*").unionByName(docs.where("doc_id is null"))


def unrepeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds.

    Texts that lose nothing stay as they are; documents that lose all their words go.
    """
    changed = without_repeated_passages(docs, window=50).where("n_removed > 0").select("row", "kept_text").dropDuplicates(["row"])
    joined = _beside(docs, row=F.xxhash64("doc_id", "text")).join(changed, "row", "left").where("kept_text is null or kept_text <> ''")
    return _like(joined.withColumn("doc", F.col("doc").withField("text", F.coalesce("kept_text", "doc.text"))).select("doc.*"), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights; a document appears as often as the mix takes it."""
    return _like(mixed_documents(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 token ids, as the pieces of documents that fill them."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [("languages", identified), ("near duplicates", distinct), ("repeated passages", unrepeated), ("mix", mixed), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the results of each stay under the
    session's shared checkpoint folder."""
    out, docs = work_folder(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
