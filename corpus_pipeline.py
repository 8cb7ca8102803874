"""From raw documents to packed training sequences, in five stages.

``run(spark, base_dir)`` reads ``documents``, ``labels`` and ``benchmark``
from a folder of Parquet tables. Every stage works on all that the one before
it kept, and its result is written to the shared working folder, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.benchmark_filter import remove_contaminated
from tickwatch.llm.packing import pack_documents, word_tokenizer
from tickwatch.llm.pseudonyms import pseudonymize
from tickwatch.llm.quality import score_quality, train_quality_model
from tickwatch.llm.queries import held_out, pseudonym_key, tokenizer_file
from tickwatch.llm.similar_documents import similar_documents
from tickwatch.session import work_dir


USED = ["doc_id", "text"]


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but those that the stages use in one, so that no operator's columns replace them."""
    return docs.select(*USED, F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`") for c in docs.columns if c not in USED)).alias("others"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before ``set_aside``."""
    return docs.select(*(c if c in USED else F.col(f"others.`{c}`").alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model gives less than 0.7."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return restored(score_quality(set_aside(docs), model).where("score >= 0.7"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the row with the smallest id.

    Rows are told apart by a key of their own, written with them, so rows
    without an id and rows with equal ids count too. A row without an id is
    kept only if no row of its group has one.
    """
    path = f"{work_dir(spark, 'one-of-each-group')}/rows"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    groups = similar_documents(rows.select("row", "doc.text"), id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = (rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
             .select("first.row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages make up a twentieth of or more."""
    return restored(remove_contaminated(set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses in the texts; ``n_chars`` stays right, as lengths are kept or updated."""
    changed = restored(pseudonymize(set_aside(docs), pseudonym_key(spark)), docs.columns)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, word_tokenizer(tokenizer_file()), size=2048)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    path = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
