"""Corpus jobs over the tables of one folder: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.benchmark_filter import contaminated, find_benchmark_text
from tickwatch.llm.languages import calibrated, judge_costs, language_costs, learn_languages
from tickwatch.llm.main_text import extract_main_text
from tickwatch.llm.nearest_vectors import nearest_vectors
from tickwatch.llm.packing import pack_documents, word_tokenizer
from tickwatch.llm.periodic_runs import collapse_runs
from tickwatch.llm.pseudonyms import pseudonymize
from tickwatch.llm.quality import score_quality, train_quality_model
from tickwatch.llm.repeated_text import remove_repeated_text
from tickwatch.llm.secrets import BASE_RULES, find_secrets
from tickwatch.llm.sharding import shard_documents
from tickwatch.llm.similar_documents import similar_documents
from tickwatch.llm.whitening import fit_whitening, usable, whiten


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    placed = shard_documents(_table(spark, base_dir, "documents").select("doc_id", "text"), n_shards=8)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the smallest id among those that near-duplicate links lead to."""
    return similar_documents(_table(spark, base_dir, "documents"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it goes as text that the corpus repeats, and a checksum of the rest."""
    left = remove_repeated_text(_table(spark, base_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark items, and which."""
    found = find_benchmark_text(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                _table(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def tokenizer_file() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), word_tokenizer(tokenizer_file()), size=2048, end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> F.Column:
    """A quarter of the documents, set apart by a checksum of their id to measure the quality model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, base_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credentials in every document: how many of the base kinds, and where all of them are."""
    found = find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of(kinds: list[str]) -> F.Column:
        return F.filter("secrets", lambda s: s.kind.isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(joined(of(base)), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key of the session's setting ``spark.tickwatch.pseudonymKey``, or a new random one for this run."""
    return spark.conf.get("spark.tickwatch.pseudonymKey", secrets.token_hex(32)).encode()


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    changed = pseudonymize(_table(spark, base_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))
    return changed.select("doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    docs = _table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    costs = language_costs(docs.select("doc_id", "text", "lang"), model)
    told = judge_costs(costs.drop("lang"), calibrated(model, costs.where(~held_out())))
    return told.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits", "rejected")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every document how many stretches of words repeat periodically, the longest of them, and checksums of all
    and of the text with one period of each."""
    found = collapse_runs(docs.select("doc_id", "text"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"),
                                                              r.period.cast("string")), F.lit("\n")))
    # Of equally long runs the first is the one that starts first, with the shortest period.
    longest = F.element_at(F.filter("runs", lambda r: r.length == F.array_max("runs.length")), 1)
    rows = found.select("doc_id", "runs", "collapsed", F.when(F.size("runs") > 0, longest).alias("longest"),
                        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                       F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256",
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's 32 whitened components, from entries rounded down to 64ths and shifted to positive numbers.

    ``deviation`` is the vector's squared distance from the mean times the squared number of vectors, an exact whole
    number; it is null where that leaves 64 bits.
    """
    rows = _table(spark, base_dir, "embeddings").where(usable("embedding"))
    entries = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    vectors = rows.select("vec_id", entries.alias("vector"))
    model = fit_whitening(vectors, components=32)
    whole = "decimal(38,0)"
    n, sums = F.lit(model.n).cast(whole), F.array(*[F.lit(s).cast(whole) for s in model.sums])

    def squared(x: F.Column, total: F.Column) -> F.Column:
        apart = (x.cast("decimal(20,0)") * n - total).cast("decimal(19,0)")
        return (apart * apart).cast(whole)

    deviation = F.aggregate(F.zip_with("vector", sums, squared), F.lit(0).cast(whole), lambda a, b: (a + b).cast(whole))
    explained = F.array(*[F.lit(x) for x in model.explained])
    white = whiten(vectors.withColumn("deviation", deviation.try_cast("long")), model).select("vec_id", "deviation", F.posexplode("whitened"))
    return white.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                        F.col("col").alias("whitened"), F.get(explained, "pos").alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"))
