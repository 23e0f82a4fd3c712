"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables folder) that returns a
DataFrame. Its result is written as Parquet and read again as the next stage's
documents, so a stage works on all that its predecessor kept and a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.jobs import run_dir
from hotgrid.llm import language, packing, secret_scan, simhash, toxicity
from hotgrid.llm.texts import read_documents, tokenizer_file, with_result


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no text, no letters, or as near to one language as to another.

    Where no document has a known language to learn from, only those without text or letters are dropped.
    """
    model = language.fit_languages(language.training_rows(docs))
    if model is None:
        found, name = with_result(docs, language.letters_column())
        return found.where(F.col(name)).drop(name)
    found, name = with_result(docs, language.language_column(model))
    known = (F.col(name)["lang_pred"] != language.UNDETERMINED) & ~F.col(name)["ambiguous"]
    return found.where(known).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.7 or more."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, tables_dir))
    scored, name = with_result(docs, toxicity.toxicity_column(model))
    return scored.where(F.col(name) < toxicity.TOXIC).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each SimHash group; of repeated rows one stays.

    Rows are told apart by id and text, so one with another's id is judged by its own text. A document without an id
    stays only where no other in its group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    rows, name = with_result(docs, row, "row")
    groups = simhash.near_duplicates(rows, run_dir(spark, "pipeline-simhash"), key=name)
    others = groups.where(F.col(name) != F.col("component_id")).select(name)
    return rows.join(others, name, "left_anti").dropDuplicates([name]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    masked = secret_scan.mask_secrets(docs, run_dir(spark, "pipeline-secrets"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their sequence of 1,024 tokens and their place in it."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces, run_dir(spark, "pipeline-pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed pieces."""
    docs, folder = read_documents(spark, tables_dir), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
