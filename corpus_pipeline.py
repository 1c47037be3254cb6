"""From raw documents to packed training sequences, in five stages.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame``. Its result is
written to the shared folder and read again as the next stage's ``docs``. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, near_duplicates, packing, pseudonyms
from ledgerline.llm.jobs import pseudonym_key, tokenizer_definition
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

#: Hashes that tell rows with the same id apart; an id times this still fits a decimal.
ROW_HASHES = 10**17


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those far from every known language."""
    model = language.fit_languages(docs, F.lit(True))
    return docs.where(~language.language_of(docs, model)["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of each repeated document.

    Ids can be null or stand for several texts, so each row is judged by a key
    of its own: the id, then a hash of all columns. Rows without id come last.
    """
    id_part = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), F.lit(str(2**63)).cast("decimal(19,0)"))
    row_part = F.pmod(F.xxhash64(*docs.columns), F.lit(ROW_HASHES)).cast("decimal(19,0)")
    keyed = docs.withColumn("row_key", (id_part * F.lit(ROW_HASHES).cast("decimal(18,0)") + row_part).cast("decimal(38,0)"))
    found = near_duplicates.near_duplicates(keyed, id_col="row_key")
    dropped = found.where("NOT kept").select("row_key").distinct()
    repeated = stored(found.where("kept").groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-documents")
    kept = keyed.join(dropped, "row_key", "left_anti")
    if not repeated.limit(1).count():
        return kept.select(docs.columns)
    once = kept.join(repeated, "row_key", "left_anti").unionByName(kept.join(repeated, "row_key", "left_semi").distinct())
    return once.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    leaks = decontamination.leak_columns(docs, read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(F.concat(*leaks)) == 0)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts pseudonyms of the same format in place of personal data."""
    return pseudonyms.pseudonymise_documents(docs, pseudonym_key()).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lays all documents into training sequences; the token ids come with each piece."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
