"""Jobs over the stored tables: each is ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import centroids, decontamination, language, licenses, near_duplicates, neighbours, packing, page_text
from ledgerline.llm import phrases, pseudonyms, token_counts, toxicity, url_filter
from ledgerline.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
TOKENIZER_FILE = "word_bpe_49k.json"
#: The tokenizer that documents are measured with, and the longest context it is measured for.
COUNTING_TOKENIZER, CONTEXT_TOKENS = "byte_bpe_50k.json", 512
#: Used where the environment names no key; set PSEUDONYM_KEY to a secret for real data.
DEFAULT_KEY = "not a secret"


def fold(id_col: str, folds: int):
    """A document's fold by the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def tokenizer_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY", DEFAULT_KEY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its host and path."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in documents."""
    return licenses.license_statements(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", page_text.main_text_of(pages).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", packing.ids_checksum(pieces).alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, one row for each document and passage."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.leak_columns(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(F.concat(*leaks)).alias("leak")).select("doc_id", "leak.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), fold("doc_id", 5) != 0)
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         toxicity.toxicity_of(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise_documents(read_table(spark, data_dir, "documents"), pseudonym_key())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs, fold("doc_id", 4) != 2)
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        language.language_of(docs, model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster, exactly the same in every run."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context window."""
    docs = read_table(spark, data_dir, "documents")
    tokens = token_counts.tokens_of(docs, tokenizer_definition(file=COUNTING_TOKENIZER))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    found = phrases.collocations(read_table(spark, data_dir, "documents"))
    return found.select("lang", *[F.col(c).cast("long").alias(c) if c != "phrase" else F.col(c) for c in found.columns[1:]])
