"""The corpus operators as jobs over a folder of tables.

Each job takes (spark, tables_dir), applies one operator to its whole table
and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import lines, toxicity, warc
from markbook.llm.fill_middle import restored, with_missing_middles
from markbook.llm.fingerprints import fingerprint_edits
from markbook.llm.main_text import with_main_text
from markbook.llm.mixing import with_mix, word_count
from markbook.llm.near_duplicates import near_duplicates
from markbook.llm.near_vectors import near_duplicate_vectors
from markbook.llm.pieces import with_pieces
from markbook.llm.repeated_spans import without_repeated_spans
from markbook.llm.stages import stored
from markbook.llm.token_files import TokenFiles
from markbook.llm.topics import with_topics
from markbook.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """A third of the document ids, which no model learns from, so that its
    scores can be judged on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_on(toxicity.labelled_sample(documents, labels, ~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity_model(documents, table(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take lines that at least five documents share out of all but the last
    of them; per document, how many lines went and a digest of what is left."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles,
    directly or through others; the smallest id of each group is kept."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced edit of it, and compare
    it with the edit and with the document that follows."""
    return fingerprint_edits(table(spark, tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")
    return with_pieces(documents, model_file).select("doc_id", "n_pieces", "exact", "agrees", "piece_ids")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to wavelet matrix files, and describe
    what the files hold when read back."""
    written = TokenFiles.write(table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return written.documents().withColumnRenamed("id", "doc_id")


def mixing_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight documents so that sources, languages and topics all meet their
    flattened shares of the tokens, and draw a sample by these weights."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text",
                                                             word_count("text").alias("tokens"))
    return with_mix(with_topics(documents, keep_text=False), ["source", "lang", "topic"], F.col("tokens"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of 0.98 or more, and
    keep the smallest id of each linked group."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and
    describe the records as read back. Payloads present are measured anew."""
    folder = new_run_dir(spark, "page-archives")
    warc.write_pages(table(spark, tables_dir, "pages"), folder)
    payload = F.col("payload")
    return warc.read_archives(spark, folder).select(
        warc.page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(payload), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_id("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut out of every document what a document with a smaller id holds too, in
    strings of 50 bytes and more; what went, and a digest of what is left."""
    cut = without_repeated_spans(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def missing_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange half of the documents so that their middle comes last; per
    document, where it was cut, and digests of what was written and of the text
    put together again."""
    done = with_missing_middles(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
