"""Jobs over the document and page tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.llm.alignment import aligned_tokens, read_piece_model
from stationframe.llm.decontamination import with_benchmark_items
from stationframe.llm.exact_dedup import exact_duplicates
from stationframe.llm.html_text import visible_text
from stationframe.llm.language_id import train_language_model, with_language
from stationframe.llm.packing import packed_documents
from stationframe.llm.quality import quality_scores, train_quality_model
from stationframe.llm.repeated_text import without_repeats
from stationframe.llm.secret_scan import secrets
from stationframe.llm.simhash_dedup import near_duplicates
from stationframe.llm.token_store import read_token_documents, write_token_chunks
from stationframe.llm.tokens import read_tokenizer
from stationframe.llm.storage import labelled_rows
from stationframe.llm.toxicity import DECISION, toxicity_scores, train_toxicity_model
from stationframe.llm.whitening import whitened_embeddings
from stationframe.sources.tables import fresh_dir, read_table


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id, so that results can be held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train_quality_model(docs.join(labels.where(~held_out), "doc_id"))
    return quality_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "size_difference",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), read_tokenizer())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every raw web page."""
    return visible_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items contained in every document, and whether there are any."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other random-looking strings in every document."""
    found = secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans", "n_random"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred before."""
    found = without_repeats(read_table(spark, data_dir, "documents"), length=100)
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, linked at two differing bits or fewer."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as compressed byte planes and read back."""
    path = fresh_dir(spark, "token-chunks")
    write_token_chunks(read_table(spark, data_dir, "documents"), path, read_tokenizer())
    return read_token_documents(spark, path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents equal but for white space, and the row of each that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"), max_components=16)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return aligned_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(), read_piece_model())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(labelled_rows(docs, labels.where(~held_out), "doc_id"))
    return toxicity_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "language",
    )
