"""The operators applied to whole tables of a folder, with production parameters.

Each function takes (spark, folder of tables).  Where a report needs digests of
what an operator returns, they are derived here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.llm import (
    bpe,
    chat,
    exact_dedup,
    html_text,
    language,
    mixing,
    passages,
    periodic,
    quality,
    shingle_join,
    token_counts,
    vector_codes,
    vectors,
)
from prefpairs.tables import materialize, read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are linked by 90 % common shingles of three words."""
    return shingle_join.similar_groups(read_table(spark, root, "documents"), shingle_join.Similarity(3, 9, 10))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The importance of every document for a good corpus, and whether it is drawn."""
    return quality.resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    encoded = bpe.encode_texts(read_table(spark, root, "documents"), BYTE_RANKS)
    return bpe.decode_ids(encoded, BYTE_RANKS).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stands for all with the same text but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.9 or more."""
    return vectors.link_vectors(read_table(spark, root, "embeddings"), 0.9)


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged chat turn with its repaired role and rendered text."""
    return chat.format_chats(read_table(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, and whether its text lies far from all that is known of that language.

    A quarter of the documents is held out from the model.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), PIECE_MODEL)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is a passage of 50 words or more that an earlier one has, and a digest of the rest."""
    return passages.drop_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """The passages of each document that repeat themselves, the longest of them, and digests of all and of the rest.

    Among equally long runs the one that starts first counts.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], r["period"])))
    return periodic.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        "longest.length", "longest.period", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every usable embedding in hex, its error and that of all vectors with its label."""
    codes, books = vector_codes.encode_vectors(read_table(spark, root, "embeddings"))
    codes, _ = materialize(codes, "vectors", "codes")
    by_label, _ = materialize(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "vectors", "labels")
    by_label = by_label.withColumnRenamed("label", "of")
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
