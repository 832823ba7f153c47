"""The operators of this package run over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (fill_middle, language_id, lattice_score, lexical_search, license_scan, mixing, pieces, pivot_index, shingle_join,
                          token_files, vector_groups)
from tickwise.llm.storage import new_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest id in its group of near copies."""
    return shingle_join.similar_documents(read(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of one and a half times all words, weighted by source, takes each document."""
    return mixing.mix_sources(read(spark, data_dir, "documents"), weights=[5, 2, 1], share=1.5, most_repeats=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by inner product of components in steps of 1/256."""
    clean = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read(spark, data_dir, "embeddings").where(clean).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return pivot_index.nearest_by_product(vectors, vectors.where("id % 50 = 0"), k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near-equal partners and the smallest id of its group."""
    return vector_groups.near_equal_vectors(read(spark, data_dir, "embeddings"), least_cosine=0.98)


def token_files_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    files = token_files.write_token_files(read(spark, data_dir, "documents"), new_folder(spark, "ids"), path, end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pieces_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    decoded = pieces.decode_texts(pieces.encode_texts(read(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document; one in seven is held out from learning."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    held_out = language_id.held_out_rows("doc_id", 7, 2)
    scores = lattice_score.score_texts(read(spark, data_dir, "documents"), ~held_out, path)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in three is held out from training."""
    documents = read(spark, data_dir, "documents")
    held_out = language_id.held_out_rows("doc_id", 3, 1)
    network = language_id.train_network(documents.where(~held_out))
    return language_id.label_languages(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    moved = fill_middle.move_middles(read(spark, data_dir, "documents"), seed=7)
    back = fill_middle.restore_texts(moved.withColumn("output_sha256", F.sha2("output", 256)))
    return back.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("text", 256).alias("restored_sha256"))
