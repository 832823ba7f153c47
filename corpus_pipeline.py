"""Prepare a corpus for training: language, near copies, source mix, token ids.

Each stage is a function of (spark, docs, data folder).  Its result is written
as Parquet and read back as the next stage's documents.  Columns that a stage
does not know pass through it unchanged, whatever their names, and an empty
table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import language_id, mixing, pieces, shingle_join
from tickwise.llm.storage import among, passing_folders, store_numbered
from tickwise.session import stored

MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MOST_REPEATS = 2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and fill in the language where it is missing, if any labels tell what languages look like.

    A null or empty text has no letter.  Equal texts get equal languages; a tie
    between languages goes to the first in order.
    """
    network = language_id.train_network(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), "text")
    known = language_id.label_languages(whole, network, columns=["row"]).where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(*(F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any of its text if no row has an id.

    Rows with equal ids are told apart.  A null or empty text is a copy of nothing, so it stays.
    """
    rows = store_numbered(docs, "numbered_rows")  # ids may repeat or be missing
    groups = shingle_join.similar_documents(rows.select("number", "row.text"), id_column="number").select("number", "component_id")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("place"), "number")
    first = groups.join(rows.select("number", order.alias("order")), "number").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.where(among(first.select("first.number"), "kept_rows")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take one and a half times all words, shared out by source weight; a document taken twice makes two rows.

    A null source is a source of its own, and a null text has no words.
    Documents of a source that share an id, or have none, are taken or left together.
    """
    plan = mixing.plan_mix(docs, MIX_WEIGHTS, share=MIX_SHARE, most_repeats=MOST_REPEATS)
    taken = mixing.take_mix(docs, plan).where("repeats > 0")
    return taken.withColumn("turn", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and their number; a null or empty text has none.  Other columns end here."""
    encoded = pieces.encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; what a stage stored for itself is deleted after it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with passing_folders(spark):
            docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
