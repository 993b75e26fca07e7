"""The text operators applied to the stored tables of a folder: each job is ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm import alignment, archive, bpe, collocations, neighbours, packing, quality, repeats, sharding, simhash, toxicity, words
from gearsight.llm.common import stored
from gearsight.session import fresh_folder

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 4096


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that aren't held out."""
    return toxicity.score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_documents(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes; equal texts stay together."""
    return sharding.shard_documents(documents(spark, folder), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records as read back from the archive."""
    made = archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), fresh_folder(spark, "archive"))
    return archive.read_archive(spark, made).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_groups(documents(spark, folder))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in as few training sequences as possible."""
    return pack(spark, documents(spark, folder))


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Place in a training sequence of each piece of each document."""
    content = bpe.read_bytes(spark, tokenizer_file("word_bpe_49k.json")).decode()
    pieces = words.token_pieces(docs, spark.sparkContext.broadcast(content), SEQUENCE_TOKENS)
    return packing.pack_pieces(stored(pieces, "token-pieces"), SEQUENCE_TOKENS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(documents(spark, folder), ranks)
    return encoded.select("doc_id", *bpe.digests(F.col("ids"), bpe.decoder(spark, ranks)(F.col("ids"))))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeats.removal_digests(documents(spark, folder))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near duplicates of every embedding."""
    return neighbours.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document."""
    return alignment.align_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return collocations.best_phrases(documents(spark, folder))
