"""Training-data jobs over a folder of Parquet tables: ``job(spark, tables_dir)``.

Each job applies one operator of this package to a whole table. The operators return texts, spans
and files; jobs reduce them to compact columns where a table of results is easier to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, language_id, line_crf, mixing, quality_rules, setsketch, simhash, token_counts, toxicity
from tallyspark.llm.labelled import fold_of, labelled_texts
from tallyspark.plans import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document; the sources weigh 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.selectExpr("id AS doc_id", "size", "source", "source_size", "target", "size * copies AS taken")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: 3-word shingles, two bits at most."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document by 5-word shingles of which 85 in a hundred are shared."""
    groups = setsketch.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of each document's BPE ids and of the bytes they decode to.

    ``rank_file`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip_digests(docs["text"], ranks).alias("r")).select("doc_id", "r.*")


def piece_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram model of a public vocabulary's pieces.

    ``model_file`` defaults to the SentencePiece file in the folder that TOKENIZER_DIR names.
    """
    model = token_counts.read_unigrams(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counts.count_tokens(docs["text"], model).alias("n_tokens"))


def quality_rules_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of each document; documents labelled as good are the trusted target."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    ratios = quality_rules.gram_ratios(docs, labels.where("quality = 1").select("doc_id"))
    return quality_rules.apply_rules(docs, ratios).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str, training_rows: int = 8000) -> DataFrame:
    """Toxicity of each document, learnt from labelled documents outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    known = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "toxic", training_rows, held_out=(5, 0))
    return _scored(docs, toxicity.fit_toxicity(known).score_column(docs["text"]), 0.5)


def quality_scores(spark: SparkSession, tables_dir: str, training_rows: int = 2000) -> DataFrame:
    """Quality of each document, learnt from labelled documents outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    known = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "quality", training_rows, held_out=(5, 0))
    return _scored(docs, line_crf.fit_quality(known).score_column(docs["text"]), 0.3)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (docs.select("doc_id", (fold_of(docs["doc_id"], 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the documents outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of(docs["doc_id"], 4) == 2
    found = language_id.identify(docs["text"], language_id.language_prototypes(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
