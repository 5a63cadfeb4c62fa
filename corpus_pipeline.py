"""From raw documents to training tokens, in stages that can be run one by one.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, '/data/tables')"

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as Parquet and
read again as the next stage's ``docs``. All stages but the last keep the columns of ``docs``. Toxicity and
quality are learnt from the table ``labels`` beside the documents. Rows with null texts are never toxic; they
are judged like empty texts and copies of one another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, line_crf, mixing, simhash, toxicity
from tallyspark.llm.labelled import labelled_texts
from tallyspark.plans import read_table
from tallyspark.session import require_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below one half."""
    known = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "toxic", rows=8000)
    return docs.where(toxicity.fit_toxicity(known).score_column(docs["text"]) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality reaches 0.3."""
    known = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "quality", rows=2000)
    return docs.where(line_crf.fit_quality(known).score_column(docs["text"]) >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at two bits or fewer."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids``: byte-level BPE ids as packed unsigned 32-bit integers."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "source", bpe.encode(docs["text"], ranks).alias("ids"))
    return ids.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate tables go to the shared checkpoint folder."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
