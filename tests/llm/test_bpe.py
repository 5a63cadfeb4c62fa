import os
import random

import numpy as np
import pytest
import tiktoken

from tallyspark.llm import bpe

PARTS = ["a", "e", "th", "ing", "é", "漢", "😀", " ", "  ", "\n", "\t", "　", "1", "٣", "!", "'s", "\x00", "\x85"]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


def test_same_ids_as_the_public_library(ranks):
    known = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw, codec = random.Random(2), bpe.Codec(ranks, remember=50)
    for n in range(1500):
        text = "".join(draw.choices(PARTS[: 7 if n % 4 == 0 else None], k=draw.randrange(300)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
        assert len(codec.known) <= 50 or len(codec.known) == len(set(codec.words(text)))


def test_columns_with_odd_rows(spark, ranks):
    rows = [(1, None), (2, ""), (3, "Hello  wörld\n"), (3, "Hello  wörld\n"), (None, "x" * 300_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ids = df.withColumn("ids", bpe.encode(df["text"], ranks))
    for r in ids.withColumn("back", bpe.decode(ids["ids"], ranks)).collect():
        assert bytes(r["back"]) == (r["text"] or "").encode()
    assert df.limit(0).select(bpe.round_trip_digests(df["text"], ranks)).count() == 0
