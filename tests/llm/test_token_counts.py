"""Token counts against the library that the vocabulary belongs to."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplane.llm.token_counts import count_tokens, part_counts, token_count

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ,
                                reason="TOKENIZER_DIR names the folder of vocabularies")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_made_up_texts(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "the", "ing", "Hello", "é", "漢字", "🙂", "▁", "<s>", "</s>",
            "<0x0A>", " ", "1234", "...", "ß", "\r\n", "\x00", "ﬁ", "é", "a" * 40, " " * 9]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 12)))
        assert count_tokens(text, part_counts(model_file)) == len(model.encode(text)), repr(text)


def test_documents(spark, sf001, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"), True)
    rows = docs.select("text", token_count(F.col("text"), model_file).alias("n")).collect()
    assert len(rows) == docs.count()
    assert [r.n for r in rows] == [len(x) for x in model.encode([r.text or "" for r in rows])]
