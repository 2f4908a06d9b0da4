"""Token counts against the tokenizers library. The texts are made up here."""

import random

from tokenizers import Tokenizer

from feedloom.llm.token_counts import count_tokens
from feedloom.llm.token_files import tokenizer_file

PIECES = ["a", "b", "the", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", "　", "​", "é", "漢", "'s", "'ll", "'", "1", "22", "aaaa", "!", "..", "<|endoftext|>", "<|endof", "😀", "Ġ"]


def test_counts_match_the_library(spark):
    draw, tokenizer = random.Random(1), tokenizer_file("byte_bpe_50k.json")
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(4000)]
    texts += ["a" * 100_001, "漢字" * 3000, " " * 5000, "word " * 200_000, "word " * 200_000]
    counts = [len(found.ids) for found in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    expected = [(i, len(text.encode()), n, n > 512) for i, (text, n) in enumerate(zip(texts, counts))] + [(-1, 0, 0, False)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").selectExpr("doc_id", "text", "'x' as n_tokens")
    assert sorted(map(tuple, count_tokens(docs, tokenizer, together=1 << 16).collect())) == sorted(expected)
    assert count_tokens(docs.limit(0), tokenizer).count() == 0
