import random

import numpy as np
import tiktoken

from viewlens.llm.byte_bpe import PATTERN, decode_tokens, encode_texts, ranks_path, token_bytes

# Made up for the test.
TEXTS = [None, "", " ", "a", "don't stop", "日本語 text é\u0301 \U0001F600!", "-" * 777, " \n\n\t x  ", "a" * 30000,
         "<|endoftext|>", "\x00\x1f", "word " * 3000]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    ranks = ranks_path()
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in enumerate(token_bytes(ranks)) if t})
    pick = random.Random(3)
    texts = TEXTS + ["".join(pick.choice("ab -é=\n'sö1日") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "id int, text string, tokens string, _text int")
    rows = decode_tokens(encode_texts(docs, ranks, offsets=True), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        starts = np.frombuffer(row.starts, "<u4").tolist()
        assert starts == sorted(starts) and (not text or starts[0] == 0)


def test_no_rows(spark):
    ranks = ranks_path()
    assert decode_tokens(encode_texts(spark.createDataFrame([], "text string"), ranks), ranks).count() == 0
