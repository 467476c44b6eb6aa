import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm.packing import pack_sequences

# Made up for the test: white space, other scripts, contractions and strings that look like markers.
ODD = ["", None, " ", "  a", "a ", "a  b", "a\n b", "a \n b", "\t x  y z", "it's we'll  I'm", "日本語 テキスト", "é È ß 😀😀",
       "a\r\n\r\nb   c", "x" * 5000, "1 22 333 +4.5%", "\x1c \x1d a", "a\u0085 b", "!!! ?? ...\n\n\n", "​ ﻿ q",
       "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endoftext| > <|ENDOFTEXT|>"]


@pytest.mark.parametrize("size", [16, 1024])
def test_every_id_lies_in_one_piece_and_sequences_are_full(spark, size):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["of", "the", "Tiwh", "enor.", "\nIt", "(see", "x)"], k=rng.randrange(1, 900))) for _ in range(80)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long").repartition(3)
    pieces = pack_sequences(docs, size=size).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, _ in rows:
        ids, expected = [], [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == len(ids) and p.doc_tokens == len(expected)
            ids += np.frombuffer(p.ids, "<u4").tolist()
        assert ids == expected
    for own in by_sequence.values():
        filled = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == filled
            filled += p.length
        assert filled <= size and filled & (filled - 1) == 0
    short = sum(sum(p.length for p in own) < size for own in by_sequence.values())
    assert short <= 3 * size.bit_length()


def test_no_rows(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
