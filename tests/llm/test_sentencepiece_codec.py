import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from deskpulse.llm.jobs import piece_model_path
from deskpulse.llm.sentencepiece_codec import PieceEncoder, decode_pieces, encode_pieces, token_count


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path(os.environ["TOKENIZER_DIR"]))


def odd_texts():
    pick = random.Random(3)
    parts = ["the", "ing", "er", " ", "  ", "\n", "é", "漢", "\x00", "▁", "1", "12.5", "**", "_(", "²", "</s>", "tion", "a"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(2000)]
    return [*texts, "", " ", " " * 500, "a" * 3000, "<unk><s>", "﻿x", "🙂" * 20]


def test_ids_equal_the_librarys(library):
    with open(piece_model_path(), "rb") as file:
        encoder = PieceEncoder(file.read())
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_columns_round_trip(spark, make_docs, library):
    texts = [None, *odd_texts()[-60:]]
    docs = make_docs(*enumerate(texts)).repartition(3)
    ids = docs.select("doc_id", encode_pieces(spark, F.col("text"), piece_model_path()).alias("ids"))
    got = ids.select("doc_id", token_count(F.col("ids")), decode_pieces(spark, F.col("ids"), piece_model_path())).collect()
    assert len(got) == len(texts)
    for doc_id, tokens, decoded in got:
        expected = library.encode(texts[doc_id] or "", add_bos=True, add_eos=True)
        assert (tokens, decoded) == (len(expected), library.decode(expected))
