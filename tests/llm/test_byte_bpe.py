"""Token ids against the library on uncut texts, and exact round trips."""

import hypothesis.strategies as st
from hypothesis import given, settings

from ledgerlint.llm.byte_bpe import decode_documents, encode_corpus, encode_documents, encode_text, encoding, pieces, rank_file

with open(rank_file(), "rb") as _file:
    BPE = encoding(_file.read())


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab é \n\t'sst12!.,漢字́ "), max_size=80))
def test_pieces_give_the_ids_of_the_whole_text(text):
    cut = [i for piece in pieces(text, 5) for i in BPE.encode_ordinary(piece)]
    assert cut == BPE.encode_ordinary(text)
    assert "".join(pieces(text, 5)) == text


def test_encode_and_decode_documents(spark):
    long = "The cat sat on l'été, <|endoftext|> 123 times.\n\n  " * 9000
    rows = [(1, "Hello world", "x"), (2, None, None), (3, "", "x"), (4, long, "x"), (4, long, "x"), (5, "\x00﻿ 👩‍🚀", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode_documents(docs, rank_file())
    back = decode_documents(encoded, rank_file())
    assert set(back.columns) == {"doc_id", "text", "token_ids", "decoded"}
    for row in back.collect():
        assert row.token_ids == BPE.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_corpus(docs, rank_file()).count() == len(rows)
    assert encode_corpus(docs.limit(0), rank_file()).count() == 0
    assert len(encode_text(BPE, None)) == 0
