"""Byte-level BPE encoding and decoding with a rank file.

Long texts are cut before encoding, but only where the split pattern starts a
new match whatever surrounds it: at a single space between two letters.  The
ids therefore equal those of the uncut text, while each call stays short.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import read_table

#: How the vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 50_000


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file's content: base64 token and rank per line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in consecutive pieces that can be encoded one by one."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(bpe: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; special tokens are ordinary text, null is empty."""
    if not text:
        return np.empty(0, np.uint32)
    return np.concatenate([bpe.encode_to_numpy(x, disallowed_special=()) for x in pieces(text)])


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _shipped(spark: SparkSession, path: str):
    """The rank file's bytes for the executors, which need not have the file.
    A vocabulary is a few MB at most, whatever the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text (array of int; null text: empty array)."""
    ranks = _shipped(docs.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        ids = [encode_text(bpe, x.as_py()) for x in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(flat))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text)))


def decode_documents(docs: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the raw bytes that token ids stand for (null ids: no bytes)."""
    ranks = _shipped(docs.sparkSession, ranks_path)

    def decode(lists: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        return pa.array([bpe.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in lists],
                        pa.binary())

    return docs.withColumn(into, F.arrow_udf(decode, "binary").asNondeterministic()(F.col(ids)))


def ids_digest(ids: str) -> F.Column:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers."""
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in lists])

    return F.arrow_udf(digest, "string")(F.col(ids))


def encode_corpus(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    encoded = encode_documents(docs, ranks_path)
    decoded = decode_documents(encoded, ranks_path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    return encode_corpus(read_table(spark, tables_dir, "documents").select("doc_id", "text"), rank_file())
