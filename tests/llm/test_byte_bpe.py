"""Byte-level BPE against the tiktoken library and exact round trips."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pluvio.llm import byte_bpe

ODD = [
    "", " ", "  a", "a  b", "a \n b\n\n", "it's we'll 'S", "x" * 3000, "ab" * 2000 + "  ", "\x1c a\x1d\x1eb", "\x85\xa0 b\u3000c",
    "héllo wörld ñ 中文字 ½ ² ١٢", "\U0001f600\U0001f600 e\u0301", "<|endoftext|>", "\x00\x01", "a\r\n\tb\v\f", "12345 6.7e8", "...!!! ?",
]


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    pick = random.Random(5)
    made_up = ["".join(pick.choices("aAeéß 's\n\t.,1½中", k=pick.randrange(80))) for _ in range(400)]
    texts = ODD + made_up + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    again = byte_bpe.decode_column(F.col("token_ids"), byte_bpe.default_ranks_path())
    for row in byte_bpe.encoded_documents(docs).withColumn("again", again).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text), repr(text)
        assert bytes(row.again) == text.encode() and row.exact
        assert bytes(row.decoded_sha256) == hashlib.sha256(text.encode()).digest()


def test_a_long_run_without_spaces(library):
    text = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert byte_bpe.encoded_documents(docs).where(F.size("token_ids") >= 0).count() == 0


def test_merge_order_of_vocabularies_that_were_not_trained():
    pick = random.Random(3)
    for k in range(20):
        longer = list({bytes(pick.choices(b"abc", k=pick.randrange(2, 6))) for _ in range(60)})
        pick.shuffle(longer)
        ranks = {token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *longer])}
        plain = tiktoken.Encoding(f"test {k}", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts = [" ".join("".join(pick.choices("abc", k=pick.randrange(1, 40))) for _ in range(5)) for _ in range(40)]
        texts.append("a" * 5000 + "ab" * 100)
        assert [ids.tolist() for ids in byte_bpe.Encoder(ranks).encode(texts)] == [plain.encode_ordinary(t) for t in texts]
