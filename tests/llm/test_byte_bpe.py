"""Test byte-level BPE: token IDs against tiktoken, offsets against the packaged tokenizer, and lossless round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.byte_bpe import ByteBpe
from tests.llm.samples import EDGE_CASE_TEXTS, evaluate_on_texts

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe(spark, tokenizer_dir):
    return ByteBpe.from_rank_file(spark, tokenizer_dir / queries.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / queries.BYTE_BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_random_texts() -> list[str]:
    rng = random.Random(1)
    parts = [" ", " ", " ", "\n", "\n\n", "\t", "\u00a0", "\u2028", "\u1680", "\x1d"]
    parts += ["'s", "'", "the", "é", "7", "—", "😀"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> is plain text", *make_random_texts()]
    for text, row in zip(
        texts, evaluate_on_texts(spark, texts, bpe.round_trip("text")), strict=True
    ):
        assert (
            row.ids
            == expected_ids(text or "")
            == np.frombuffer(row.packed_ids, "<u4").tolist()
        )
        assert row.decoded == (text or "").encode()


def test_offsets_match_packaged_tokenizer(spark, bpe, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.post_processor = None
    for text, row in zip(
        EDGE_CASE_TEXTS,
        evaluate_on_texts(spark, EDGE_CASE_TEXTS[:-1], bpe.encode("text")),
    ):
        expected = tokenizer.encode(text or "")
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_joins_multibyte_characters_and_replaces_invalid_input(
    spark, bpe, expected_ids
):
    ids = expected_ids("a😀")
    assert len(ids) > 2
    cases = [ids, ids[:-1], [], None, [ids[0], None, -1, 10**9]]
    ids_df = create_local_dataframe(spark, enumerate(cases), "no int, ids array<int>")
    decoded = [
        row for _, row in sorted(ids_df.select("no", bpe.decode("ids")).collect())
    ]
    assert [row.text for row in decoded] == [
        "a😀",
        "a\ufffd",
        "",
        "",
        "a\ufffd\ufffd\ufffd",
    ]
    assert "a😀".encode().startswith(decoded[1].bytes)


def test_empty_input_returns_no_rows(spark, bpe):
    assert evaluate_on_texts(spark, [], bpe.encode("text")) == []


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, ["a", "b"])


def test_query_digests_match_reference(
    spark, medium_data, sample_documents, expected_ids
):
    rows = sorted(queries.byte_bpe_round_trip(spark, medium_data).collect())
    for row, doc in zip(rows, sample_documents, strict=True):
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert tuple(row) == (doc["doc_id"], len(ids), *digests)
