"""Token counts and byte pairs against the tokenizer libraries over whole texts."""

import base64
import hashlib
import os
import struct

import pytest
import sentencepiece
import tiktoken

from pricetide.llm.byte_pairs import SPLIT_PATTERN, encode_texts, round_trip_digests
from pricetide.llm.token_counts import token_counts
from tests.llm.conftest import by_row


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
def test_counts_equal_encoding_whole_texts(request, tokenizers, table):
    docs = request.getfixturevalue(table)
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for r in docs.select("doc_id", "text").collect():
        n = len(whole.encode(r.text or ""))
        expected.append((r.doc_id, len((r.text or "").encode()), n, n > 4096))
    assert by_row(token_counts(docs, path), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected, key=repr)


@pytest.mark.parametrize("table", ["docs", "odd_docs"])
@pytest.mark.parametrize("ranks_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_direct_merging_and_decode_to_the_text(request, tokenizers, table, ranks_file):
    docs = request.getfixturevalue(table)
    path = os.path.join(tokenizers, ranks_file)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    direct = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for r in docs.select("doc_id", "text").collect():
        ids = direct.encode_ordinary(r.text or "")
        expected.append((r.doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                         hashlib.sha256((r.text or "").encode()).hexdigest()))
    found = round_trip_digests(docs, path)
    assert by_row(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


def test_encoded_texts_keep_their_columns(odd_docs, tokenizers):
    out = encode_texts(odd_docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), ["doc_id", "lang"])
    assert out.columns == ["doc_id", "lang", "ids"] and out.count() == odd_docs.count()
    assert encode_texts(odd_docs.limit(0), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), ["doc_id"]).count() == 0
