"""Alignments against byte offsets compared in plain Python."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from pricetide.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sides(files):
    """The encoders of the libraries for whole texts, with the bytes of each token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    return ((lambda t: byte_level.encode(" " + t, add_special_tokens=False).ids, ta.byte_level_vocabulary(files[0]).bytes),
            (pieces.encode, ta.piece_vocabulary(files[1]).bytes))


def groups_of(text, sides):
    """[(A ids, B ids)] between common token ends of a space and the text."""
    if not text:
        return []
    ids = [encode(text) for encode, _ in sides]
    ends = []
    for (_, tokens), found in zip(sides, ids):
        if b"".join(tokens[i] for i in found) != (" " + text).encode():
            return []
        at, total = [], 0
        for i in found:
            total += len(tokens[i])
            at.append(total)
        ends.append(at)
    cuts = sorted({*ends[0]} & {*ends[1]})
    groups = {cut: ([], []) for cut in cuts}
    for side, (found, at) in enumerate(zip(ids, ends)):
        for i, end in zip(found, at):
            groups[cuts[bisect_left(cuts, end)]][side].append(i)
    return list(groups.values())


def expected(rows, sides):
    """The result of every document, ids and texts being given."""
    links = []
    for _, text in rows:
        groups = groups_of(text, sides)
        links.append((groups, Counter((a, b) for g in groups for a in g[0] for b in g[1])))
    count = Counter(pair for _, found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    out = []
    for (id_, _), (groups, found) in zip(rows, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((id_, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                    sum(found.values()), sum(n for p, n in found.items() if count[p] == most[p[0]]),
                    sum(n * count[p] for p, n in found.items()),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr)


def found(df, files):
    return sorted([tuple(r) for r in ta.link_counts(df, *files).collect()], key=repr)


def test_odd_texts(spark, odd_docs, files, sides):
    """Texts made up for the test: special strings, bytes without pieces, a piece's own space, no common ends."""
    more = ["<|endoftext|> <s> </s> <unk>", "<0x0A>", "﻿\x00\x01", " ", "  a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 9,
            "1234567890" * 20, "ﷺ ﷽ 𒐫", "don't  won't\n\n\n\t x", "ababababa bababab" * 30]
    docs = odd_docs.select("doc_id", "text", "spans").unionByName(
        spark.createDataFrame([(100 + i, t, "clash") for i, t in enumerate(more)], "doc_id long, text string, spans string"))
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], sides)
    assert found(docs, files) == want
    assert any(w[4] > max(w[1], w[2]) for w in want)


def test_links_share_bytes_and_cuts_end_groups(spark, files, sides):
    row = ta.align_tokens(spark.createDataFrame([("unbelievable  tokenizers, naïve", 1)], "text string, id int"), *files,
                          ["id"]).first()
    spans = []
    for (_, tokens), ids in zip(sides, (row["a_ids"], row["b_ids"])):
        at = [0]
        for i in ids:
            at.append(at[-1] + len(tokens[i]))
        spans.append(list(zip(at, at[1:])))
    assert list(zip(row["link_a"], row["link_b"])) == [
        (i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if max(a[0], b[0]) < min(a[1], b[1])]
    assert [(spans[0][a - 1][1], spans[1][b - 1][1]) for a, b in zip(row["cut_a"], row["cut_b"])] == [
        (e, e) for e in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})]


def test_empty_table(spark, odd_docs, files, sides):
    assert found(odd_docs.limit(0), files) == []


def test_job_over_the_table(spark, sf01, docs, files, sides):
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted([tuple(r) for r in ta.token_alignment_job(spark, sf01).collect()], key=repr) == expected(rows, sides)
