"""Aligned tokenizers against byte positions added up token by token."""

import hashlib
import os
from collections import Counter

import pytest

from ordersmith.llm import alignment

# Made up for the test: characters of several bytes, unknown ones, control strings, odd white space.
TEXTS = [
    "the cat sat on the mat, the end.", "don't  we'll \n\t x ", " lead and trail  ", "héllo wörld 日本語 の é", "x𓀀 𓀁y\U0010ffff é",
    "a </s> <|endoftext|> [b] <0x41>", "a\x1c b \x1c! c \x0b", "1 23 . , ;; 😀😀", "word " * 3_000, "ü" * 5_000,
    "the cat sat", "the cat sat", None, "", " ", "not ▁ given back", "  a b",
]


@pytest.fixture(scope="module")
def files():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def plain_groups(aligner, text):
    """Tokens of a whole text, cut where the bytes both sides have used up are equally many."""
    if not text:
        return []
    sides = [(aligner.a_bytes, aligner.a.encode(" " + text, add_special_tokens=False).ids), (aligner.b_bytes, aligner.b.encode(text))]
    if any(b"".join(held[i] for i in ids) != (" " + text).encode() for held, ids in sides):
        return []
    groups, used, waiting = [], [0, 0], [list(ids) for _, ids in sides]
    while waiting[0]:
        group = [[], []]
        while not groups or used[0] != used[1] or not group[0]:
            side = 0 if used[0] <= used[1] and (used[0] < used[1] or not group[0]) else 1
            group[side].append(waiting[side].pop(0))
            used[side] += len(sides[side][0][group[side][-1]])
            if used[0] == used[1]:
                break
        groups.append(group)
    return groups


def test_links_are_those_of_whole_texts(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_WORDS", 10)
    monkeypatch.setattr(alignment, "LEARNT_WORDS", 4)
    monkeypatch.setattr(alignment, "TEXTS", 3)
    aligner = alignment.Aligner(*files)
    groups = {i: plain_groups(aligner, text) for i, text in enumerate(TEXTS)}
    times = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    highest = {}
    for (_, b), n in times.items():
        highest[b] = max(highest.get(b, 0), n)
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long, links string")
    found = {r.doc_id: r for r in alignment.link_strengths(docs.repartition(3), *files).collect()}
    assert len(found) == len(TEXTS)
    for i, own in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        line = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(times[link] == highest[link[1]] for link in links), sum(times[link] for link in links),
            hashlib.sha256(line.encode()).hexdigest() if own else "",
        )
    assert groups[3] and groups[4] and not groups[15]


def test_spans_cover_the_text(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligner = alignment.Aligner(*files)
    for row in alignment.aligned_tokens(docs, *files).collect():
        whole = (" " + (TEXTS[row.doc_id] or "")).encode()
        for g in row.groups:
            assert b"".join(aligner.a_bytes[i] for i in g.a) == b"".join(aligner.b_bytes[i] for i in g.b) == whole[g.start : g.stop]
        assert not row.groups or row.groups[-1].stop == len(whole)


def test_no_documents(spark, files):
    assert alignment.link_strengths(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
