"""Tokens of whole texts against the tokenizer libraries, and every text back from its ids."""

from collections import Counter
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docshift.llm.alignment import align, byte_level, gallop, overlaps, piece_bytes, tokenizer_paths, weigh_links
from docshift.llm.encoding import boundaries, chunks, decode, encode, ranks_path, read_encoder, stitch

# Made-up texts: copies, a special token's string, odd white space, long runs without any, and emoji.
TEXTS = [
    "It's 12345 o'clock, we'll go!", "<|endoftext|> plain\n\n\n  text \t x", "ÅSA æ ß 漢字かな 　 \U0001f600‍\U0001f680", "a" * 900 + " b",
    "x  \n " * 300, " ", "", None, "It's 12345 o'clock, we'll go!", "word and 1,000 more " * 200, "▁_▁ <s> <0x0A> \x00\x1c\x85 end",
]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab'sl 1\n\t!é　漢"), max_size=80), st.integers(1, 12), st.integers(0, 5))
def test_stitched_pieces_encode_like_the_whole(text, size, overlap):
    coder = read_encoder(ranks_path())
    parts = [(start, chunk, boundaries(chunk, start)) for start, chunk in chunks(text, size, overlap)]
    pieces = stitch(parts) if parts else []
    assert "".join(pieces) == text
    assert [i for p in pieces for i in coder.encode_ordinary(p)] == coder.encode_ordinary(text)


@pytest.mark.parametrize("size", [50, 65_536])
def test_encoding_equals_the_library_and_decodes(spark, size):
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", "x")] * 2, "doc_id bigint, text string, ids string")
    coder = read_encoder(ranks_path())
    found = decode(encode(docs, size=size, overlap=4)).collect()
    want = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    assert sorted(((r["doc_id"], list(r["ids"]), bytes(r["bytes"])) for r in found), key=str) == sorted(
        ((k, coder.encode_ordinary(t), t.encode()) for k, t in want), key=str)
    assert encode(docs.limit(0)).count() == 0


def test_repeated_long_rows_stay(spark):
    docs = spark.createDataFrame([("k", "one two " * 50)] * 3, "doc_id string, text string")
    assert [len(r["ids"]) for r in encode(docs, size=64).collect()] == [len(read_encoder(ranks_path()).encode_ordinary("one two " * 50))] * 3


ascending = st.lists(st.integers(1, 60), max_size=25).map(lambda x: np.array(sorted({*x, 61}), dtype=np.int64))


@settings(max_examples=300, deadline=None)
@given(ascending, ascending)
def test_galloping_finds_places_and_overlaps(a, b):
    assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    ends_a, ends_b, of_a, of_b = overlaps(a, b)
    assert a[ends_a].tolist() == b[ends_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})
    ranges = [[(s, e) for s, e in zip([0, *ends], ends)] for ends in (a.tolist(), b.tolist())]
    assert sorted(zip(of_a.tolist(), of_b.tolist())) == [
        (i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]


@lru_cache
def libraries():
    path_a, path_b = tokenizer_paths()
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    return a, b, {i: t for t, i in byte_level(path_a).items()}, piece_bytes(b)


def tokens_of(text):
    """Ids and bytes of both tokenizers by their own libraries, token by token."""
    a, b, names, pieces = libraries()
    left = [(i, names[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, pieces[i]) for i in b.encode(text)]
    return (left, right) if text and b"".join(t for _, t in left) == b"".join(t for _, t in right) == (" " + text).encode() else ([], [])


def test_alignment_equals_loops(spark):
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", "x")], "doc_id bigint, text string, n_a string")
    rows, count = [], Counter()
    for key, text, _ in docs.collect():
        a, b = tokens_of(text or "")
        spans = [[(i, end - len(t), end) for (i, t), end in zip(side, accumulate(len(t) for _, t in side))] for side in (a, b)]
        links = [(i, j) for i, s, e in spans[0] for j, u, f in spans[1] if s < f and u < e]
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [",".join(str(i) for i, _, e in spans[0] if lo < e <= hi) + "|" + ",".join(str(i) for i, _, e in spans[1] if lo < e <= hi)
                  for lo, hi in zip([0, *shared], shared)]
        rows.append((key, len(a), len(b), len(shared), len(links), ";".join(groups), links))
        count.update(set(links))
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = [(*row[:6], sum(count[p] == highest[p[0]] for p in row[6]), sum(count[p] for p in row[6])) for row in rows]
    assert sum(n for _, n, *_ in want) > 1000 and sum(not n for _, n, *_ in want) == 3  # null, empty, and U+2581 beside spaces
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, weigh_links(align(docs)).select(columns).collect()), key=str) == sorted(want, key=str)
    assert weigh_links(align(docs.limit(0))).count() == 0
