"""Packing: exact token round trip, gapless sequences, and as few sequences as one-by-one best fit."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from pitwall.llm.packing import best_fit, pack, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is None:
            gaps.append(capacity - n)
        else:
            gaps[gaps.index(fit)] -= n
    return len(gaps)


def test_bulk_steps_need_no_more_sequences_than_one_by_one():
    rng = np.random.default_rng(4)
    for high in (3, 20, 64):
        lengths = rng.integers(1, high + 1, 300)
        steps = best_fit(np.bincount(lengths, minlength=65), 64)
        filled = {}
        for n in range(1, 65):
            own = steps[steps[:, 0] == n]
            own = own[np.argsort(own[:, 1])]
            ends = np.append(own[1:, 1], (lengths == n).sum())
            for (_, rank, sequence, offset), end in zip(own, ends):
                for i in range(end - rank):
                    filled.setdefault(sequence + i, []).append((offset, n))
        assert sum(map(len, filled.values())) == 300
        for own in filled.values():
            own.sort()
            assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
            assert sum(n for _, n in own) <= 64
        assert len(filled) == one_by_one(lengths, 64)


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = ["Hello, world's  end!", None, "", "İstanbul ΑΣ. é é x", "<|endoftext|> and <|ENDOFTEXT|>", "1234 it'll",
             "word " * 9000, "Straße,über-x ΑΣ.a e\u0301té ª ŉx ǅ ＡＢ '.s don't,'s \"it's\" a”,b 中文字 x1y2 №5 ʼn", "same", "same", "  a\x1cb"]
    df = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    got = pack(token_pieces(df, TOKENIZER, capacity=100), capacity=100).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = []
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [1]
        want += [(i // 2, k, a, tuple(ids[a:a + 100])) for k, a in enumerate(range(0, len(ids), 100))]
    assert sorted((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got) == sorted(want)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in got)
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:] + [(None, 0, 0)]):
        assert o2 == (o + n if s == s2 else 0) and o + n <= 100


def test_packed_sequences_can_be_trained_on(spark):
    texts = ["Hello, world's end!", "one two three"]
    got = pack_sequences(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    plain = Tokenizer.from_file(TOKENIZER)
    assert {r.doc_id: r.ids for r in got} == {i: plain.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)).collect() == []
