"""Byte-level tokens: the ids equal those of the unsplit texts, and decode to the exact bytes."""

from __future__ import annotations

import hashlib
import os
import random

from pitwall.llm.byte_tokens import decode_ids, document_tokens, encode_texts, encoding, safe_parts, token_ids

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")

TEXTS = ["Hello, world's  end!", None, "", "   ", "\n\n\tx", "中文字 и é́ 🏁\U0001F468‍\U0001F469", "<|endoftext|>", "it'll 12ab  'S",
         "a\x1c\x1db\x85c　　d", "word " * 30_000, "x" * 200_000]


def test_parts_tokenise_like_the_whole_text():
    plain, pick = encoding(RANKS), random.Random(3)
    alphabet = ["a", "B", "é", "中", "1", "'", "s", ".", " ", " ", "\n", "\t", "　", "\x1c", "\x85", "'ll"]
    for _ in range(300):
        text = "".join(pick.choices(alphabet, k=pick.randint(1000, 1400)))
        parts = list(safe_parts(text, part_chars=pick.randint(1, 50)))
        assert "".join(p for p, _ in parts) == text and len(parts) > 5
        assert [i for p, _ in parts for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)


def test_long_white_space():
    plain = encoding(RANKS)
    for text in ("x" + " " * 5000 + "y", " " * 5000, "x" + "\n" * 3000 + "y", "\n" * 2000 + " ", "a " * 700 + "\t" * 1500 + " b"):
        assert token_ids(text, plain).tolist() == plain.encode_ordinary(text)
    # the library itself gives up on white space of this length
    text = "x" + " \n" * 1_000_000 + "y"
    assert plain.decode_bytes(token_ids(text, plain).tolist()) == text.encode()


def test_columns_and_round_trip(spark):
    plain = encoding(RANKS)
    rows = [(i // 2, t, "own", "kept") for i, t in enumerate(TEXTS)] + [(None, "same", None, None)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, _source string")
    got = decode_ids(encode_texts(df, RANKS), RANKS)
    assert got.columns == ["doc_id", "text", "_source", "ids", "bytes"]
    key = lambda row: (str(row[0]), str(row[1]))
    got = sorted(got.collect(), key=key)
    assert [(r.doc_id, r.text, r["_source"]) for r in got] == [(i, t, b) for i, t, _, b in sorted(rows, key=key)]
    for r in got:
        assert r.ids == plain.encode_ordinary(r.text or "") and bytes(r.bytes) == (r.text or "").encode()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(df, RANKS), RANKS).collect() == []


def test_table_digests(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plain = encoding(RANKS)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, t in enumerate(TEXTS):
        ids = plain.encode_ordinary(t or "")
        want.append((i, len(ids), sha(",".join(map(str, ids)).encode()), sha((t or "").encode())))
    got = document_tokens(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect())) == want
