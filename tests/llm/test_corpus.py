"""A small made-up corpus through every query function over its tables, and through the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import decontamination, exact_dedup, jaccard_join, language, line_dedup, packing, personal_data, quality

SPACE = r"[\x20\x09-\x0D]"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    words = {"en": "river stone light under walk green seven bright".split(), "xx": "çoul éoni ère auxe tion réau lèe ouche".split()}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    exam = [" ".join(f"exam{i}word{j}" for j in range(14)) for i in range(3)]
    docs = []
    for i in range(240):
        lang = rng.choice(["en", "xx"])
        text = say(lang, rng.randrange(60, 120)) + "."
        if i % 4 == 3:
            text = " ".join(w.upper() + "!!!" for w in text.split())  # shouting is of low quality
        if i % 6 == 0:
            text = f"Shared footer\n{text}\n  SHARED footer "
        if i % 40 == 1:
            text += f" {exam[i % 3]} done."
        docs.append((i, text, lang, "web", len(text)))
    docs += [(240, docs[8][1], "en", "copy", 0), (241, docs[9][1] + " end", "xx", "copy", 0), (242, None, None, None, None), (243, "", "en", "web", 0)]
    write = lambda rows, ddl, name: spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i % 4 != 3), 0) for i in range(240)], "doc_id long, quality int, toxic int", "labels")
    write(list(enumerate(exam)), "item_id long, text string", "benchmark")
    return folder, {d[0]: d[1] or "" for d in docs}, exam


def test_line_and_exact_digests(spark, corpus):
    folder, texts, _ = corpus
    shared = {i: [line for line in t.split("\n") if re.sub(f"^{SPACE}+|{SPACE}+$", "", line).lower() != "shared footer"] for i, t in texts.items()}
    got = {r.doc_id: r for r in line_dedup.document_line_dedup(spark, folder).collect()}
    assert {i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in got.items()} == {
        i: (t.count("\n") + 1, t.count("\n") + 1 - len(shared[i]), sha("\n".join(shared[i]))) for i, t in texts.items()}
    got = {r.doc_id: r for r in exact_dedup.document_exact_duplicates(spark, folder).collect()}
    assert (got[240].keep_id, got[240].kept, got[8].kept, got[8].group_size, got[243].keep_id) == (8, False, True, 2, 242)
    assert all(r.text_sha256 == sha(re.sub(f"{SPACE}+", " ", texts[i])) for i, r in got.items())


def test_similar_and_contaminated_documents(spark, corpus):
    folder, texts, exam = corpus
    got = {r.doc_id: r for r in jaccard_join.document_near_duplicates(spark, folder).collect()}
    assert got[241].component_id == 9 and got[240].component_id == 8 and got[242].n_shingles == 0 and len(got) == len(texts)
    for r in decontamination.document_contamination(spark, folder).collect():
        met = [i for i, text in enumerate(exam) if text in texts[r.doc_id]]
        assert (r.n_items, r.n_hit, r.contaminated) == (len(met), 14 * len(met), bool(met)) and r.items_sha256 == sha(",".join(map(str, met)))


def test_classifiers_and_personal_data(spark, corpus):
    folder, texts, _ = corpus
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for i, r in found.items())
    assert np.mean([found[i].predicted == (i % 4 != 3) for i in range(240) if found[i].held_out]) > 0.95
    found = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items()) and found[242].lang_pred == found[243].lang_pred == "und"
    assert {(r.n_email, r.base_sha256, r.spans) for r in personal_data.document_personal_data(spark, folder).collect()} == {(0, sha(""), "")}


def test_packed_pieces(spark, corpus):
    folder, texts, _ = corpus
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.packed_documents(spark, folder).collect()
    assert {r.doc_id: (r.piece, r.start, r.ids_crc32) for r in got} == {
        i: (0, 0, zlib.crc32(np.array(plain.encode(t, add_special_tokens=False).ids + [1], "<u4").tobytes())) for i, t in texts.items()}
    assert len({r.sequence_id for r in got}) == -(-sum(r.length for r in got) // 4096)


def test_pipeline(spark, corpus):
    folder, texts, exam = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns
    kept = {r.doc_id: r.text or "" for r in kept.collect()}
    good = {i for i in range(240) if i % 4 != 3}
    assert len(good & set(kept)) >= 0.95 * len(good) and len(set(kept) & (set(range(240)) - good)) <= 3
    assert 240 not in kept and not any("ooter" in t or e in t for t in kept.values() for e in exam)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.ids == plain.encode(kept[r.doc_id], add_special_tokens=False).ids + [1] for r in packed)
