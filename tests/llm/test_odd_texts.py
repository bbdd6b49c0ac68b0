"""Text operators on texts that are long or odd in other ways; all texts and keys are made up."""

from __future__ import annotations

import os
import random
import string
import time

import numpy as np
import pytest

import corpus_pipeline
from crewlens.llm import html_text, jobs, language_id
from crewlens.llm.ngram_join import ngram_jaccard_join
from crewlens.llm.packing import TextEncoder, pack_sequences
from crewlens.llm.secret_scan import find_secrets, is_random, scan_secrets
from crewlens.llm.toxicity import score_toxicity
from crewlens.llm.vocabulary import rank_encoding

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

WORDS = "the story goes on with some more words about it and then ends".split()


def story(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.mark.parametrize("text", [" " * 2_000_000 + "word", "a\n" + "\n \t" * 700_000 + "b  c", "x" + " " * 60_000])
def test_long_white_space_is_packed(spark, text):
    from tokenizers import Tokenizer

    path = jobs.vocabulary_file("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder.of(path).encode(text), np.uint32).tolist() == ids
    pieces = pack_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    packed = b"".join(bytes(r.ids) for r in pieces.orderBy("start").collect())
    assert np.frombuffer(packed, np.uint32).tolist() == [*ids, 0]


@pytest.mark.parametrize("name", ["comments", "advert", "share-buttons", "newsletter signup", "related", "notice"])
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_other_parts_within_the_content_go(name, around):
    other = f"<div class='{name}'><p>{story(9, 25)}</p></div>"
    page = f"<body><{around}><h1>Title here</h1><p>{story(1)}</p>{other}<p>{story(2)}</p>{other}</{around}></body>"
    weights = html_text.learn_weights([f"<nav><a>Home</a></nav><article><h1>x</h1><p>{story(3)}</p></article>"])
    assert html_text.main_text(page, weights) == f"Title here\n{story(1)}\n{story(2)}"
    named = f"<html><body><{around} id=page><div class='{name}'><p>{story(1)}</p></div></{around}></body></html>"
    assert html_text.main_text(named, weights) == story(1)  # without other content it is the text


def test_unclosed_tags_take_no_longer_each():
    page = "".join(f"<font>{w}</b> " for w in random.Random(1).choices(WORDS, k=20_000))
    began = time.process_time()
    assert len(html_text.main_text(page, {"font": -0.1, "b": -0.1}).split()) == 20_000
    assert time.process_time() - began < 10


def test_keys_of_letters_only():
    encode = rank_encoding(jobs.vocabulary_file("byte_bpe_50k.tiktoken")).encode_ordinary
    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters, k=32)) for _ in range(200)]
    assert sum(find_secrets(f"my {key} here", encode) == [(3, 3, 35)] for key in keys) > 190
    for name in ("internationalization_of_the_user_interface", "getUserAccountSettingsFromDatabase", "2024-01-15/2024-02-15",
                 "Donaudampfschifffahrtsgesellschaft", "=" * 80):
        assert not is_random(name, encode)


def test_long_checksum_lists_take_seconds():
    rng = random.Random(8)
    text = "\n".join(f"{rng.getrandbits(160):040x}  file{k}" for k in range(100_000))
    began = time.process_time()
    encode = rank_encoding(jobs.vocabulary_file("byte_bpe_50k.tiktoken")).encode_ordinary
    assert len(find_secrets(text, encode)) == 100_000
    assert time.process_time() - began < 20


def test_number_signs_are_no_letters(spark):
    rows = [(1, "½ ² ①", None), (2, "ª word", None), *[(k, story(k), "en") for k in range(3, 20)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, docs).collect()}
    assert found[1] == "und" and found[2] == "en"
    assert language_id.identify_language(docs.limit(0), docs).count() == 0


def test_toxicity_of_a_table_with_clashing_columns(spark):
    rows = [(k, f"{story(k, 30)} {'vile nasty' if k % 2 else 'kind nice'} {story(k + 1, 20)}", k, "x") for k in range(60)]
    rows += [(90, None, 1, None), (91, "", 1, None), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int, score string")
    sample = docs.where("doc_id < 50 and text is not null").selectExpr("text", "cast(doc_id % 2 as int) as toxic").toArrow()
    found = score_toxicity(docs, sample).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity <= 1 and r.score in ("x", None) for r in found)
    assert all((r.toxicity >= 0.3) == bool(r.doc_id % 2) for r in found if 50 <= r.doc_id < 60)
    assert score_toxicity(docs.limit(0), sample).count() == 0


def test_language_of_a_table_with_clashing_columns(spark):
    rows = [(k, story(k), "en", "old", "old") for k in range(12)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, lang_pred string, score string")
    found = language_id.identify_language(docs, docs).collect()
    assert len(found) == 13 and {r.lang_pred for r in found} == {"en"} and all(0 <= r.score <= 1 for r in found)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert pack_sequences(docs, jobs.vocabulary_file("byte_bpe_50k.json")).count() == 0
    assert ngram_jaccard_join(spark, docs).count() == 0
    assert scan_secrets(docs, jobs.vocabulary_file("byte_bpe_50k.tiktoken")).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id as item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
