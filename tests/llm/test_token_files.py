"""Token files against the tokenizer file itself; all texts are made up."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest

from crewlens.llm import jobs
from crewlens.llm.token_files import _HEAD, TokenFile, packed_levels, read_tokens, write_tokens
from crewlens.llm.word_vocabulary import WordEncoder

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

SIGNS = [*"etaoinshr'.,!?<|>-_09 \t\n\r\f\v\x1c\x85\xa0\0", "don't", "'S ", "é", "É", "ſ", "İ", "½", "²", "ß", "µ", "×", "Ɗ",
         "Σ", "ΟΔΟΣ ", "中文", "🙂", "é", "́", "‍", " ", "　", "K", "ﬁ", "<|endoftext|>", "The "]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.vocabulary_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_encoder_gives_the_ids_of_the_tokenizer(tokenizer):
    encoder = WordEncoder.of(jobs.vocabulary_file("word_bpe_49k.json"))
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices(SIGNS, k=rng.randint(0, 12)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == ids, text


@pytest.mark.parametrize("top", [1, 200, 49_408, 2 ** 32 - 1])
def test_any_token_is_read_alone(top):
    rng = np.random.default_rng(top)
    ids = (top * rng.random(5000) ** 4).astype(np.uint32)
    levels = packed_levels(ids)
    file = TokenFile(struct.pack(_HEAD, b"TOKENS1\n", 0, 0, 0, 0, len(ids), len(levels)) + b"".join(levels))
    places = rng.integers(0, len(ids), 3000)
    assert (file.at(places) == ids[places]).all()
    for start, stop in [(0, 5000), (0, 0), (17, 18), (511, 513), (1024, 4999), (5000, 5000)]:
        assert (file.span(start, stop) == ids[start:stop]).all()


def test_documents_come_back_in_order(spark, tokenizer, tmp_path):
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices(SIGNS, k=k % 90)), "x", 1) for k in range(300)]
    rows += [(7, "again", None, 1), (7, "again", None, 1), (None, "no id", None, None), (None, None, None, None),
             (-4, "", "x", 2), (301, None, "x", 2), (302, "long words " * 40_000, "x", 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(5)
    write_tokens(docs, str(tmp_path / "files"), jobs.vocabulary_file("word_bpe_49k.json"), file_tokens=500)
    found = sorted((row.asDict() for row in read_tokens(spark, str(tmp_path / "files")).collect()),
                   key=lambda row: row["start"])
    names = [row["doc_id"] for row in found]
    assert names == sorted(names, key=lambda n: (n is not None, n))
    ids = [np.frombuffer(row["ids"], np.uint32).tolist() for row in found]
    assert [row["n_tokens"] for row in found] == [len(i) for i in ids]
    assert [row["start"] for row in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    wanted = sorted((str(n), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for n, t, *_ in rows)
    assert sorted(zip(map(str, names), ids)) == wanted


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "none"), jobs.vocabulary_file("word_bpe_49k.json"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
