"""Token counts against a tokenizer library with the same unigram vocabulary."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models

from cadenza.llm.token_counts import SPACE, UnigramCounter, count_tokens, zipf_pieces
from cadenza.tables import read_table


@pytest.fixture(scope="module")
def pieces():
    return zipf_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def library_count(tokenizer, text):
    return len(tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


def library(pieces):
    """The same vocabulary with a piece for each byte, whose scores are too low to be chosen for known characters."""
    low = min(score for _, score in pieces) - 1000
    return Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *((f"<0x{b:02X}>", low) for b in range(256))], 0, True))


def test_matches_the_library_on_documents(spark, data_dir, pieces):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    tokenizer, texts = library(pieces), {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    assert got == {i: library_count(tokenizer, t) for i, t in texts.items()}


def test_unknown_characters_spaces_and_ties(pieces):
    counter = UnigramCounter(pieces)
    tokenizer = library(pieces)
    rng = random.Random(4)
    for text in ["", " ", "   a  b ", "\n\tx", "𝄞𝄞 é", "\x00", *("".join(rng.choices("ab \nthe𐍈ß", k=30)) for _ in range(200))]:
        assert counter.text(text) == library_count(tokenizer, text), text
    tied = UnigramCounter([(SPACE, -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0)])
    assert tied.text("aaaa") == 3


def test_null_texts_and_an_empty_table(spark, pieces):
    rows = spark.createDataFrame([(1, None, 5), (None, "a", 5), (2, "", None)], "doc_id long, text string, n_tokens long")
    assert sorted(r.n_tokens for r in count_tokens(rows, pieces).collect()) == [0, 0, 1]
    assert count_tokens(rows.limit(0), pieces).count() == 0
