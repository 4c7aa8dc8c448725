"""Byte-pair encoding against the library that the vocabulary file is made for, on texts made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faena.llm import byte_pairs

ODD = [None, "", " ", "\n\n", "a", "é" * 5000, "a" * 999 + " " + "ab" * 300, "x<|endoftext|>y  <|endoftext|>", "!<|endoftext|> <|endoftext|", "it's we'll 12³ Ⅷ 日本語 🎉\t\x00\x85\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.PairVocabulary.of_file(byte_pairs.default_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.default_vocabulary())


def test_ids_and_decoded_text_are_the_librarys(vocabulary, library):
    draw = random.Random(0)
    texts = ODD + ["".join(draw.choices("ab c\néthe in✓  日.'s1", k=draw.randint(1, 200))) for _ in range(300)]
    characters = [chr(code) for code in range(0x3100) if not 0xD800 <= code < 0xE000]
    texts += [between.join(characters[a : a + 400]) for a in range(0, len(characters), 400) for between in ("a", " ", "")]
    ids, first = byte_pairs.encode(vocabulary, pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected, text
        assert byte_pairs.decode(vocabulary, ids[a:b]) == library.decode(expected, skip_special_tokens=False)


def test_cut_characters_decode_to_replacement_characters(vocabulary, library):
    ids = library.encode("日本", add_special_tokens=False).ids
    for some in (ids[:1], ids[1:], ids[::-1]):
        assert byte_pairs.decode(vocabulary, np.array(some)) == library.decode(some, skip_special_tokens=False)


def test_documents_of_any_shape(spark, vocabulary, library):
    """Repeated rows and ids, nulls, a column named like a result, and an empty table."""
    rows = [(i // 2, text, "mine") for i, text in enumerate(ODD + ODD)] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, vocabulary), vocabulary)
    def key(row):
        return (row[0] is None, row[0] or 0, row[1])

    expected = [(i, text or "", library.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    got = [(row.doc_id, row.text, np.frombuffer(row.ids, "<u4").tolist()) for row in found.collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert byte_pairs.encode_documents(documents.limit(0), vocabulary).count() == 0
