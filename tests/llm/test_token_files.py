import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import token_files as tf

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2 ** 32 - 1)), min_size=1, max_size=400), min_size=1, max_size=5))
def test_packing_round_trip(docs):
    lengths = np.array([len(d) for d in docs])
    ids = np.concatenate([np.array(d, np.uint32) for d in docs])
    rows = [r | {"n_tokens": len(d)} for r, d in zip(tf.pack(ids, lengths), docs)]
    assert tf.unpack(rows).tolist() == ids.tolist()
    for row, doc in zip(rows, docs):
        assert tf.ids_between(row, 100, 300).tolist() == doc[100:300]


def test_outliers_stay_out_of_the_width():
    ids = np.full(128, 7, np.uint32)
    ids[[3, 90]] = 50_000
    row = tf.pack(ids, np.array([128]))[0]
    assert row["packed"] == b"" and np.frombuffer(row["exception_at"], "<u4").tolist() == [3, 90]


@settings(deadline=None, max_examples=60)
@given(st.one_of(st.text(max_size=60), st.text("aZé \u0301ſİक़'s", max_size=60)))
def test_words_encode_like_whole_texts(text):
    encoder = tf._encoder(VOCABULARY)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(odd_docs, no_docs):
    tokenizer = tf._encoder(VOCABULARY).tokenizer
    found = sorted(tf.encode_documents(odd_docs, VOCABULARY).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert [r.doc_id for r in found] == [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    start = 0
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tf.encode_documents(no_docs, VOCABULARY).count() == 0


def test_missing_tokenizer_file(odd_docs):
    with pytest.raises(Exception):
        tf.encode_documents(odd_docs, "no-such-file.json").collect()


def test_words_encoded_apart_equal_whole_texts():
    """Letters that change their number when composed or lower-cased, marks and quotes, as words and within texts."""
    encoder = tf.WordEncoder(VOCABULARY)
    letters = [chr(c) for c in range(0x21, 0x3000) if not chr(c).isspace()]
    words = ["ALİ.", "İ", "don't", "e\u0301t\u00e9.", "\u0958.", "\ufb2a!", "ΣΑΣ.", "ПРИВЕТ,", "x²", "a.b.", "..", "."]
    words += [form for c in letters[::7] for form in (c, f"AB{c}.", f"{c}x", f"e{c}!")]
    texts = words + [" ".join(words[i::50]) for i in range(50)]
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_are_learnt_once_whatever_their_case_and_marks():
    """A word's letters go through the quick path, which marks of any number and kind after them don't change."""
    encoder = tf.WordEncoder(VOCABULARY)
    texts = ["Haus HAUS. haus,### Été&&& AB'S ab's. x'&& 3.** a1!!", "H̱ ẖ", "A<|ENDOFTEXT|> b<|endoftext|>", "S| N|> <|x"]
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text
    slow = []

    class Watched:
        def encode(self, words, **options):
            slow.extend(words)
            return plain.encode(words, **options)

    encoder.known.clear()
    plain, encoder.tokenizer = encoder.tokenizer, Watched()
    encoder.encode(["Haus HAUS. haus,### Été&&&"])
    assert sorted(slow) == ["&&&", ",###", "."]
    assert b"haus" in encoder.known and b"Haus" not in encoder.known
