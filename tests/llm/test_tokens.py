"""Token files and byte-pair encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import functools
import hashlib
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from spindle.llm.bpe import VOCABULARY, BytePairs, byte_pair_report, encode_documents
from spindle.llm.simple8b import pack, unpack
from spindle.llm.token_files import TOKENIZER, read_digests, token_file_report, write_token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50000), st.integers(0, 2**64 - 1)), max_size=400))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (unpack(pack(values)) == values).all()


def test_simple8b_is_compact():
    assert len(pack(np.zeros(6000, np.uint64))) < 6000 / 60 * 8 * 1.6
    assert len(pack(np.full(4096, 40000, np.uint64))) < 4096 / 3 * 8 * 1.1


def _expected_stream(path, rows):
    tokenizer = Tokenizer.from_file(path)
    start, out = 0, {}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def test_token_files_match_library(spark, make_docs, tokenizer_dir, small_folder):
    path = os.path.join(tokenizer_dir, TOKENIZER)
    got = read_digests(write_token_files(make_docs(ODD_TEXTS).repartition(3), path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _expected_stream(path, enumerate(ODD_TEXTS))
    rows = spark.read.parquet(f"{small_folder}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    got = token_file_report(spark, small_folder).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _expected_stream(path, rows)


def test_empty_table(make_docs, tokenizer_dir):
    assert read_digests(write_token_files(make_docs([]), os.path.join(tokenizer_dir, TOKENIZER))).count() == 0
    assert encode_documents(make_docs([]), os.path.join(tokenizer_dir, VOCABULARY)).count() == 0


def _digests(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def test_byte_pairs_match_library(spark, make_docs, tokenizer_dir, small_folder):
    path = os.path.join(tokenizer_dir, VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    got = {r[0]: tuple(r[1:]) for r in encode_documents(make_docs(ODD_TEXTS), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[i] == _digests(tokenizer, text), repr(text)[:80]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}
    got = byte_pair_report(spark, small_folder).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[1:]) == _digests(tokenizer, texts[r.doc_id])


@functools.cache
def loaded(path):
    return BytePairs(path), Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'sab1. "), st.characters(codec="utf-8")), max_size=60))
def test_byte_pairs_match_library_on_any_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pairs, tokenizer = loaded(path)
    ids, _ = pairs.encode([text])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert pairs.decode(ids) == text.encode()
