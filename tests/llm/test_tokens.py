"""Token operators against the tokenizer libraries themselves."""

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arenalake.llm import encoders, packing, sentence_pieces, token_counts, token_files
from arenalake.llm.textbytes import text_bytes
from arenalake.session import checkpoint_root

BYTE, WORD, PIECE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
texts = st.lists(st.text(st.sampled_from("aZ9 !'\n\tsrévmlß日 　\x1ć<|>.▁"), max_size=14), min_size=1, max_size=4)


@pytest.mark.parametrize("path", [BYTE, WORD])
@settings(max_examples=300, deadline=None)
@given(some=texts)
def test_words_encode_as_whole_texts(path, some):
    encoder = encoders.word_encoder(path)
    ids, at = encoder.encode(*text_bytes(pa.array(some)))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [encoder.library.encode(t, add_special_tokens=False).ids for t in some]


@settings(max_examples=300, deadline=None)
@given(some=texts)
def test_transducers_count_as_the_library(some):
    counter = token_counts.token_counter(BYTE)
    assert counter.counts(*text_bytes(pa.array(some))).tolist() == [len(counter.library.encode(t, add_special_tokens=False).ids) for t in some]


@settings(max_examples=300, deadline=None)
@given(some=texts)
def test_pieces_as_the_library_and_back(some):
    library, coder = sentencepiece.SentencePieceProcessor(model_file=PIECE), sentence_pieces.piece_coder(PIECE)
    ids, at = coder.encode_column(pa.array(some))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library.encode(some)
    assert coder.decode(ids, at).to_pylist() == [t.replace("▁", " ") for t in some]


def _digest(views):
    return {"crc": pa.array([zlib.crc32(v.astype("<u4")) for v in views], pa.int64())}


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs):
    library = Tokenizer.from_file(BYTE)
    folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    folder = folder if ":" in folder else f"file://{folder}"
    token_files.write_token_files(odd_docs, folder, BYTE)
    rows = token_files.map_documents(spark, folder, _digest, "crc long").orderBy("start").collect()
    want = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(no_docs, folder + "-none", BYTE)
    assert token_files.map_documents(spark, folder + "-none", _digest, "crc long").count() == 0


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    pieces = packing.packed(odd_docs, WORD, capacity=64).collect()
    used, docs = {}, {}
    for p in pieces:
        used.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        docs[p["doc_id"]] = docs.get(p["doc_id"], 0) + p["length"]
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    library = Tokenizer.from_file(WORD)
    want = {}
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        want[doc_id] = want.get(doc_id, 0) + len(library.encode(text or "", add_special_tokens=False).ids) + 1
    assert docs == want
    assert packing.packed(no_docs, WORD).count() == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 500, 400)
    pieces = packing.pack(lengths, 512)
    cost = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / 2048)
    assert pieces[:, 2].sum() == lengths.sum() and len(cost) == -(-lengths.sum() // 512)
    assert cost.max() < 1.3 * cost.mean()
