"""Token ids against the tokenizer libraries, and token files read back."""

import functools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotaflow.llm import rans
from quotaflow.llm.chunks import ChunkTable
from quotaflow.llm.sentencepiece_ids import encode_documents, model_file, word_encoder
from quotaflow.llm.token_files import PieceTable, byte_encoder, read_token_file, tokenizer_file, write_token_file

odd_text = st.text(st.sampled_from("ab É,.!'s1 \t\n\x1c\x00\x85\xa0 ▁ß漢😀 "), max_size=40)


@settings(deadline=None, max_examples=400)
@given(odd_text)
def test_distinct_words_give_the_ids_of_the_whole_text(text):
    encoder = word_encoder(model_file())
    assert encoder.by_word
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == encoder.model.encode(text, add_bos=True, add_eos=True)


@functools.cache
def fresh_tokenizer():
    return Tokenizer.from_file(tokenizer_file())


pieces = ["a", "É", "é", "ʯ", "ß", "'s", "'ll", "'", "1", "²", "¾", "\u0558", "漢", "Ж", "😀", "—", "€", "ª", "\xad", "<|endoftext|>", "<|", "▁"]
spaces = [" ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", "\u2003"]


@settings(deadline=None, max_examples=800)
@given(st.lists(st.sampled_from(pieces + spaces), max_size=30).map("".join))
def test_distinct_pieces_give_the_ids_of_the_whole_text(text):
    ids = np.frombuffer(byte_encoder(tokenizer_file()).encode([text])[0], "<u4").tolist()
    assert ids == fresh_tokenizer().encode(text, add_special_tokens=False).ids


def test_small_piece_table_gives_the_same_ids():
    table = PieceTable(lambda piece: [int(piece), len(piece)], max_pieces=6)
    for n in [1, 2, 3, 1, 4, 5, 1, 6, 7, 8, 9, 1, 2, 10]:
        assert table[str(n)] == np.array([n, len(str(n))], "<u4").tobytes()
        assert len(table) + len(table.older) <= 6


def test_documents_keep_their_columns_when_encoded(docs, texts):
    rows = encode_documents(docs, model_file()).collect()
    model = word_encoder(model_file()).model
    assert [r.decoded for r in rows] == [model.decode(model.encode(t)) for t in texts]
    assert [r.score for r in rows] == [r.score for r in docs.collect()]


@pytest.mark.parametrize("count", [0, 1, 5, 4000, 70_000, 300_000])
def test_coded_ids_come_back(count):
    ids = np.random.default_rng(count).geometric(0.01, count).astype("<u4")
    if count > 100_000:
        ids = np.arange(count, dtype="<u4")  # more distinct ids than half of the usual slots
    table = rans.Table(*rans.frequencies(ids))
    assert not count or table.slots.sum() >= 1 << rans.BITS
    for lanes in (1, 7, 512):
        if lanes > 1 or count < 5000:
            assert np.array_equal(rans.decode(count, *rans.encode(ids, table, lanes), table), ids)


def test_token_file_round_trip(spark, docs, scratch):
    write_token_file(docs, f"{scratch}/tokens", tokenizer_file(), end_id=2)
    rows = read_token_file(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 8]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer = byte_encoder(tokenizer_file()).tokenizer
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(text[r.doc_id], add_special_tokens=False).ids, 2]
    write_token_file(docs.limit(0), f"{scratch}/none", tokenizer_file(), end_id=2)
    assert read_token_file(spark, f"{scratch}/none").count() == 0


def test_small_chunk_table_gives_the_same_ids():
    table = ChunkTable(lambda chunks: [[int(c), len(c)] for c in chunks], max_chunks=5)
    for start in range(0, 60, 3):
        texts = [["1", "2", str(start)], [], [str(start + i) for i in range(start % 7)]]
        want = [b"".join(int(c).to_bytes(4, "little") + len(c).to_bytes(4, "little") for c in t) for t in texts]
        assert table.join(texts) == want
        assert len(table.known) <= max(5, len(set().union(*texts)))
