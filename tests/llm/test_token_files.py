"""Token files: exact round trips, and the same ids as encoding whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickfold.llm import token_files
from clickfold.llm.token_files import WordEncoder, decode, encode, frequencies, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " \n ", "It's 12,5% -- Été été İSTANBUL ΣΣ", "<|endoftext|> a<|startoftext|>b", " wide line\x0b'll '% %'s",
       "中文 \U0001f600‍\U0001f525", "x" * 3000, "word " * 5000, " ́accent first"]


@pytest.mark.parametrize("size", [0, 1, 2, 255, 5000, 300_000])
def test_coder_round_trip(size):
    rng = np.random.default_rng(size)
    for symbols in (np.zeros(size, dtype=int), np.minimum(rng.geometric(0.01, size), 900), rng.integers(0, 40_000, size)):
        counts = np.maximum(np.bincount(symbols, minlength=1), 1)
        frequency, bits = frequencies(counts)
        assert frequency.min() > 0 and frequency.sum() == 1 << bits
        states, words = encode(symbols, frequency, bits)
        assert (decode(states, words, size, frequency, bits) == symbols).all()
        share = counts / counts.sum()
        bound = -(np.log2(share[symbols])).sum() / 8
        assert 4 * len(words) <= 1.02 * bound + 8 * len(states)


def test_words_get_the_ids_they_have_in_whole_texts():
    encoder, tokenizer = WordEncoder(TOKENIZER, 1), Tokenizer.from_file(TOKENIZER)
    want = [[*tokenizer.encode(x, add_special_tokens=False).ids, 1] for x in ODD] + [[1]]
    for _ in range(2):
        ids, sizes = encoder(pa.array([*ODD, None]))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_documents_come_back_in_order(spark, tmp_path):
    rows = [(7 * i % 101, f"text {i} " * (i % 9)) for i in range(100)] + [(200 + i, x) for i, x in enumerate(ODD)]
    rows += [(3, None), (None, "no id"), (-5, "first"), (5, "again"), (5, "again")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    folder = str(tmp_path / "files")
    directory = write_token_files(table, WordEncoder(TOKENIZER, 1), folder, block_tokens=50, file_tokens=1000)
    assert directory.count() > 20
    got = read_token_files(directory, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = lambda x: np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, bytes(r.ids)) for r in got], key=key) == sorted([(i, ids(x)) for i, x in rows], key=key)
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert all(4 * r.n_tokens == len(r.ids) for r in got)


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path / "files")
    directory = write_token_files(spark.createDataFrame([], "doc_id long, text string"), WordEncoder(TOKENIZER, 1), folder)
    assert read_token_files(directory, folder).collect() == []


def test_damaged_blocks_are_found():
    data = bytearray(token_files.pack(np.arange(5)))
    assert token_files.unpack(bytes(data), "<i8")[0].tolist() == list(range(5))
    data[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.unpack(bytes(data), "<i8")
