import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slidewatch.llm import token_files

TEXTS = [None, "", " ", "Hello,  WORLD it's\n\n10 o'clock", "<|endoftext|> x<|startoftext|>y", "a\x01b \x01", "é ﬁ\xa0½　日本 😀", "the cat " * 4000, "İstanbul ΣΑΣ"]


def test_compression_is_exact_and_any_part_can_be_read():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), np.full(1000, 7, np.uint32), rng.integers(0, 9, 20_000).astype(np.uint32), np.tile([1, 2, 3, 4], 2000).astype(np.uint32)):
        grammar = token_files.Grammar.of(ids)
        assert (grammar.ids() == ids).all() and len(grammar.ids()) == len(ids)
        for start, stop in ((0, 1), (17, 18), (100, 999), (5, 5)):
            assert (grammar.ids(start, min(stop, len(ids))) == ids[start:min(stop, len(ids))]).all()
    assert len(grammar.symbols) < len(ids) / 20
    assert len(token_files.Grammar.of(np.full(1 << 20, 7)).symbols) < 2 * token_files.LEAST


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(3)
    for ids in (rng.zipf(1.3, 50_000) % 500, np.repeat(rng.integers(0, 5, 9000), rng.integers(1, 9, 9000))):
        symbols = token_files.Grammar.of(ids).symbols.tolist()
        last, times = {}, {}
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if last.get(pair) != at - 1:  # pairs of one symbol in a row overlap
                last[pair], times[pair] = at, times.get(pair, 0) + 1
        assert max(times.values()) < token_files.LEAST


def test_capitals_and_signs_make_no_new_words_to_encode():
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    words.encode(pa.array(["Café café, CAFÉ. (café)\ncafé!"]))
    assert set(words.words) == {"", "café", ",", ".", "!", "(café)"}


@pytest.mark.parametrize("parted", [True, False])
def test_each_text_gets_the_tokenizers_ids(parted):
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    words.parted &= parted
    rng = random.Random(4)
    # made-up texts of letters whose lower case or composition is special, signs and control strings
    pieces = [*"aZéÉßİıǅŸªµº×Σςſ²٣_'’.,!<|>`~^-\t\x1c\x85\u0307\u0308\u0331HtTJ \n  ", "<|endoftext|>", "'S", "it's", "Ġ", "Ċ", "word"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(4000)]
    for text, ids in zip(texts, words.encode(pa.array(["cut off", *texts])[1:]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab 'sdt1\n.,É<|>́\t", k=rng.randrange(80))) for _ in range(500)]
    rows = [(3 * i, text, "x") for i, text in enumerate(texts)]
    shuffled = rng.sample(rows, len(rows))
    spark.createDataFrame(shuffled, "doc_id long, text string, part string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_report(spark, str(tmp_path)).collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_files.token_file_report(spark, str(tmp_path)).count() == 0
