import hashlib
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from slidewatch.llm import pieces

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "\na", "a\nb \n  c\n\n", "▁a", "a▁▁b", "<s>x</s><unk>", "\x00\x01", "ﬁ ½ 日本語 😀",
    "hello world, this is text", "unbelievable " * 3, "x" * 3000, "ab" * 1500, "\t\tdef f(x):\n        return x", "　x\xa0y", "    ", "é́",
]


def test_ids_and_texts_equal_the_librarys():
    path = pieces.model_path()
    library, ours = SentencePieceProcessor(model_file=path), pieces.Vocabulary(path)
    rng = random.Random(3)
    vocab = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    letters = "etaoin shrdlu\nEN.,-' éü日 "
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choices(vocab, k=rng.randrange(1, 12))) for _ in range(4000)]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(4000)]
    for text in texts:
        ids = np.frombuffer(ours.encode(text), "<u4")
        assert ids.tolist() == library.encode(text), text
        assert ours.decode(ids) == library.decode(ids.tolist()), text


def test_report_reads_whole_texts(spark, tmp_path):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, piece_ids long").write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=pieces.model_path())
    got = {r.doc_id: r for r in pieces.piece_report(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_checked_ids_are_those_of_the_plain_encoding(spark):
    path = pieces.model_path()
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    rows = docs.select("text", pieces.encoded("text", path).alias("ids"), pieces.encoded_and_checked("text", path).alias("checked")).collect()
    for row in rows:
        assert row.checked.piece_ids == row.ids
        assert row.checked.exact == (pieces.vocabulary(path).decode(np.array(row.ids)) == (row.text or ""))
    assert any(row.checked.exact for row in rows) and not all(row.checked.exact for row in rows)
