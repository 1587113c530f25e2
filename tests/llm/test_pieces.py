import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seqmatch.llm.pieces import decode_pieces, encode_pieces, model_bytes, pieces
from seqmatch.llm.queries import piece_digests
from tests.llm.rows import documents, odd_documents, prose


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=model_bytes())


def encoded(texts):
    ids, sizes = pieces(model_bytes()).encode(texts)
    ends = [0, *sizes.cumsum().tolist()]
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]


def test_equals_library_on_odd_texts(library):
    rng = random.Random(4)
    texts = ["", " ", "a", "\n\n a\tb\r\n", "▁x ▁▁ _", "日本語 한국어", "x\x00y", "😀 é é", " " * 70, "<s> </s> <unk> <0x0A>", "a" * 5000]
    texts += [rng.choice(["ab", "er", "in", "a", "tion", "ll", " "]) * rng.randint(1, 300) for _ in range(100)]
    texts += ["".join(rng.choice("aeentrsio  é.\n") for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    texts += ["".join(rng.choice("etaoin") for _ in range(5000)), prose(1, 5000)]
    assert encoded(texts) == library.encode(texts)
    assert encoded(texts[::-1]) == library.encode(texts[::-1])  # most words are known by now


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), max_size=4), st.lists(st.integers(0, 31999) | st.integers(0, 258), max_size=12))
def test_equals_library_on_any_text_and_ids(texts, ids):
    library, own = SentencePieceProcessor(model_proto=model_bytes()), pieces(model_bytes())
    assert encoded(texts) == library.encode(texts)
    assert own.decode(ids) == library.decode(ids)


def test_odd_rows_come_back(spark, library):
    odd = odd_documents(spark).withColumnRenamed("lang", "ids").select("doc_id", "ids", "text")
    model = model_bytes()
    found = odd.select("text", encode_pieces("text", model).alias("codes"))
    for r in found.select("text", "codes", decode_pieces("codes", model).alias("back")).collect():
        assert r.codes == library.encode(r.text or "") and r.back == (r.text or "")
    assert found.limit(0).select(decode_pieces("codes", model)).count() == 0
    assert spark.sql("select cast(null as array<int>) ids").select(decode_pieces("ids", model)).first()[0] is None


def test_digests(spark, library, tmp_path):
    documents(spark, [(1, "Two words"), (2, None), (3, prose(4, 300))]).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {1: "Two words", 2: "", 3: prose(4, 300)}
    for r in piece_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id])
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id]))
