import re

from seqmatch.llm.licenses import NOTICES, PHRASES, scan_licenses
from seqmatch.llm.tables import alphanumeric_words
from tests.llm.rows import DOCS, documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text):
    words = plain_words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_words_keep_case_outside_ascii(spark):
    texts = ["Éa ÉA b-c", "Kelvin MIT", None, "", "a b\x7fC9"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(alphanumeric_words(frame.t)).collect()] == [plain_words(t) for t in texts]


def test_phrases_equal_plain_search(spark):
    texts = ["MIT License mit license, MIT", "GNU general public license", "gnu general public domain license",
             "the CC-BY cc by by", "apache\nLICENSE " + prose(1, 50) + " Apache License", "Apache Licensé",
             prose(2, 9000) + " mit-license " + prose(3, 9000)]
    docs = documents(spark, list(enumerate(texts)) + [(0, texts[0])])
    for row in scan_licenses(docs).collect():
        assert [(s.start, s.label) for s in row.spans if s.exact] == plain_places(texts[row.doc_id])
        assert row.n_words == len(plain_words(texts[row.doc_id]))


def test_notice_with_changed_words(spark):
    """A made-up variant of a notice: one word added, one replaced."""
    text = ("x y Redistribution and use in source and also binary forms, with or without changes "
            "are permitted if ...")
    row = scan_licenses(documents(spark, [(1, text), (2, "redistribution and use of water")])).orderBy("doc_id").collect()
    assert [s.label for s in row[0].spans] == ["bsd"] and 0.7 <= row[0].score < 1
    assert row[1].spans == [] and row[1].score == 0


def test_later_paragraphs_and_related_licences(spark):
    """Each notice inside prose made up for the test, and two licences that differ in one word."""
    texts = [f"{prose(i, 40)} {notice} {prose(i + 50, 40)}" for i, notice in enumerate(NOTICES)]
    found = {r.doc_id: {s.label for s in r.spans if not s.exact} for r in scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert found == {i: {label} for i, label in enumerate(NOTICES.values())}


def test_odd_rows(spark):
    odd = odd_documents(spark)
    found = scan_licenses(odd.withColumnsRenamed({"lang": "row", "source": "template"}))
    assert found.count() == odd.count()
    assert found.where("score > 0").count() == 0
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
