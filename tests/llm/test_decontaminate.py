from seqmatch.llm.decontaminate import contamination
from tests.llm.rows import DOCS, documents, odd_documents, prose
from tests.llm.test_licenses import plain_words


def plain_hits(text, items, width=10):
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        n = min(width, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == item[i:i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item_id))
    return len(hit), sorted(ids)


def test_equals_plain_search(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 12)), (10, "Amber, river"), (11, "zebra"), (12, None), (13, ""),
             (2, prose(2, 12)), (3, prose(1, 30)), (4, "a a a a a a a a a a a a"), (5, prose(4, 10))]
    part = " ".join(prose(1, 30).split()[5:17])
    texts = [prose(20, 200), part, "x " + part.upper() + " " + prose(2, 12), prose(2, 11), prose(2, 12)[:-3],
             "a " * 25, "amber river zebra", None, "", prose(1, 30) * 40, prose(4, 10), prose(4, 9)]
    docs = documents(spark, list(enumerate(texts)) + [(1, texts[1]), (3, texts[0])])
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs, bench).collect()
    assert len(found) == len(texts) + 2
    expected = {i: plain_hits(t, items) for i, t in enumerate(texts)}
    for row in found:
        assert (row.n_hit, row.item_ids) == expected[row.doc_id] or (
            row.doc_id == 3 and (row.n_hit, row.item_ids) == expected[0])


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    bench = spark.createDataFrame([(None, prose(3, 40)), (1, "word")], "item_id long, text string")
    found = contamination(odd.withColumnsRenamed({"lang": "row", "source": "window"}), bench)
    hits = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids) for r in found.collect()}
    assert found.count() == odd.count()
    assert hits[5, 1] == (1, ["1"]) and hits[None, 40] == (40, []) and hits[4, 60_000] == (0, [])
    assert contamination(odd, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(spark.createDataFrame([], DOCS), bench).count() == 0
