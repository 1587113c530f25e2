from collections import defaultdict

from seqmatch.llm.lines import drop_shared_lines
from tests.llm.rows import DOCS, documents, odd_documents, prose


def test_equals_plain_count_of_sites(spark):
    """Lines on 1 to 30 sites, some repeated within a site."""
    lines = {n: prose(n, 8) for n in range(1, 31)}
    rows = []
    for site in range(30):
        for copy in range(2):
            shared = [f"  {lines[n]} " for n in lines if site < n]
            rows.append((len(rows), "\n".join([prose(100 + len(rows), 9), *shared, "short", ""]), f"site{site}"))
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line.strip()].add(site)
    for min_sites in (5, 20):
        for r in drop_shared_lines(documents(spark, rows), min_sites=min_sites).collect():
            kept = [x for x in rows[r.doc_id][1].split("\n") if not x.strip() or len(sites[x.strip()]) < min_sites]
            assert r.text.split("\n") == kept
            assert r.n_lines - r.n_removed == len(kept)


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumnsRenamed({"lang": "row", "n_chars": "line"})
    found = drop_shared_lines(odd)
    assert found.count() == odd.count() and found.where("n_removed > 0").count() == 0
    assert found.where("text is null").count() == 2
    assert drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0
