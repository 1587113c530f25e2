"""Parsing sequence files into records and lines."""

from pyspark.sql import functions as F

from seqmatch.sources.files import lines_from_files, parsed_records, record_count, records_from_files

EDGE_FILES = [
    ("d/crlf.txt", ">h\r\nACGT\r\n\r\nac\r\n"),
    ("d/multi.fa", ">a\nAC\n>b\nGT\n"),
    ("d/only.txt", ">h\n"),
    ("d/empty.txt", ""),
    ("d/bare.txt", "ACGT\nACGT\n"),
    ("d/s 1+x.v2.fa", ">h\nA\n"),
    ("d/007.txt", ">h\nA"),
    ("a/dup.txt", ">h\nA\n"),
    ("b/dup.fa", ">h\nA\n"),
    ("d/pre.fa", "\n  \nAC\n>x\nGG"),
    ("d/blank_pre.fa", "\n \n>x\nGG\n>y"),
    ("d/tabs.fna", ">h  with spaces \t\nAC GT\t\n  gg\n"),
]


def _files(spark):
    return spark.createDataFrame(EDGE_FILES, "file_path string, content string")


def test_records(spark):
    rows = {(r.seq_id, r.source_path): (r.header, r.sequence)
            for r in records_from_files(_files(spark)).collect()}
    assert rows[("crlf", "d/crlf.txt")] == ("h", "ACGTac")
    assert rows[("multi#1", "d/multi.fa")] == ("a", "AC")
    assert rows[("multi#2", "d/multi.fa")] == ("b", "GT")
    assert rows[("only", "d/only.txt")] == ("h", "")
    assert not [k for k in rows if k[1] == "d/empty.txt"]
    assert rows[("bare", "d/bare.txt")] == (None, "ACGTACGT")
    assert rows[("s 1+x.v2", "d/s 1+x.v2.fa")] == ("h", "A")
    assert rows[("007", "d/007.txt")] == ("h", "A")
    assert rows[("dup", "a/dup.txt")] == rows[("dup", "b/dup.fa")] == ("h", "A")
    assert rows[("pre#1", "d/pre.fa")] == (None, "AC")
    assert rows[("pre#2", "d/pre.fa")] == ("x", "GG")
    assert rows[("blank_pre#1", "d/blank_pre.fa")] == ("x", "GG")
    assert rows[("blank_pre#2", "d/blank_pre.fa")] == ("y", "")
    assert rows[("tabs", "d/tabs.fna")] == ("h  with spaces \t", "ACGTgg")


def test_records_are_counted_as_parsed(spark):
    counts = _files(spark).select("file_path", record_count("content").alias("n"), F.size(parsed_records("content")).alias("want"))
    assert not [r for r in counts.collect() if r.n != r.want]


def test_repeated_rows_repeat(spark):
    df = spark.createDataFrame([("x/a.fa", ">a\nAC\n")] * 3, "file_path string, content string")
    assert records_from_files(df).count() == 3


def test_lines_join_back_to_records(spark):
    lines = lines_from_files(_files(spark))
    joined = (lines.groupBy("seq_id", "source_path")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "sequence"))),
                                            lambda x: x["sequence"]), "").alias("sequence")))
    got = {(r.seq_id, r.source_path): r.sequence for r in joined.collect()}
    want = {(r.seq_id, r.source_path): r.sequence
            for r in records_from_files(_files(spark)).collect() if r.sequence}
    assert got == want


def test_line_numbers_count_headers_and_blank_lines(spark):
    rows = [(r.seq_id, r.line_no, r.sequence) for r in
            lines_from_files(_files(spark)).where("source_path = 'd/crlf.txt'").orderBy("line_no").collect()]
    assert rows == [("crlf", 1, "ACGT"), ("crlf", 3, "ac")]


def test_every_line_of_long_files_has_its_record(spark):
    # Made-up file: 300 records of 40 lines.
    content = "".join(f">r{i}\n" + "ACGT\n" * 40 for i in range(300))
    df = spark.createDataFrame([("d/long.fa", content)], "file_path string, content string")
    rows = lines_from_files(df).groupBy("seq_id").agg(F.count("*").alias("n"), F.min("line_no").alias("first")).collect()
    assert {(r.seq_id, r.n, r.first) for r in rows} == {(f"long#{i + 1}", 40, 41 * i + 1) for i in range(300)}
