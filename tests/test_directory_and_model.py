"""Reading sequence files from a directory; the model stage on batch, stream and after reload."""

import os
import tempfile

from seqmatch.operators.model import BestMatch, NearestReference, NearestReferenceModel, PanelScorer
from seqmatch.sources.files import read_sequence_files, records_from_files

FILES = {
    "run1/s 1+x.v2.fa": ">h\nAC\nGT\n",
    "run1/007.txt": ">h\r\nACGT\r\n",
    "run2/multi.fna": ">a\nAC\n>b\nGG\n",
    "run2/bare.fasta": "ACGT\nAC\n",
}


def _write(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)


def test_directory_scan(spark):
    root = tempfile.mkdtemp(prefix="seqmatch-files-")
    _write(root, FILES)
    files = read_sequence_files(spark, root)
    got = {(r.seq_id, os.path.basename(r.source_path)): r.sequence for r in records_from_files(files).collect()}
    assert got == {("s 1+x.v2", "s 1+x.v2.fa"): "ACGT", ("007", "007.txt"): "ACGT",
                   ("multi#1", "multi.fna"): "AC", ("multi#2", "multi.fna"): "GG",
                   ("bare", "bare.fasta"): "ACGTAC"}


PANEL = [("a", "ACGTACGTAC"), ("b", "TTTTACGTAC")]
SAMPLES = [("x", "ACGTACGTAA"), ("y", "TTTTACGTAC"), ("z", "GGGGGGGGGG")]


def test_model_fits_panel_and_transforms_batch_stream_and_reload(spark):
    panel = spark.createDataFrame(PANEL, "ref_id string, sequence string")
    samples = spark.createDataFrame(SAMPLES, "sample_id string, sequence string")
    model = NearestReference().fit(panel)
    batch = {r.sample_id: (r.ref_id, r.distance) for r in model.transform(samples).collect()}
    assert batch["x"] == ("a", 1) and batch["y"] == ("b", 0)

    path = os.path.join(tempfile.mkdtemp(prefix="seqmatch-model-"), "m")
    model.write().save(path)
    again = NearestReferenceModel.load(path)
    assert {r.sample_id: (r.ref_id, r.distance) for r in again.transform(samples).collect()} == batch

    staged = os.path.join(tempfile.mkdtemp(prefix="seqmatch-stream-"), "in")
    samples.write.parquet(staged)
    stream = spark.readStream.schema(samples.schema).parquet(staged)
    query = model.transform(stream).writeStream.format("memory").queryName("model_out").start()
    query.processAllAvailable()
    query.stop()
    streamed = {r.sample_id: (r.ref_id, r.distance) for r in spark.table("model_out").collect()}
    assert streamed == batch


def test_model_stages_compose_and_follow_the_panel(spark):
    samples = spark.createDataFrame(SAMPLES, "sample_id string, sequence string")
    only_b = NearestReference().fit(spark.createDataFrame(PANEL[1:], "ref_id string, sequence string"))
    assert {r.ref_id for r in only_b.transform(samples).collect()} == {"b"}
    scorer = PanelScorer(refIds=["a", "b"], refSequences=[s for _, s in PANEL])
    rows = BestMatch().transform(scorer.transform(samples)).collect()
    assert {r.sample_id: r.ref_id for r in rows}["x"] == "a"
