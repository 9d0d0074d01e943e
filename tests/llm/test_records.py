"""Vector search, revisits and the pipeline."""

import datetime as dt

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

import corpus_pipeline
from polycast.llm import topk
from polycast.llm.components import components
from polycast.llm.revisits import resolve_revisits


def test_nearest_equals_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(700, 8))
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(800, None), (850, [None] * 8), (900, [float("nan")] * 8), (950, [float("inf")] * 8)]
    frame = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash")))
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 5)
    got = topk.nearest(frame.where("vec_id % 50 = 0"), frame).collect()
    whole, wanted = np.floor(vectors * 256).astype(int), set()
    for q in range(0, 700, 50):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        wanted |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)
    assert topk.nearest(frame.limit(0), frame).count() == topk.nearest(frame, frame.limit(0)).count() == 0


def test_vectors_of_other_lengths_are_kept_apart(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [5, 6, 7]), (4, [1, 0, 1]), (5, []), (6, [9])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert {tuple(r) for r in topk.nearest(frame, frame).collect()} == {(1, 1, 2, 11), (2, 1, 1, 11), (3, 1, 4, 12), (4, 1, 3, 12)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 190), (190, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {190: 190, 200: 190}


@pytest.mark.parametrize("slice_seconds", [3600, 10**7])
def test_revisits(spark, slice_seconds):
    """Made-up captures of one page, spelled in several ways."""
    def row(record_id, kind, url, hour, status=200, digest=None, **headers):
        at = None if hour is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
        return record_id, kind, url, at, status, digest, {k.replace("_", "-"): v for k, v in headers.items()} or None

    page = "http://Example.com:80/a?b=2&a=1#top"
    rows = [
        row(1, "response", page, 0, ETag='"v1"', Content_Type="text/html", Date="first"),
        row(2, "revisit", "http://example.com/a?a=1&b=2", 5, 304, etag='W/"v1"', date="second", content_type="text/plain"),
        row(3, "response", page, 6, 404, ETag='"v1"'),
        row(4, "response", page, 7, ETag='"v2"'),
        row(5, "revisit", page, 7, 304, ETag='"v1"'),
        row(6, "revisit", page, 30, 304, ETag='"v1"'),
        row(7, "revisit", page, 31, 304),
        row(8, "revisit", "http://other.example/", 9, 304, ETag="x"),
        row(9, "revisit", None, 9, 304),
        row(10, "revisit", page, None, 304),
        row(11, "response", page, 40, digest="sha1:A"),
        row(12, "revisit", page, 41, 304, "sha1:A", etag="no matter"),
    ]
    schema = "record_id long, record_type string, url string, captured_at timestamp, status int, digest string, headers map<string,string>"
    frame = spark.createDataFrame(rows, schema).withColumn("slice", F.lit("clash"))
    got = {r.record_id: r for r in resolve_revisits(frame, slice_seconds).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        2: (1, "etag"), 5: (1, "etag"), 6: (None, "changed"), 7: (4, "unchecked"), 8: (None, "missing"), 9: (None, "missing"),
        10: (None, "missing"), 12: (11, "digest")}
    assert got[2].headers == {"etag": 'W/"v1"', "date": "second", "content-type": "text/html"}
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark):
    docs = spark.read.parquet(f"{sf_dir()}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, sf_dir())
        assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.count() == kept.select("doc_id").distinct().count() < docs.count()
    packed = corpus_pipeline.run(spark, sf_dir())
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
