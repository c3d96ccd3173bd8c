import base64
import glob
import gzip
import hashlib
import os

from realign.llm import warc

SCHEMA = "page_id long, url string, html string, body string, digest int"


def test_archives_give_back_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 50)
    texts = {1: "<p>a\r\n\r\nWARC/1.1\r\n</p>", 2: "é" * 120, 3: None, 5: "", 7: "é" * 120, 9: "\n" * 101, 10: "one"}
    rows = [(i, None if i == 3 else f"http://x.test/{i}\r\nEvil: 1", t, "", 0) for i, t in texts.items()]
    path = os.path.join(scratch, "warc")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    chunks = warc.read_archives(spark, path)
    data = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.record_id, r.chunk)):
        data[r.record_id] = data.get(r.record_id, b"") + bytes(r.data)
        assert len(r.data) <= 100 and r.bytes_so_far == len(data[r.record_id])
    first = {"7": 2, "5": 3}
    assert data == {str(i): b"" if str(i) in first else (t or "").encode() for i, t in texts.items()}
    for r in warc.archived_payloads(chunks).collect():
        body = (texts[r.page_id] or "").encode()
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.refers_to == first.get(str(r.page_id)) and (r.record_type == "revisit") == (r.refers_to is not None)
    whole = b"".join(gzip.open(f).read() for f in glob.glob(path + "/*.gz"))
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: ") and whole.endswith(b"\r\n\r\n")


def test_small_payloads_stay_whole_and_tables_may_be_empty(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same", "", 0), (2, "u", "same", "", 0), (2, "u", "same", "", 0), (None, "u", "same", "", 0)], SCHEMA)
    warc.write_archives(pages, scratch + "/a", least_bytes=5)
    assert {r.record_type for r in warc.archived_payloads(warc.read_archives(spark, scratch + "/a")).collect()} == {"response"}
    warc.write_archives(pages, scratch + "/b")
    kinds = sorted((r.page_id or 0, r.record_type) for r in warc.archived_payloads(warc.read_archives(spark, scratch + "/b")).collect())
    assert kinds == [(0, "response"), (1, "response"), (2, "revisit"), (2, "revisit")]
    warc.write_archives(pages.limit(0), scratch + "/c")
    assert warc.archived_payloads(warc.read_archives(spark, scratch + "/c")).count() == 0
