import base64
import gzip
import hashlib
import io
import os

import pytest

from flowlens.llm.web_archives import archive_chunks, archived_records, read_chunks, write_archives

TEXTS = ["<p>one</p>", "", None, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "é漢" * 40_000, "<p>one</p>", "<p>one</p>"]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def pages(spark):
    rows = [(10 * i + 3, f"http://a.example/{i}\r\nWARC-Type: x" if i else None, t, 1) for i, t in enumerate(TEXTS)]
    rows += [(None, "u", "<p>one</p>", 1), (None, "u", "no key", 1), (3, None, "<p>one</p>", 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)


def test_records_come_back(spark, pages, tmp_path):
    write_archives(pages, str(tmp_path / "all"))
    chunks = archive_chunks(spark, str(tmp_path / "all"), 1000).cache()
    assert chunks.where("length(data) > 1000").count() == 0
    got = sorted((int(r.record_id or -1), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                 for r in archived_records(chunks).collect())
    want = [(10 * i + 3, len(p := (t or "").encode()), digest(p), *kind) for i, (t, kind) in enumerate(zip(
        TEXTS, [("response", None)] * 2 + [("revisit", "13")] + [("response", None)] * 2 + [("revisit", "3")] * 2))]
    one = TEXTS[0].encode()
    want += [(-1, len(one), digest(one), "revisit", "3"), (-1, 6, digest(b"no key"), "response", None), want[0]]
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
    parts = chunks.where("record_id = 'urn:page:43'").orderBy("chunk").collect()
    whole = b"".join(bytes(r.data) for r in parts)
    assert whole.decode() == TEXTS[4] and [r.chunk for r in parts] == list(range(200))
    assert parts[9].payload_bytes == 10_000 and parts[9].payload_digest == digest(whole[:10_000])
    assert chunks.where("record_id = 'urn:page:13'").first().target_uri == "http://a.example/1%0D%0AWARC-Type: x"


def test_short_payloads_may_stay_responses(spark, pages, tmp_path):
    write_archives(pages, str(tmp_path / "all"), min_revisit_bytes=11)
    assert archive_chunks(spark, str(tmp_path / "all")).where("record_type = 'revisit'").count() == 0


def test_empty_table(spark, pages, tmp_path):
    write_archives(pages.where("page_id < 0"), str(tmp_path / "none"))
    assert archived_records(archive_chunks(spark, str(tmp_path / "none"))).count() == 0


def test_foreign_archives():
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI:\r\n http://b\r\n"
              b"Content-Length: 7\r\n\r\n\n\nabc\n\n\r\n\r\n")
    for packed in (record * 2, gzip.compress(record) * 2):      # one gzip member for each record
        rows = list(read_chunks(io.BytesIO(packed), 4))
        assert [r["data"] for r in rows] == [b"\n\nab", b"c\n\n"] * 2
        assert rows[1]["target_uri"] == "http://b" and rows[1]["last"]
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(record[:-6])))
    assert not list(read_chunks(io.BytesIO(os.urandom(0))))
