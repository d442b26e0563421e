"""Archives: round trips through files, gzip members and revisits."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import json

from larder.llm.warc import archive_pages, normalise_archives, read_archives, record_bytes

LONG = "<p>é" + "x" * 2000
# Invented pages: repeated payloads on both sides of the limit, nulls, header-like text.
PAGES = [
    (1, "http://a.example/", LONG), (2, "http://b.example/\r\nX: y", LONG), (9, None, LONG), (3, "u", "short"), (4, "u", "short"),
    (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"), (8, "u", "z" * 1000), (10, "u", "z" * 1000),
]


def test_pages_come_back_from_the_archives(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, archive string").repartition(3)
    index = archive_pages(pages)
    found = {r.record_id: r for r in read_archives(index).collect()}
    assert len(found) == len(PAGES)
    refers = {1: 9, 2: 9, 8: 10}
    for page, _, html in PAGES:
        r, payload = found[f"<urn:page:{page}>"], (html or "").encode()
        assert r.headers["warc-payload-digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert int(r.headers["http:content-length"]) == len(payload)
        assert dt.datetime.strptime(r.headers["warc-date"], "%Y-%m-%dT%H:%M:%SZ")
        assert r.record_type == ("revisit" if page in refers else "response")
        assert bytes(r.payload) == (b"" if page in refers else payload)
        assert r.headers.get("warc-refers-to") == (f"<urn:page:{refers[page]}>" if page in refers else None)


def test_any_gzip_layout_is_normalised(spark, tmp_path):
    records = [record_bytes({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{k}>"}, b"body %d" % k) for k in range(5)]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(records[0] + records[1][:20]) + gzip.compress(records[1][20:]))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"".join(records[:2]) + records[2][:-9]))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    paths = spark.createDataFrame([(str(p),) for p in tmp_path.glob("*.gz")], "archive string")
    index = normalise_archives(paths, str(tmp_path / "out")).collect()
    kinds = {}
    for row in index:
        kinds.setdefault(row.archive.rpartition("/")[2][:3], []).append(row.record_type)
        if row.length:
            with open(row.archive, "rb") as file:
                file.seek(row.offset)
                assert b"body" in gzip.decompress(file.read(row.length))
    assert kinds == {"one": ["resource"] * 5, "two": ["resource"] * 2, "cut": ["resource", "resource", "damaged"]}
    sidecars = [json.loads(line) for path in glob.glob(f"{tmp_path}/out/*.idx") for line in open(path)]
    assert len(sidecars) == len(index)


def test_no_pages(spark):
    assert read_archives(archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
