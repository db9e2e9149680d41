"""Web archives: an exact round trip, and reading in ranges. All pages are made
up for the tests."""

import base64
import gzip
import hashlib

import pytest

from markflow.llm import archives

PAGES = "page_id long, url string, html string, payload string, key string"


@pytest.fixture
def pages(spark):
    same = "<p>same page</p>"
    rows = [(k, f"http://a.example/{k}", f"<p>é {k}</p>" * (k % 7 + 1)) for k in range(10, 60)]
    rows += [(5, "u", same), (7, None, same), (3, "b\r\nWARC-Type: x <y>", same), (3, "again", same), (None, "c", same)]
    rows += [(80, "d", None), (81, "e", ""), (82, "f", "\r\n\r\nWARC/1.1\r\n\r\n"), (83, "g", "long é " * 200_000), (None, "h", "alone")]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], PAGES)


def facts(record):
    return record.page_id, record.record_type, record.stored_page_id, record.payload_bytes, record.payload_digest


@pytest.mark.parametrize("least_bytes", [0, 1, 1 << 20])
def test_pages_come_back_whole(spark, pages, tmp_path, least_bytes):
    archives.write_pages(pages, f"{tmp_path}/w", least_bytes)
    want = []
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    for page_id, payload in rows:
        alike = [i for i, p in rows if p == payload and i is not None] if len(payload) >= least_bytes else []
        first = min(alike) if len(alike) and min(alike) != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page_id, "response" if first is None else "revisit", first, len(payload), digest))
    got = archives.read_pages(spark, f"{tmp_path}/w").collect()
    assert sorted(map(facts, got), key=str) == sorted(want, key=str)
    stored = {r.page_id: bytes(r.payload) for r in got if r.record_type == "response" and r.page_id is not None}
    assert all(stored[i] == p for i, p in rows if i in stored)
    assert {r.target_uri for r in got if r.page_id == 3} == {"b%0D%0AWARC-Type:%20x%20%3Cy%3E", "again"}


def test_each_record_is_owned_by_one_range(spark, pages, tmp_path):
    archives.write_pages(pages.coalesce(1), f"{tmp_path}/w")
    whole = archives.read_pages(spark, f"{tmp_path}/w").drop("payload")
    cut = archives.read_pages(spark, f"{tmp_path}/w", range_bytes=700).drop("payload")
    assert cut.rdd.getNumPartitions() > 20
    assert sorted(cut.collect(), key=str) == sorted(whole.collect(), key=str)


def test_every_byte_can_be_a_border(tmp_path):
    records = [archives.encode_record(f"urn:{k}", None, None, b"\x1f\x8b\x08" * k, "2024-01-01T00:00:00Z") for k in range(4)]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(records))
    size = path.stat().st_size
    with path.open("rb") as source:
        for border in range(size + 1):
            found = [r[0] for a, b in ((0, border), (border, size)) for r in archives.read_range(source, a, b)]
            assert found == ["urn:0", "urn:1", "urn:2", "urn:3"], border


def test_damage_costs_only_the_damaged_record(tmp_path):
    one, two, three = (archives.encode_record(f"urn:{k}", None, None, b"page" * 50, "2024-01-01T00:00:00Z") for k in range(3))
    # Deliberately corrupted bytes, a member that is no record, and a cut one.
    spoilt = two[:60] + bytes(40) + two[100:]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(one + spoilt + gzip.compress(b"no record") + three + two[:50])
    with path.open("rb") as source:
        assert [r[0] for r in archives.read_range(source, 0, path.stat().st_size)] == ["urn:0", "urn:2"]


def test_other_records_are_read_too(tmp_path):
    body = b"software: made up\r\n"
    head = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:info>\r\nContent-Length: %d\r\n\r\n" % len(body)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(head + body + b"\r\n\r\n"))
    with (tmp_path / "a.warc.gz").open("rb") as source:
        (record,) = archives.read_range(source, 0, 1000)
    assert record[:2] == ("urn:info", "warcinfo") and record[-1] == body


def test_no_pages_make_no_archive(spark, pages, tmp_path):
    archives.write_pages(pages.limit(0), f"{tmp_path}/w")
    assert archives.read_pages(spark, f"{tmp_path}/w").count() == 0
