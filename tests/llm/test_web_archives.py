"""Old web archives, made up for these tests, survive the conversion."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from simtally.llm.web_archives import arc_records, convert_archives, read_arc, read_warc, warc_records

PAGE = b"<html>" + b"a page that is captured again and again \r\n\r\n" * 5
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: int, records) -> bytes:
    """An ARC file of ``(url, date, content type, block)`` records."""
    info = (b"1 0 Archive\n" + V1) if version == 1 else (b"2 0 Archive\n" + V2)
    out = b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(info), info)
    for url, date, kind, block in records:
        extra = b"" if version == 1 else b" 200 - - 99 made-up.arc"
        out += b"%s 10.0.0.1 %s %s%s %d\n%s\n" % (url, date, kind, extra, len(block), block)
    return out


RECORDS = [
    (b"http://a.example/1", b"20010203040506", b"text/html", HTTP + PAGE),
    (b"http://a.example/with space", b"20010203040507", b"text/html", HTTP + PAGE),
    (b"http://a.example/short", b"20010203", b"text/html", HTTP + b"short"),
    (b"http://a.example/short", b"200102030405", b"text/html", HTTP + b"short"),
    (b"dns:a.example", b"20010203040508", b"text/dns", b"a.example. 60 IN A 10.0.0.1"),
    (b"http://a.example/bytes", b"20010203040509", b"image/png", HTTP + bytes(range(256))),
    (b"http://a.example/empty", b"20010203040510", b"text/html", HTTP),
]


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "one.arc").write_bytes(arc(1, RECORDS))
    (folder / "two.arc.gz").write_bytes(gzip.compress(arc(2, [(b"http://b.example/", b"19990101000000", b"text/html", HTTP + PAGE)])))
    return str(folder)


def test_both_versions_are_read_by_their_lengths(spark, archives):
    rows = read_arc(spark, archives).where("position > 0").orderBy("archive", "position").collect()
    assert [(bytes(r.url), r.date.encode(), r.content_type.encode(), bytes(r.head + r.payload)) for r in rows[:-1]] == RECORDS
    assert (rows[-1].url, bytes(rows[-1].payload), rows[-1].ip) == (b"http://b.example/", PAGE, "10.0.0.1")


def test_conversion_keeps_every_capture(spark, archives, tmp_path):
    convert_archives(spark, archives, str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert len({r.record_id for r in rows}) == len(rows) == len(RECORDS) + 3
    assert sorted(r.record_type for r in rows) == ["resource", *["response"] * 5, *["revisit"] * 2, *["warcinfo"] * 2]
    by_url = {(bytes(r.url), r.date): r for r in rows if r.url}
    for url, _, _, block in RECORDS:
        payload = block.removeprefix(HTTP)
        for (other, _), r in by_url.items():
            if other == url:
                assert (r.payload_digest, r.payload_bytes) == (hashlib.sha256(payload).hexdigest(), len(payload))
                assert bytes(r.payload) == (b"" if r.record_type == "revisit" else payload)
    earliest = by_url[b"http://b.example/", "1999-01-01T00:00:00Z"]
    assert earliest.record_type == "response"
    for url in (b"http://a.example/1", b"http://a.example/with space"):
        revisit = next(r for (u, _), r in by_url.items() if u == url)
        assert (revisit.refers_to_id, bytes(revisit.refers_to_url)) == (earliest.record_id, b"http://b.example/")
    assert {d for u, d in by_url if u == b"http://a.example/short"} == {"2001-02-03T00:00:00Z", "2001-02-03T04:05:00Z"}


@pytest.mark.parametrize("damaged", [arc(1, RECORDS[:1])[:-40], arc(1, []) + b"http://a.example/ 10.0.0.1 text/html\nabc\n"])
def test_damaged_archives_are_refused(damaged):
    with pytest.raises(ValueError, match="made-up"):
        list(arc_records("made-up", damaged))


def test_a_changed_payload_is_noticed(spark, archives, tmp_path):
    convert_archives(spark, archives, str(tmp_path / "warc"))
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("part-*"))
    assert len(list(warc_records("made-up", whole))) == len(RECORDS) + 3
    with pytest.raises(ValueError, match="digest"):
        list(warc_records("made-up", whole.replace(b"\r\n\r\nshort", b"\r\n\r\nshore")))


def test_text_that_opens_no_record_is_refused():
    with pytest.raises(ValueError, match="opens no WARC record"):
        list(warc_records("made-up", b"HTTP/1.1 200 OK\r\n"))
