"""ARC files made up here, in both versions, converted and read back."""

import gzip
from base64 import b32encode
from hashlib import sha1, sha256

from tillroll.llm import archives

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s"


def arc(version, records):
    middle = b"" if version == 1 else b"200 - - 0 f.arc "
    body = b"%d 0 x\n%s\n" % (version, V1 if version == 1 else V2)
    parts = [(b"filedesc://f.arc", b"20010101000000", body), *records]
    return b"".join(b"%s 192.0.2.7 %s text/html %s%d\n%s\n" % (uri, date, middle, len(data), data) for uri, date, data in parts)


def test_both_versions_round_trip(spark, out_dir):
    same, tricky = b"s" * 100, b"\r\n\r\nWARC/1.1\r\n\r\n\xff\x00 1 2 3 4 5\n"
    stored = {"http://a/1": tricky, "http://a/with space": same, "http://b/2": same, "http://b/3": b"small", "http://b/4": b"small", "http://b/5": b""}
    page = lambda uri, date: (uri.encode(), date, HTTP % (len(stored[uri]), stored[uri]))
    files = [
        ("one.arc", arc(1, [page("http://a/1", b"20020101000000"), page("http://a/with space", b"20030101000000")])),
        ("two.arc", b"junk\n" + arc(2, [page("http://b/2", b"20020203040506"), *(page(f"http://b/{k}", b"20040101") for k in (3, 4, 5)), (b"dns:b", b"20040101000000", b"192.0.2.7")])),
        ("none.arc", None),
    ]
    archives.convert_arcs(spark.createDataFrame(files, "path string, content binary"), f"{out_dir}/warc")
    found = {r["uri"]: r for r in archives.read_warcs(spark, f"{out_dir}/warc").collect() if r["type"] != "warcinfo"}
    assert found.pop("dns:b")["type"] == "resource"
    assert found.keys() == stored.keys()
    for uri, payload in stored.items():
        assert (found[uri]["payload_bytes"], found[uri]["digest"]) == (len(payload), f"sha256:{sha256(payload).hexdigest()}")
    again = found.pop("http://a/with space")
    assert (again["type"], again["refers_to"], bytes(again["payload"])) == ("revisit", found["http://b/2"]["record_id"], b"")
    assert all(r["type"] == "response" and bytes(r["payload"]) == stored[u] for u, r in found.items())
    assert found["http://b/2"]["date"] == "2002-02-03T04:05:06Z"


def rows_of(files, spark, out_dir):
    archives.convert_arcs(spark.createDataFrame(files, "path string, content binary"), f"{out_dir}/warc")
    return archives.read_warcs(spark, f"{out_dir}/warc").where("type != 'warcinfo'").collect()


def test_damaged_arcs_keep_their_other_records(spark, out_dir):
    page = lambda uri, payload: (uri.encode(), b"20020101000000", HTTP % (len(payload), payload))
    noise = bytes(range(7, 256)) * 40
    packed = gzip.compress(arc(1, [page("http://a/1", b"first"), page("http://a/2", noise)]))
    broken = bytearray(gzip.compress(arc(1, [page("http://c/1", b"lost" * 500)])))
    broken[30:60] = bytes(30)
    spaced = arc(2, [page("http://d/a 20010101 b", b"spaced")]).replace(b"text/html", b"text/html; charset=utf-8")
    files = [
        ("cut.arc.gz", packed[:-200]),
        ("trailing.arc.gz", gzip.compress(arc(1, [page("http://b/1", b"whole")])) + b"other bytes"),
        ("middle.arc.gz", bytes(broken) + gzip.compress(arc(1, [page("http://c/2", b"found")]))),
        ("spaced.arc", spaced + b"no header at all\n"),
        ("long.arc", b"http://e/1 192.0.2.7 20020101000000 text/plain 999999999999\nrest"),
    ]
    found = {r["uri"]: r for r in rows_of(files, spark, out_dir)}
    assert found.keys() >= {"http://a/1", "http://b/1", "http://c/2", "http://d/a 20010101 b", "http://e/1"}
    assert [bytes(found[u]["payload"]) for u in ("http://a/1", "http://b/1", "http://c/2", "http://e/1")] == [b"first", b"whole", b"found", b"rest"]
    listed = archives.read_arcs(spark.createDataFrame(files, "path string, content binary")).where("problem is not null").collect()
    problems = [r["problem"] for r in listed]
    assert sum("damaged compression" in p for p in problems) == 3
    assert sum("no record" in p for p in problems) >= 1 and any("cut off" in p for p in problems)
    assert [r["media_type"] for r in archives.arc_records("x", spaced) if r["type"] == "response"] == ["text/html; charset=utf-8"]


def test_damaged_warcs_keep_their_other_records():
    record = lambda name, body, more=b"": b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name, more, len(body), body)
    digest = lambda body: b"WARC-Payload-Digest: sha1:%s\r\n" % b32encode(sha1(body).digest())
    endless = record(b"2", b"x y").replace(b"Content-Length: 3\r\n", b"")
    data = record(b"1", b"one", digest(b"one")) + endless + record(b"3", b"three", digest(b"other")) + record(b"4", b"four")[:-6]
    for stored in (data, gzip.compress(data)):
        found = list(archives.warc_records(stored))
        assert [(r.get("record_id"), r["payload"]) for r in found] == [("<1>", b"one"), (None, b""), ("<3>", b"three"), ("<4>", b"fo")]
        assert found[0]["problem"] is None and "digest" in found[2]["problem"] and "cut off 2" in found[3]["problem"]
        assert found[1]["payload_bytes"] == len(endless) - 4  # blank lines do not count
    assert [r["type"] for r in archives.warc_records(gzip.compress(data)[:-40])][-1] == "damaged"
