"""Page archives, URL verdicts and code search on small made-up rows."""

import base64
import gzip
import hashlib
import random

import pytest

from statloom.llm import hamming, url_rules, warc

LONG = "<p>long page</p>" * 100


def test_archive_round_trip(spark):
    rows = [(1, "http://b.example.org/x", LONG), (2, "http://a.example.org/", LONG), (3, None, None), (4, "no scheme", "tiny"), (5, "http://a.example.org/", "tiny"),
            (6, "http://a.example.org/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (1 << 60, "http://a.example.org/é", "é"), (-5, "x://y", "")]
    pages = spark.createDataFrame([(*r, 0, "x") for r in rows], "page_id long, url string, html string, id int, body string").repartition(3)
    folder = warc.archive_folder(spark)
    warc.write_archive(pages, folder, file_bytes=1)
    got = warc.capture_index(spark, folder).collect()
    assert [(r["url_key"], r["captured_at"], r["id"]) for r in got] == sorted((r["url_key"], r["captured_at"], r["id"]) for r in got)
    assert {r["id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got} == {
        i: ("revisit", 2, len(LONG)) if i == 1 else ("response", None, len((html or "").encode())) for i, _, html in rows}


def test_pages_without_id_and_repeated_pages(spark):
    other = LONG + "!"
    rows = [(None, "http://a.org/", LONG), (7, "http://a.org/", LONG), (None, None, other), (8, "http://b.org/", "tiny"), (8, "http://b.org/", "tiny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(spark)
    warc.write_archive(pages, folder)
    got = [(r["id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.capture_index(spark, folder).collect()]
    assert sorted(got, key=str) == sorted([(None, "revisit", 7, len(LONG)), (7, "response", None, len(LONG)), (None, "response", None, len(other)),
                                           (8, "response", None, 4), (8, "response", None, 4)], key=str)
    empty = warc.archive_folder(spark)
    warc.write_archive(pages.limit(0), empty)
    assert warc.capture_index(spark, empty).count() == 0


def test_each_record_is_a_gzip_member():
    records = [b"a" * 10, b"b" * (17 << 20), b""]
    packs = list(warc.pack(records, 100))
    assert gzip.decompress(b"".join(p + b"\0" for p in packs)) == b"".join(records)


def test_archives_of_other_writers(spark):
    """Made-up records as crawlers write them: with requests between, digests in base 32, headers in any case."""
    payload = b"hello"
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\nServer: x: 9\r\n\r\n" + payload
    def record(kind, block, more=b""):
        return (b"WARC/1.0\r\nwarc-type: " + kind + b"\r\nWARC-Record-ID: <urn:uuid:1-2>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n" + more
                + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")
    records = [record(b"warcinfo", b"software: x"), record(b"request", b"GET / HTTP/1.1\r\n\r\n"),
               record(b"response", http, b"WARC-Target-URI: http://a.org/\r\nWARC-Payload-Digest: sha1:" + digest + b"\r\n")]
    for content in (b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records)), b"".join(records)):
        found = [warc._entry(head, block, "f") for head, block in warc.parse_records(warc.unpacked(content)) if head["warc-type"] == "response"]
        assert found == [("http://a.org/", "2020-01-02T03:04:05Z", None, "response", None, 5, hashlib.sha1(payload).hexdigest(), "f")]


def test_loser_tree_merges_any_runs():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(6))) for _ in range(n)]
        merged = [k for k, _ in warc.LoserTree([iter([(x, None) for x in r]) for r in runs])]
        assert merged == sorted(x for r in runs for x in r)


def test_verdicts_reach_aliases(spark):
    link = '<link rel="canonical" href="http://{}">'
    rows = [(1, "http://bad.org/a", ""), (2, "http://x.com/1", link.format("bad.org/a")), (3, "https://www.x.com/1/?utm_source=f#top", None),
            (4, "http://good.org/", link.format("bad.org/b")), (5, "http://y.com/", link.format("good.org")), (6, "http://bad.org/b", ""),
            (7, None, None), (8, "nothing", ""), (9, "HTTP://Sub.BAD.org?q", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("block", "bad.org/"), ("allow", "good.org/")]
    got = {r["row"]["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert got == {1: ("bad.org/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.org/", "allow"), 5: (None, "allow"),
                   6: ("bad.org/", "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_relative_links_stay_on_their_site(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://bad.org/", link.format("/")), (2, "http://x.com/b", link.format("/")), (3, "http://y.com/de/c?q", link.format("../a/./b")),
            (4, "http://y.com/a/b", link.format("//bad.org/z")), (5, "http://z.com", link.format("p")), (6, "http://z.com/p", link.format("http://bad.org/z")),
            (7, "http://w.com/", link.format("mailto:a")), (8, "http://bad.org/q", link.format("mailto:a")), (9, "http://bad.org/z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["row"]["page_id"]: r["verdict"] for r in url_rules.judge(pages, [("block", "bad.org/")]).collect()}
    assert got == {i: "allow" if i in (2, 7) else "block" for i in range(1, 10)}


@pytest.mark.parametrize("spread", [32, 2])
def test_nearest_codes(spark, monkeypatch, spread):
    monkeypatch.setattr(hamming, "SPREAD", spread)  # one block, then seven
    rng = random.Random(6)
    codes = [(i, rng.getrandbits(64) - (1 << 63)) for i in range(150)] + [(i, 77) for i in range(150, 190)] + [(190, None)]
    table = spark.createDataFrame(codes, "id long, code long")
    got = hamming.nearest_codes(table, table.where("id % 50 = 0"), k=5).collect()
    for q in (0, 50, 100, 150):
        code = dict(codes)[q]
        want = sorted((((c ^ code) & (2 ** 64 - 1)).bit_count(), i) for i, c in codes if c is not None and i != q)[:5]
        assert [(r["distance"], r["id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query"] == q] == want
    assert hamming.nearest_codes(table, table.limit(0)).count() == hamming.nearest_codes(table.limit(0), table).count() == 0


def test_long_vectors_are_refused(spark):
    table = spark.createDataFrame([([1.0, -1.0, 1.0],), (None,)], "v array<double>")
    assert [r[0] for r in table.select(hamming.sign_code("v")).collect()] == [5, None]
    with pytest.raises(Exception, match="more than 64 numbers"):
        spark.createDataFrame([([1.0] * 65,)], "v array<double>").select(hamming.sign_code("v")).collect()
