"""Archives and URL rules: round trips, damage and odd pages."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest

from harborcast.llm import url_filter, warc
from harborcast.llm.elias_fano import Sequence, pack
from harborcast.llm.suffix_array import suffix_array


class Bytes:
    def __init__(self, data: bytes) -> None:
        self.data = data

    def read_at(self, n: int, at: int) -> bytes:
        return self.data[at:at + n]


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("span", [3000, 7777, 10 ** 9])
def test_salvage_recovers_all_whole_records(plain, span):
    # Deliberately damaged archives.
    records = []
    for i in range(40):
        payload = random.Random(i).randbytes(3000)
        record = warc._record(str(i), "u", payload, hashlib.sha256(payload).hexdigest(), None, "d")
        member = zlib.compressobj(1, zlib.DEFLATED, 31)
        records.append(record if plain else member.compress(record) + member.flush())
    starts = np.cumsum([0, *map(len, records)])
    data = bytearray(b"".join(records))
    for i in (0, 7, 8, 39):
        data[starts[i] + 1500] ^= 255
    found = [x for at in range(0, len(data), span) for x in warc.salvage(Bytes(bytes(data)), len(data), at, at + span)]
    assert [x[3]["warc-record-id"] for x in found if x[3]] == [f"<urn:page:{i}>" for i in range(40) if i not in (0, 7, 8, 39)]
    assert [x[:2] for x in found if x[2]] == [(0, starts[1]), (starts[7], starts[9] - starts[7]), (starts[39], len(data) - starts[39])]


def test_archives_round_trip(spark, workdir):
    pages = [(1, None, None), (2, "http://a/\r\nb", ""), (3, "u", "é" * 60), (4, "u", "é" * 60), (5, "u", "short"), (6, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {int(r.record_id): (r.record_type, r.refers_to, r.payload) for r in
           warc.read_archives(warc.write_archives(warc.with_references(table), workdir)).collect()}
    assert got.pop(4) == ("revisit", "3", None)
    assert got == {i: ("response", None, (html or "").encode()) for i, _, html in pages if i != 4}


def test_archived_pages(spark, workdir):
    """Final columns against a plain restatement, with repeated rows and payloads of either side of the limit."""
    draw = random.Random(8)
    texts = [None, "", "short", "x" * 99, "x" * 100, "é" * 50, "y" * 5000]
    pages = [(i, f"u{i}", draw.choice(texts)) for i in range(60)] + [(0, "u", "z" * 200)] * 2 + [(70, "u", "z" * 200)] * 2
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    first, want = {}, []
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        data = (html or "").encode()
        source = first.setdefault(data, i) if len(data) >= 100 else i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if source == i else "revisit", None if source == i else source))
    got = [tuple(r) for r in warc.archived_pages(spark, workdir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_ordinary_archives(spark, workdir):
    """Records as crawlers write them: HTTP headers before the payload, digests of other kinds or none."""
    http, body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n", b"<p>made up</p>"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(kind, block, **more):
        lines = [f"{k.replace('_', '-')}: {v}" for k, v in {"WARC_Type": kind, "Content_Type": "application/http; msgtype=response", **more}.items()]
        return ("\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"

    data = b"".join([record("response", http + body, WARC_Payload_Digest="sha256:" + hashlib.sha256(body).hexdigest()),
                     record("response", http + body, WARC_Payload_Digest=f"sha1:{sha1}"), record("revisit", http),
                     record("revisit", http, WARC_Payload_Digest=f"sha1:{sha1}"), record("response", http + body, WARC_Payload_Digest="sha1:AAAA")])
    with open(f"{workdir}/a.warc", "wb") as f:
        f.write(data)
    rows = warc.read_archives(spark.createDataFrame([(f"{workdir}/a.warc", len(data))], "path string, bytes long")).orderBy("offset").collect()
    digest = hashlib.sha256(body).hexdigest()
    assert [(r.problem, r.record_type, r.payload_digest, r.payload) for r in rows] == [
        (None, "response", digest, body), (None, "response", digest, body), (None, "revisit", None, None),
        (None, "revisit", f"sha1:{sha1}", None), ("wrong digest", None, None, None)]


def test_url_rules_on_random_hosts(spark):
    draw = random.Random(2)
    urls = ["x://" + ".".join(draw.choices(["example", "org", "com", "a", ""], k=draw.randrange(1, 5))) + draw.choice(["", "/", "/es/", "/en/12", "/de/x?y"])
            for _ in range(300)] + ["http://" + "a." * 60_000 + "com/de/"]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.RULES).collect()}
    for i, url in enumerate(urls):
        host, slash, path = url.split("://")[1].partition("?")[0].partition("/")
        fits = [(rule, verdict) for rule, verdict in url_filter.RULES
                if f".{host}".endswith("." + rule.partition("/")[0]) and (slash + path).startswith("/" + rule.partition("/")[2])]
        assert got[i] == max(fits, key=lambda r: len(r[0]), default=(None, "allow"))


def test_url_rules(spark):
    urls = ["http://WWW.Example.org/es/1?x", "http://example.org/e", "https://notexample.org/es/", "a.com/de/", None, "x://b.com/de/#f"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, url_filter.RULES).collect()}
    assert got == {0: ("www.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/e", "org/", "allow"),
                   2: ("notexample.org", "/es/", "org/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("b.com", "/de/", "com/de/", "block")}


def test_suffix_array_sorts_suffixes():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randint(0, draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 14))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (1, 10 ** 12), (1000, 1500), (3000, 10 ** 15)])
def test_elias_fano_finds_members_only(n, top):
    draw = np.random.default_rng(n)
    values = np.unique(draw.integers(0, top, n).astype(np.uint64))
    place = {int(v): i for i, v in enumerate(values)}
    asked = np.concatenate((values, draw.integers(0, 2 * top, 500).astype(np.uint64)))
    assert Sequence(np.concatenate(pack(values))).find(asked).tolist() == [place.get(int(v), -1) for v in asked]
