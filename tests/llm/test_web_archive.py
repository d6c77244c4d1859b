"""Archives read back record by record, and the index against a full scan."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import defaultdict

from claimsmith.llm import web_archive
from claimsmith.llm.storage import shared_folder

SCHEMA = "page_id long, url string, html string, digest string"


def invented_pages() -> list[tuple]:
    """Made-up pages: copies of long and short ones, repeated rows, nulls, line breaks in URLs."""
    dice = random.Random(4)
    long, short = ["ä<p>" + "text " * n for n in (199, 200, 5000)], ["", None, "<p>", "x" * 999]
    pages = [(i, f"https://www.site{i % 7}.example.com/{i % 11}?q=a b\n#top", dice.choice(long + short) if i % 3 else f"{i} " * 400, "d") for i in range(400)]
    pages += [pages[1], pages[2], (500, None, long[2], None), (501, "no scheme", "y" * 1000, None), (502, "HTTP://user@Example.COM:80/Ü", "\r\n\r\n" * 300, None), (None, None, long[2], None)]
    return pages


def expected(pages: list[tuple]) -> list[tuple]:
    largest = defaultdict(int)
    payloads = [(page, (html or "").encode()) for page, _, html, _ in pages]
    for page, payload in payloads:
        if page is not None:
            largest[payload] = max(largest[payload], page)
    rows = []
    for page, payload in payloads:
        revisit = page is not None and len(payload) >= 1000 and page < largest[payload]
        rows.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest[payload] if revisit else None))
    return sorted(rows, key=str)


def test_pages_come_back_whole(spark):
    pages = invented_pages()
    archive = web_archive.write_archive(spark.createDataFrame(pages, SCHEMA), shared_folder(spark))
    assert sorted((tuple(row) for row in web_archive.payload_digests(archive).collect()), key=str) == expected(pages)
    texts = {r.page_id: r.payload.decode() for r in web_archive.read_archive(archive).collect() if r.record_type == "response"}
    assert texts.items() <= {page: html or "" for page, _, html, _ in pages}.items()


def test_index_finds_what_a_scan_finds(tmp_path):
    pages = [(i, f"http://a.example.com/{i % 9 and i}", "x", None) for i in range(150)]
    rows = sorted((web_archive._entry(url, page), "f", page, 1) for page, url, _, _ in pages)
    name, directory, offset = "index-0", [], 0
    with open(tmp_path / f"{name}.gz", "wb") as out:
        for start in range(0, len(rows), 5):
            packed = gzip.compress("\n".join("\t".join(map(str, row)) for row in rows[start : start + 5]).encode())
            directory.append(f"{rows[start][0]}\t{offset}\t{len(packed)}")
            offset += out.write(packed)
    (tmp_path / f"{name}.directory").write_text("\n".join(directory))
    index = web_archive._Index(str(tmp_path), [(rows[0][0], name)])
    for page, url, _, _ in pages:
        entry = web_archive._entry(url, page)
        assert [row[2] for row in index.between(entry, entry)] == [page]
        listed = web_archive._entry(url, None)
        assert {row[2] for row in index.between(listed, listed + "\U0010ffff")} == {p for p, u, _, _ in pages if u == url}
    assert not list(index.between("com,example,a)/none\t1", "com,example,a)/none\t1"))
    assert not list(index.between("a", "b"))


def test_captures_of_a_url(spark):
    pages = invented_pages()
    archive = web_archive.write_archive(spark.createDataFrame(pages, SCHEMA), shared_folder(spark))
    url = pages[3][1]
    wanted = spark.createDataFrame([(url, None), (pages[5][1], 5), ("http://nowhere.example/", None)], "url string, page_id long")
    found = web_archive.find_captures(wanted, archive)
    same = {page for page, other, _, _ in pages if web_archive.url_key(other) == web_archive.url_key(url)}
    assert {r.page_id for r in found.collect()} == same | {5}
    assert {r.page_id for r in web_archive.fetch_records(found, archive).collect()} == same | {5}


def test_url_keys():
    keys = {"https://www.Example.com/a?b#c": "com,example,www)/a?b", "http://u:p@a.b:8080": "b:8080,a)", "mailto:x": "mailto:x", None: "", "http:///p q": ")/p%20q"}
    assert {url: web_archive.url_key(url) for url in keys} == keys


def test_an_empty_table(spark):
    archive = web_archive.write_archive(spark.createDataFrame([], SCHEMA), shared_folder(spark))
    assert web_archive.payload_digests(archive).count() == 0
