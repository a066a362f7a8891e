"""Archives: round trip, and recovery from damage. The damage is made for the tests."""

import gzip

from lakeshore.llm.warc import member, payload_digest, read_archives, record, salvage, write_archives
from lakeshore.session import new_workspace

DATE = "2024-01-01T00:00:00Z"
PAGES = [record(i, f"http://h/{i}", f"page {i} ".encode() * 50, DATE) for i in range(6)]


def ids(data):
    return [f.reason or f.headers["warc-record-id"][-2] for f in salvage(data)]


def test_whole_archives_have_no_gaps():
    assert ids(b"".join(PAGES)) == ids(b"".join(map(member, PAGES))) == list("012345")
    assert ids(gzip.compress(b"".join(PAGES))) == list("012345")  # one member for all
    assert ids(b"") == []


def test_long_records_end_with_an_empty_member():
    long = record(1, None, b"x" * (1 << 24), DATE)
    out = member(long)
    assert out[-1] == 0 and gzip.decompress(out) == long and ids(out + member(PAGES[2])) == ["1", "2"]


def test_damage_is_passed_over_and_reported():
    for make in (lambda r: r, member):
        parts = [make(r) for r in PAGES]
        broken = bytearray(parts[2])
        broken[len(broken) // 2] ^= 0xFF
        data = b"".join([*parts[:2], bytes(broken), b"\0noise\x1f\x8b\x08WARC/1.1\r\n\r\n", *parts[3:5], parts[5][:-9]])
        found = list(salvage(data))
        assert [f.headers["warc-record-id"][-2] for f in found if not f.reason] == list("0134")
        gaps = [(f.position, f.length) for f in found if f.reason]
        start = len(parts[0]) + len(parts[1])
        assert gaps == [(start, data.index(parts[3]) - start), (len(data) - len(parts[5]) + 9, len(parts[5]) - 9)]
        assert sum(f.length for f in found) == len(data)


def test_pages_round_trip(spark):
    rows = [(5, "http://a b\r\n", "same"), (2, None, "same"), (9, "u", "same"), (3, "u", None), (4, "u", ""),
            (7, "u", "été WARC/1.1\r\n"), (None, "u", "same")]
    path = new_workspace(spark, "archives")
    write_archives(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string"), path)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 2), 3: ("response", None), 4: ("revisit", 3),
        7: ("response", None), None: ("response", None)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), payload_digest(payload))
    assert bytes(found[7].payload).decode() == rows[5][2]


def test_a_page_crawled_twice_keeps_both_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "old"), (5, "u", "old"), (5, "u", "new")], "page_id long, url string, html string")
    path = new_workspace(spark, "archives")
    write_archives(pages, path)
    found = sorted((r.page_id, r.record_type, r.payload_digest) for r in read_archives(spark, path).collect())
    assert found == [(1, "response", payload_digest(b"old")), (5, "response", payload_digest(b"new")),
                     (5, "revisit", payload_digest(b"old"))]
