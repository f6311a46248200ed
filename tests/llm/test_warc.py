import base64
import gzip
import hashlib
import os
import random
from collections import Counter

from emporium.llm import warc

PAGES = "page_id long, url string, html string"


def round_trip(spark, rows, folder, **options):
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder, **options)
    return warc.read_archives(spark, folder).collect()


def number(record_id):
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def test_pages_survive_and_equal_payloads_are_stored_once(spark, tmp_path):
    rng = random.Random(1)
    payloads = ["", None, "<p>é</p>", "x" * 100_000, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "\r\n\r\n", "\r\n\r\nWARC/1.0\r\n"]
    rows = [(i, rng.choice([None, "http://a/\r\nX: 1", "http://b"]), rng.choice(payloads)) for i in range(60)]
    rows += [rows[0], (None, None, None), (None, "http://c", "only here"), (-5, "http://d", payloads[2])]
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = Counter()
    for page, _, html in rows:
        raw, stored = (html or "").encode(), page is None or first[html or ""] == page
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want[page, len(raw), digest, "response" if stored else "revisit", None if stored else first[html or ""], raw if stored else b""] += 1
    got = Counter()
    for r in round_trip(spark, rows, str(tmp_path / "archives")):
        assert r["problem"] is None
        head = r["headers"]
        got[number(head["warc-record-id"]), r["payload_bytes"], r["payload_digest"], head["warc-type"], number(head.get("warc-refers-to")), bytes(r["payload"])] += 1
    assert got == want


def test_small_payloads_are_all_stored(spark, tmp_path):
    records = round_trip(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], str(tmp_path / "archives"), min_bytes=3)
    assert Counter(r["headers"]["warc-type"] for r in records) == {"response": 3, "revisit": 1}


def archive(spark, folder):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"<p>page {i}</p>" * 20) for i in range(6)], PAGES).coalesce(1)
    warc.write_archives(pages, folder)
    return b"".join(open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if name.startswith("part-"))


def test_damaged_archives_lose_only_the_damaged_records(spark, tmp_path):
    data = archive(spark, str(tmp_path / "archives"))
    records = list(warc.salvage(data))
    assert len(records) == 6 and all(r.problem is None for r in records)
    starts = [r.offset for r in records] + [len(data)]
    ids = [number(r.headers["warc-record-id"]) for r in records]
    members = [gzip.compress(data[a:b]) for a, b in zip(starts, starts[1:])]
    # Deliberately corrupted: a flipped payload byte, a cut record, junk between records.
    flipped = bytearray(data)
    flipped[starts[2] - 10] ^= 1
    cut = data[: starts[3] + 40] + data[starts[4] :]
    junk = data[: starts[5]] + b"WARC/1.1\r\njunk" + data[starts[5] :]
    member = bytearray(members[2])
    member[len(member) // 2] ^= 255
    for damaged, lost, expected in [
        (bytes(flipped), {1}, 5),
        (cut, {3}, 5),
        (junk, set(), 6),
        (b"".join([*members[:2], bytes(member), *members[3:]]), {2}, 5),
        (members[0] + data[starts[1] : starts[2]] + members[2][:-9], {2, 3, 4, 5}, 2),
    ]:
        found = list(warc.salvage(damaged))
        sound = [r for r in found if r.problem is None]
        assert len(sound) == expected
        assert {number(r.headers["warc-record-id"]) for r in sound} == {ids[i] for i in range(6) if i not in lost}
        assert any(r.problem for r in found)
        assert sum(r.length for r in found) == len(damaged)
        assert [r.offset for r in found] == [sum(x.length for x in found[:i]) for i in range(len(found))]


def test_members_of_several_records(spark, tmp_path):
    data = archive(spark, str(tmp_path / "archives"))
    records = list(warc.salvage(data))
    starts = [r.offset for r in records] + [len(data)]
    payloads = [r.payload for r in records]
    whole = gzip.compress(data)
    assert [(r.payload, r.problem, r.offset, r.length) for r in warc.salvage(whole)] == [(p, None, 0, len(whole)) for p in payloads]
    two = gzip.compress(data[: starts[2]]) + gzip.compress(data[starts[2] :])
    assert [(r.payload, r.problem) for r in warc.salvage(two)] == [(p, None) for p in payloads]
    # Deliberately corrupted: junk between the records of a member, and a member that is cut in its last record.
    junk = list(warc.salvage(gzip.compress(data[: starts[3]] + b"junk" + data[starts[3] :])))
    assert [r.payload for r in junk if r.problem is None] == payloads
    assert [r.problem for r in junk if r.problem] == ["no version line"]
    stored = gzip.compress(data, 0)
    cut = list(warc.salvage(stored[: len(stored) - 100]))
    assert [r.payload for r in cut if r.problem is None] == payloads[:5]
    assert [r.problem for r in cut if r.problem] == ["member without end"]


def test_empty_input(spark, tmp_path):
    assert list(warc.salvage(b"")) == []
    assert round_trip(spark, [], str(tmp_path / "archives")) == []


def test_only_pages_whose_payload_occurs_again_are_shuffled(spark):
    # Pages made up for the test: every tenth repeats the payload of the page before it.
    pages = spark.range(2000).selectExpr("id AS page_id", "'u' AS url", "concat('<p>', if(id % 10 = 9, id - 1, id)) AS html")
    marked = warc.with_revisits(pages)
    rows = {r["page_id"]: r["refers_to"] for r in marked.collect()}
    assert rows == {i: i - 1 if i % 10 == 9 else None for i in range(2000)}
    once = marked.where("refers_to IS NULL").select("html").distinct().count()
    assert once == 1800
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")
