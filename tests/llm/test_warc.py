"""Archives: exact round trips, and ranges that cut records anywhere."""

import base64
import gzip
import hashlib
import io
import random

from biotally.llm import warc
from biotally.llm.warc import RangeReader, parse_record, read_archives, record, write_archives


def test_round_trip_of_odd_rows(spark, scratch):
    rng = random.Random(1)
    rows = [(i, f"http://a.example/{i}", rng.choice([None, "", "same", "é" * i, f"page {i} " * 40])) for i in range(200)]
    rows += [(500, None, "x" * 3_000_000), (None, "http://b.example/\r\n", "same"), (7, "http://a.example/7", rows[7][2]),
             (7, "http://a.example/7", "another text of a repeated id"), (3, "http://a.example/3", "same")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    archives = write_archives(pages, scratch)
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html in rows:
        data, keeper = (html or "").encode(), largest[html or ""]
        revisit = page_id is not None and page_id < keeper
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                     keeper if revisit else None, None if revisit else data))
    for size in (700, 1 << 26):
        got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
                None if r["payload"] is None else bytes(r["payload"])) for r in read_archives(spark, archives, size).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert read_archives(spark, write_archives(pages.limit(0), scratch)).count() == 0


class Counted(io.BytesIO):
    """A file that counts the bytes read from it."""

    total = 0

    def read(self, size=-1):
        data = super().read(size)
        self.total += len(data)
        return data


def found_in(data, size):
    """Page ids found by ranges of a size, bytes reported as damaged, and bytes read."""
    source, pages, damaged = Counted(data), [], 0
    for start in range(0, len(data), size):
        for content, packed in RangeReader(source, start, min(len(data), start + size)).records():
            pages += [parse_record(content)["page_id"]] if content is not None else []
            damaged += packed if content is None else 0
    return pages, damaged, source.total


def archive(n, seed=2):
    rng = random.Random(seed)
    payloads = [rng.randbytes(rng.randrange(400)) + warc.MAGIC * rng.randrange(3) for _ in range(n)]
    payloads[n // 2] = gzip.compress(b"WARC/1.0 in a payload")  # a compressed text that only looks like a record
    return [record(i, "u", p, "", len(p), None) for i, p in enumerate(payloads)]


def test_each_record_has_one_owner(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 64)
    data = b"".join(archive(40))
    for size in (50, 333, 5000):
        assert found_in(data, size)[:2] == (list(range(40)), 0)


def test_damage_costs_only_damaged_records(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1024)
    records = archive(400)
    whole = b"".join(records)
    broken = bytearray(whole)
    at = sum(map(len, records[:300]))
    broken[at + 250:at + 260] = bytes(10)  # damaged on purpose
    for size in (3000, 20_000, len(whole)):
        pages, damaged, read = found_in(bytes(broken), size)
        assert pages == [i for i in range(400) if i != 300] and 0 < damaged <= len(records[300]) and read < 2 * len(whole)
        assert found_in(whole[:-10], size)[0] == list(range(399))
        assert found_in(b"junk" + whole[at - 30:], size)[0][-100:] == list(range(300, 400))


def test_damage_is_reported(spark, scratch):
    records = archive(30)
    data = b"".join(records[:10]) + records[10][:-40] + b"".join(records[11:])
    with open(f"{scratch}/a.warc.gz", "wb") as out:
        out.write(data)
    archives = spark.createDataFrame([(f"{scratch}/a.warc.gz", len(data))], "path string, length long")
    got = read_archives(spark, archives, report_damage=True).collect()
    assert sorted(r["page_id"] for r in got if r["record_type"] == "response") == [i for i in range(30) if i != 10]
    assert [r["payload_bytes"] for r in got if r["record_type"] == "damaged"] == [len(records[10]) - 40]
    assert read_archives(spark, archives).count() == 29
