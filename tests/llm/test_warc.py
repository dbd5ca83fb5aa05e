import random

from feedsmith.llm import warc
from tests.llm import rows

DATE = "2026-01-01T00:00:00Z"


def archive(payloads, packed=True):
    records = [warc.record(f"urn:page:{i}", "http://a.example/", p, None, DATE) for i, p in enumerate(payloads)]
    return [warc.gzip_member(r) if packed else r for r in records]


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    html = [rows.prose(rng, 40) for _ in range(30)] + [
        "", None, "é\r\n\r\nWARC/1.1\r\n", "same", "same", "same", "x" * 3_000_000
    ]
    pages = spark.createDataFrame(
        [(i, f"http://a.example/{i} b", h) for i, h in enumerate(html)] + [(99, None, "same")],
        "page_id long, url string, html string",
    )
    warc.write_pages(pages, str(tmp_path / "a"), DATE)
    out = {
        int(
            r.record_id.rpartition(":")[2]
        ): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect() if r.problem is None
    }
    assert len(out) == len(html) + 1
    for i, h in [*enumerate(html), (99, "same")]:
        payload = (h or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(payload), warc.digest(payload))
        assert out[i].payload == (payload if out[i].record_type == "response" else None)
    assert {i: r.refers_to for i, r in out.items() if r.refers_to} == {
        30: "urn:page:31", 33: "urn:page:99", 34: "urn:page:99", 35: "urn:page:99"
    }


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc"), (None, None, None)],
        "page_id long, url string, html string",
    )
    warc.write_pages(
        pages.selectExpr("*", "1 AS digest", "2 AS keeper"), str(tmp_path / "a"), DATE, min_revisit_bytes=3
    )
    out = warc.read_archives(spark, str(tmp_path / "a"))
    assert out.count() == 5 and [r.record_id for r in out.where("record_type = 'revisit'").collect()] == ["urn:page:3"]
    warc.write_pages(pages.limit(0), str(tmp_path / "b"), DATE)
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_salvage_goes_on_after_damage():
    payloads = [b"a" * 50, b"b\r\n\r\n" * 20, b"c" * 70, b"d", b""]
    for packed in (True, False):
        whole = archive(payloads, packed)
        assert [r["payload"] for r in warc.salvage(b"".join(whole))] == payloads
        for hurt in range(len(whole)):
            for damage in (
                lambda r: r[:-9], lambda r: r[:-10] + bytes([r[-10] ^ 1]) + r[-9:], lambda r: b"noise " + r[3:]
            ):  # deliberately corrupted
                parts = [damage(r) if i == hurt else r for i, r in enumerate(whole)]
                rows_ = list(warc.salvage(b"".join(parts)))
                kept = [r["payload"] for r in rows_ if "problem" not in r]
                assert kept == payloads[:hurt] + payloads[hurt + 1 :], (packed, hurt)
                gap = [r for r in rows_ if "problem" in r]
                assert [(g["offset"], g["length"]) for g in gap] == [(sum(map(len, parts[:hurt])), len(parts[hurt]))]
    assert list(warc.salvage(b"")) == []
    assert [r["problem"] for r in warc.salvage(b"no archive at all")] == ["no version line"]


def test_salvage_inside_members():
    payloads = [bytes(random.Random(i).choices(b"abcdefgh ", k=3000)) for i in range(5)]
    records = archive(payloads, packed=False)
    after = warc.gzip_member(archive([b"next"], packed=False)[0])

    def kept(data):
        found = list(warc.salvage(data))
        assert sum("problem" in r for r in found) == 1
        return [r["payload"] for r in found if "problem" not in r]

    for hurt in range(5):  # deliberately corrupted
        parts = [r[:1500] + r[1500:].replace(b"a", b"z") if i == hurt else r for i, r in enumerate(records)]
        assert kept(warc.gzip_member(b"".join(parts)) + after) == payloads[:hurt] + payloads[hurt + 1 :] + [b"next"]
    packed = warc.gzip_member(b"".join(records))
    cut = kept(packed[: len(packed) // 2] + after)
    assert cut == payloads[: len(cut) - 1] + [b"next"] and len(cut) >= 3
    assert kept(packed[: len(packed) // 2])[:2] == payloads[:2]
