"""Scripts without blanks, mixed chat records, foreign archives and template pages.  All texts are made up for the tests."""

import gzip
import json
import random

import pytest

from aguacero.llm import chat, decontamination, language, near_duplicates, warc

DOCS = "doc_id long, text string, lang string, source string"


def characters(seed, n, first=0x4E00, count=3000):
    rng = random.Random(seed)
    return "".join(chr(first + rng.randrange(count)) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("first, count", [(0x4E00, 3000), (0x0E01, 40)])
def test_passages_and_copies_in_scripts_without_blanks(spark, first, count):
    of = lambda seed, n: characters(seed, n, first, count)
    item = "，".join(of(i, 50) for i in range(4))
    docs = docs_of(spark, [of(10, 80) + item + of(11, 80), of(12, 200), of(13, 99) + item[:30] + "x" + item[31:60]])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(docs, benchmark).collect()} == {0, 2}
    text = of(20, 200)
    out = near_duplicates.duplicate_classes(docs_of(spark, [text, text[:100] + "x" + text[101:], of(21, 200)])).collect()
    assert [r.class_id for r in sorted(out, key=lambda r: r.doc_id)] == [0, 0, 2]


@pytest.mark.parametrize("block", [32, 512])
def test_template_pages_are_grouped_exactly(spark, monkeypatch, block):
    """Pages share three quarters of their words; some pairs share more and are near duplicates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    template, texts = [word() for _ in range(150)], []
    for page in range(220):
        own = [word() for _ in range(50)]
        texts.append(template + own)
        if page % 10 == 0:
            texts.append(template + own[:-5] + [word() for _ in range(5)])
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                expected[b] = min(expected[b], expected[a])
    out = near_duplicates.duplicate_classes(docs_of(spark, [" ".join(t) for t in texts])).collect()
    assert [r.class_id for r in sorted(out, key=lambda r: r.doc_id)] == expected and len(set(expected)) == 220


def test_similar_texts_share_a_rare_bucket(spark):
    rng = random.Random(9)
    sets = [(i, rng.sample(range(60), rng.randint(5, 40))) for i in range(80)]
    sets += [(100 + i, (s + [1000 + i])[1:] if len(s) > 10 else s + [1000 + i]) for i, s in sets]
    frame = spark.createDataFrame(sets, "digest long, shingles array<long>")
    members = frame.selectExpr("0L AS band", "digest", "digest AS component")
    met = {}
    for r in near_duplicates.rare_buckets(members, frame).collect():
        met.setdefault(r.band, set()).add(r.digest)
    similar = [(a, b) for a, x in sets for b, y in sets if a < b and len(set(x) & set(y)) >= 0.8 * len(set(x) | set(y))]
    assert len(similar) > 50 and all(any({a, b} <= group for group in met.values()) for a, b in similar)


def test_marks_and_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("abc abd", "aa"), ("xyz xzz", "bb"), ("❤️", None), ("1️⃣", None), ("", None), (None, None)], "text string, lang string")
    out = language.predict(docs, language.fit(docs)).collect()
    assert [r.lang_pred == "und" for r in out] == [False, False, True, True, True, True]


def test_mixed_chat_records():
    turns = [("user", "hi"), ("assistant", "yes")]
    messages = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]
    assert chat.turns_of(json.dumps({"prompt": "hi", "messages": messages})) == ("messages", turns)
    assert chat.turns_of(json.dumps({"prompt": "hi", "completion": "yes", "question": "x"})) == ("prompt", turns)
    parts = [{"role": "user", "content": [{"type": "text", "text": "hi"}, {"type": "image_url", "image_url": {"url": "x"}}]}, messages[1]]
    assert chat.turns_of(json.dumps({"messages": parts})) == ("messages", turns)
    tool = [messages[0], {"role": "assistant", "tool_calls": [{"id": "1"}]}, {"role": "tool", "content": "5"}, messages[1]]
    assert chat.turns_of(json.dumps({"messages": tool})) == ("messages", [turns[0], ("assistant", None), ("tool", "5"), turns[1]])


def test_unknown_records_can_be_kept_aside(spark):
    rows = spark.createDataFrame([(1, 0, '{"prompt": "a", "completion": "b"}'), (2, 0, '{"odd": 1}'), (3, 0, None)], "conv_id long, turn long, record string")
    turns = chat.canonical_turns(rows)
    assert chat.format_turns(turns).count() == 2
    assert sorted(tuple(r) for r in chat.unknown_records(turns).collect()) == [(2, 0, '{"odd": 1}'), (3, 0, None)]


def test_no_pages_give_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    hello = "aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d"
    parts = [record("warcinfo", b"software: made-up\r\n", "WARC-Record-ID: <urn:uuid:00000000-0000-4000-8000-000000000001>", "Content-Type: application/warc-fields"),
             record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Record-ID: <made-up>", "Content-Type: application/http; msgtype=request"),
             record("response", b"HTTP/1.1 200 OK\r\n\r\nhello", "WARC-Target-URI: http://a/", http),
             record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\nhello", f"WARC-Payload-Digest: sha1:{hello}", http),
             record("metadata", b"")]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(parts)))
    archives = spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz",)], "archive string")
    warc.normalise_archives(archives, f"file://{tmp_path}/records")
    out = [(r.record_type, r.page_id, r.payload_bytes, r.payload_digest == hello, r.url) for r in warc.read_archives(spark, f"file://{tmp_path}/records").collect()]
    assert out == [("warcinfo", None, 19, False, None), ("request", None, 0, False, None), ("response", None, 5, True, "http://a/"),
                   ("response", None, 5, True, None), ("metadata", None, 0, False, None)]
