"""Corpus operators on small tables.  All texts, pages and chat turns are made up for the tests."""

import gzip
import hashlib
import io
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aguacero.llm import (chat, decontamination, language, mixing, near_duplicates, neighbours, quality, sharding, tokens,
                          warc)
from aguacero.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, shard string, score string"


def words(seed, n, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return [("".join(rng.choices(alphabet, k=rng.randint(3, 8)))) for _ in range(n)]


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows and names that results also use."""
    long = " ".join(words(1, 30_000))
    rows = [(None, None, None, None, None, None), (1, "", "en", None, "x", "y"), (2, "  ", None, "a", "x", "y"), (3, long, "en", "a", "x", "y"),
            (4, long, "en", "a", "x", "y"), (5, "one", "en", "a", "x", "y"), (5, "one", "en", "a", "x", "y"), (None, "two", "en", "a", None, "y")]
    return spark.createDataFrame(rows, DOCS)


# -- sharding -----------------------------------------------------------------

def test_shards_have_near_equal_bytes(spark):
    docs = docs_of(spark, [" ".join(words(i, 1 + i % 50)) for i in range(800)])
    out = sharding.shard_records(docs, shards=4, slots=256)
    loads = [r.n for r in out.groupBy("shard").agg(F.sum(sharding.record_bytes(F.col("text"))).alias("n")).collect()]
    assert out.count() == 800 and len(loads) == 4 and max(loads) < 1.02 * min(loads)


def test_map_edits_move_few_slots():
    sizes = [random.Random(i).randint(1, 1000) for i in range(1000)]
    first = sharding.plan_map(sizes, 8)
    assert sharding.plan_map(sizes, 8, first) == first
    grown = sharding.plan_map(sizes, 9, first)
    moved = [s for s in range(1000) if grown[s] != first[s]]
    assert {grown[s] for s in moved} == {8} and len(moved) < 1000 / 6
    fewer = sharding.plan_map(sizes, 7, first)
    assert set(fewer) == set(range(7)) and all(fewer[s] == first[s] for s in range(1000) if first[s] < 7 and fewer[s] == first[s])


def test_map_versions_are_stored(spark, tmp_path):
    slotted = spark.range(100).select((F.col("id") % 16).cast("int").alias("virtual_slot"), F.lit(10).cast("long").alias("bytes"))
    sharding.store_map(slotted, str(tmp_path / "map"), 0, 2, 16)
    later = {r.virtual_slot: r.shard for r in sharding.store_map(slotted, str(tmp_path / "map"), 1, 3, 16).collect()}
    before = {r.virtual_slot: r.shard for r in sharding.read_map(spark, str(tmp_path / "map"), 0).collect()}
    assert {later[s] for s in later if later[s] != before[s]} == {2}


# -- mixing -------------------------------------------------------------------

def test_sources_get_their_target_weights(spark):
    docs = docs_of(spark, ["x" * 99] * 3000, "big").union(docs_of(spark, ["y" * 99] * 300, "small")).withColumn("doc_id", F.monotonically_increasing_id())
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    out = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(out["big"] - 1650) < 160 and abs(out["small"] - 1650) < 400


def test_replication_inverts_the_poisson_distribution(spark):
    table = spark.range(1).select(mixing.poisson_table(F.lit(2.5)).alias("p")).first().p
    p, total, expected = np.exp(-2.5), 0.0, []
    for k in range(20):
        total += p
        expected.append(total)
        p *= 2.5 / (k + 1)
    assert np.allclose(table[:20], expected) and table[-1] == 1


def test_mix_is_the_same_on_every_run_and_drops_unweighted_sources(spark, odd):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    one, two = (sorted(map(str, mixing.mix_sources(odd, weights).collect())) for _ in range(2))
    assert one == two and all("source='a'" in r for r in one)


# -- decontamination ----------------------------------------------------------

def test_passages_with_replaced_words_are_found(spark):
    item = words(7, 20)
    changed = item[:12]
    changed[3] = changed[8] = "zzz"
    spoiled = [w if i % 4 else "zzz" for i, w in enumerate(item)]
    texts = [" ".join(words(20 + i, 30) + middle + words(40 + i, 30)) for i, middle in enumerate([item, changed, spoiled, item[:9], []])]
    texts += [", ".join(item).upper(), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, "too short"), (4, None)], "item_id long, text string")
    docs = docs_of(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1), (0, 2), (1, 1), (1, 2), (5, 1), (5, 2)}
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()) == [2, 3, 4, 6, 7]


def test_items_that_share_a_passage_are_all_reported(spark):
    shared, one, two = words(70, 14), words(71, 14), words(72, 14)
    benchmark = spark.createDataFrame([(1, " ".join(one + shared)), (2, " ".join(shared + two)), (3, " ".join(two))], "item_id long, text string")
    docs = docs_of(spark, [" ".join(words(73, 30) + shared + words(74, 30)), " ".join(two)])
    out = {(r.doc_id, r.item_id): r.n_matches for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(out) == {(0, 1), (0, 2), (1, 2), (1, 3)} and out[1, 2] == out[1, 3]


def test_short_items_are_found_whole(spark):
    items = [words(80 + n, n) for n in (5, 6, 9, 11)]
    benchmark = spark.createDataFrame([(len(i), " ".join(i)) for i in items], "item_id long, text string")
    texts = [" ".join(words(190, 30) + i + words(191, 30)) for i in items] + [" ".join(words(192, 3) + items[1]), " ".join(items[2]), " ".join(items[3][:-1] + ["zzz"])]
    docs = docs_of(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(1, 6), (2, 9), (3, 11), (4, 6), (5, 9)}
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()) == [0, 6]


def test_some_mask_ignores_any_two_positions():
    for i in range(decontamination.WINDOW):
        for j in range(i):
            assert any(i not in mask and j not in mask for mask in decontamination.MASKS)


# -- near duplicates ----------------------------------------------------------

def test_classes_equal_brute_force(spark):
    rng, texts = random.Random(4), []
    for group in range(25):
        base = words(group, rng.randint(4, 200))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = [new if c == old else c for c in expected]
    out = near_duplicates.duplicate_classes(docs_of(spark, texts)).collect()
    assert [r.class_id for r in sorted(out, key=lambda r: r.doc_id)] == expected


def test_pairs_with_unequal_repeats_are_found(spark):
    texts = []
    for pair in range(60):
        passage, rest = words(f"p{pair}", 34), words(f"r{pair}", 66)
        texts += [" ".join(passage * 100 + rest), " ".join(passage * 2 + rest[:-9])]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.92 for a, b in zip(sets[::2], sets[1::2]))
    out = near_duplicates.duplicate_classes(docs_of(spark, texts)).collect()
    assert [r.class_id for r in sorted(out, key=lambda r: r.doc_id)] == [i - i % 2 for i in range(len(texts))]


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.random(300) + 0.1, rng.random(300) + 0.1
    text = np.repeat([0, 1], 300)
    signature = near_duplicates.prob_minhash(text, np.tile(elements, 2), np.concatenate([a, b]), 2, 4096)
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(300))
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.03


def test_mixed_buckets_are_compared_in_full(spark):
    sets = spark.createDataFrame([(i, list(range(100 * (i // 2), 100 * (i // 2) + 50)) + [10_000 + i]) for i in range(1200)], "digest long, shingles array<long>")
    members = sets.select(F.lit(1).cast("long").alias("band"), "digest", F.col("digest").alias("component"))
    pairs = {(r.a, r.b) for r in near_duplicates._compared_in_blocks(members, sets).collect()}
    assert pairs == {(i, i + 1) for i in range(0, 1200, 2)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}


def test_one_row_of_each_class_stays(spark, odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((str(r.doc_id), len(r.text or "")) for r in kept.collect()) == sorted(
        [("None", 0), ("1", 0), ("3", len(odd.filter("doc_id = 3").first().text)), ("5", 3), ("None", 3)])


# -- languages and quality ----------------------------------------------------

def test_unseen_texts_get_their_language(spark):
    of = {"aa": "abcdefgh", "bb": "abcdijkl", "cc": "éàüabcmn"}
    rows = [(" ".join(words(f"{lang}{i}", 40, letters)), lang) for lang, letters in of.items() for i in range(60)]
    model = language.fit(spark.createDataFrame(rows[::2], "text string, lang string"))
    out = language.predict(spark.createDataFrame(rows[1::2], "text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in out]) > 0.97 and all(0 <= r.lang_score <= 1 for r in out)


def test_only_known_languages_enter_the_corpus(spark):
    """Languages are made up from letters; the junk is, too."""
    of = {"aa": "abcdefgh", "bb": "abcdijkl", "cc": "éàüabcmn"}
    known = [(" ".join(words(f"{lang}{i}", 40, letters)), lang) for lang, letters in of.items() for i in range(100)]
    unknown = [(" ".join(words(f"no{i}", 40, letters)), None) for letters in ("aeopqrst", "бвгдежзи", "abcdefghijklmnopqrstuvwxyz") for i in range(10)]
    docs = spark.createDataFrame(known + unknown, "text string, lang string")
    kept = corpus_pipeline.in_known_language(spark, docs, "")
    langs = [r.lang for r in kept.collect()]
    assert kept.columns == docs.columns and None not in langs and len(langs) == len(known)


def test_copies_take_no_places_in_the_language_sample(spark):
    rows = [(" ".join(words(i, 20)), "aa") for i in range(12)]
    once = spark.createDataFrame(rows, "text string, lang string")
    often = spark.createDataFrame(rows * 10 + [("123", "aa"), (None, "aa")], "text string, lang string")
    assert np.array_equal(language.fit(often, 12).weights, language.fit(once, 12).weights)


def test_every_labelled_text_teaches_its_language(spark):
    """Leaving out one of 400 texts changes the model, whichever it is: here the one with the largest hash."""
    rows = [(" ".join(words(f"{lang}{i}", 8, letters)), lang) for lang, letters in {"aa": "abcdefgh", "bb": "abcdijkl"}.items() for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    last = docs.where("lang = 'aa'").orderBy(F.xxhash64("text").desc()).first().text
    without = language.fit(docs.where(F.col("text") != last))
    assert not np.array_equal(language.fit(docs).weights, without.weights)


def test_texts_without_letters_have_no_language(spark, odd):
    model = language.fit(odd)
    out = language.predict(odd, model).collect()
    assert len(out) == odd.count()
    assert all((r.lang_pred == "und") == (not (r.text or "").strip()) for r in out)
    assert language.predict(odd, language.fit(odd.filter("lang = 'none'"))).filter("lang_pred != 'und'").count() == 0


def test_network_learns_and_scores_long_texts_in_any_block(spark):
    rng = random.Random(2)
    texts = [" ".join(w + ("%%" if i % 2 else "") for w in words(i, rng.randint(3, 200))) for i in range(400)]
    labels = np.array([1 - i % 2 for i in range(400)], np.float32)
    net = quality.train([t.encode() for t in texts[:300]], labels[:300], 0.5)
    score = lambda some: quality.forward(net, *quality.padded(np.frombuffer("".join(some).encode(), np.uint8), np.cumsum([0, *map(len, some)])))["score"]
    assert ((score(texts[300:]) > 0.5) == labels[300:]).mean() > 0.95
    assert np.allclose(score(texts[:5]), [score([t])[0] for t in texts[:5]], atol=1e-4)


def test_network_gradients_equal_finite_differences():
    net = {k: v.astype(np.float64) for k, v in quality.new_network(np.random.default_rng(0)).items()}
    halves, per_text = quality.padded(np.frombuffer(b"some text " * 60, np.uint8), np.array([0, 400, 600]))
    labels = np.array([1.0, 0.0])
    loss = lambda: -np.log(np.abs(1 - labels - quality.forward(net, halves, per_text)["score"])).mean()
    exact = quality.gradients(net, halves, per_text, labels)
    for name, at in (("here", (3, 2)), ("before", (5, 1)), ("hidden", (2, 3)), ("embedding", (ord("e"), 1)), ("out_bias", (0,))):
        value, step = net[name][at], 1e-5
        net[name][at] = value + step
        above = loss()
        net[name][at] = value - step
        assert abs((above - loss()) / (2 * step) - exact[name][at]) < 1e-4, name
        net[name][at] = value


def test_network_learns_from_whole_texts(spark, monkeypatch):
    texts = [" ".join(words(i, 3000)) for i in range(6)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "train", lambda texts, labels, prior: texts)
    assert sorted(quality.fit(docs_of(spark, texts), labels)) == sorted(t.encode() for t in texts)
    monkeypatch.setattr(quality, "LABEL_BYTES", 10)
    assert len(quality.fit(docs_of(spark, texts), labels)) == 2


def test_steps_draw_from_all_parts_of_a_text():
    text, rng = np.arange(20_000, dtype=">u4").tobytes(), np.random.default_rng(0)
    seen = set()
    for _ in range(400):
        part = quality.drawn(text, rng)
        assert len(part) == quality.PIECES * quality.PIECE
        seen |= {int.from_bytes(part[k:k + 8], "big") >> 32 for k in range(0, len(part), quality.PIECE)}
    assert quality.drawn(text[:6000], rng) == text[:6000] and len(seen) > 1000


def test_quality_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1), (5, 0), (4, None)], "doc_id long, quality int")
    out = quality.predict(odd, quality.fit(odd, labels)).collect()
    assert len(out) == odd.count() and all(0 <= r.quality_score <= 1 for r in out)
    assert {r.quality_score for r in quality.predict(odd, None).collect()} == {0.5}


# -- tokens -------------------------------------------------------------------

def test_counts_equal_plain_longest_match():
    rng = random.Random(3)
    pieces = {"▁", "▁a", "▁ab", *("".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(60))} - {"b"}
    counter = tokens.PieceCounter(pieces)

    def plain(text):
        n = 0
        while text:
            length = next((k for k in range(len(text), 0, -1) if text[:k] in pieces), 0)
            n += 1 if length else len(text[0].encode())
            text = text[length or 1:]
        return n

    for _ in range(3000):
        word = "".join(rng.choices("abcaé字", k=rng.randint(1, 25)))
        assert counter[word] == plain("▁" + word), word


def test_token_counts_of_odd_rows(spark, odd):
    out = tokens.count_tokens(odd, ["▁", *"abcdefghij"]).collect()
    assert all(r.n_words == len((r.text or "").split()) and r.n_tokens >= r.n_words for r in out) and len(out) == odd.count()


# -- archives -----------------------------------------------------------------

PAGES = [(1, "http://a/1", "x" * 1500), (2, "http://a/2 b\n", "x" * 1500), (3, None, "x" * 1500), (4, "http://a/4", "short"), (5, "u", "short"),
         (6, "u", None), (7, "u", ""), (-8, "u", "é\r\n\r\nWARC/1.1\r\n" * 200)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    warc.normalise_archives(warc.write_archives(warc.shared_payloads(pages), f"{folder}/streams"), f"{folder}/records")
    out = {r.page_id: r for r in warc.read_archives(spark, f"{folder}/records").collect()}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), out[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (1, 2) else ("response", None))
        assert r.payload == (None if page_id in (1, 2) else payload)
    assert len(out) == len(PAGES)


def test_members_can_be_read_alone():
    parts = [b"".join(warc.record_bytes(i, "u", b"p" * i * 700_000, "00" * 20, None, "2024-01-01T00:00:00Z")) for i in range(4)]
    for source in (gzip.compress(b"".join(parts)), b"".join(map(gzip.compress, parts))):
        out = io.BytesIO()
        index = list(warc.split_members(io.BytesIO(source), out.write))
        assert [gzip.decompress(out.getvalue()[s:s + n]) for s, n, _ in index] == parts
    with pytest.raises(EOFError):
        list(warc.split_members(io.BytesIO(gzip.compress(parts[1][:-9000])), io.BytesIO().write))


# -- chat ---------------------------------------------------------------------

def test_layouts_become_the_same_turns():
    turns = [("user", "hi"), ("assistant", "yes")]
    for record in ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes", "extra": 1}]},
                   {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}], "id": 3},
                   {"prompt": "hi", "completion": "yes"}, {"instruction": "hi", "output": "yes"}, {"question": "hi", "answer": "yes"}):
        assert chat.turns_of(json.dumps(record))[1] == turns
    assert chat.turns_of(json.dumps({"system": "s", "prompt": "hi", "response": "yes"}))[1] == [("system", "s"), *turns]
    assert chat.turns_of('{"other": 1}') == chat.turns_of("no json") == chat.turns_of(None) == (None, [])


def test_formatted_texts_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "a\\n\\\\<|", None, "line\nbreak", "\\|", ""]
    rows = [(c, t, json.dumps({"role": "user" if t % 2 else "assistant", "text": text})) for c in (1, 2) for t, text in enumerate(texts)]
    rows += [(3, 0, json.dumps({"role": "odd\n<|role", "text": "x"})), (4, 0, '{"unknown": 1}')]
    formatted = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, record string")))
    assert formatted.filter(F.substring_index("formatted", "<|im_end|>", 2) != F.col("formatted")).count() == formatted.filter("false").count()
    out = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    expected = "".join(f"{'user' if t % 2 else 'assistant'}\n{text or ''}\n" for t, text in enumerate(texts))
    learned = "".join(text or "" for text in texts[::2])
    for conv in (1, 2):
        assert out[conv].turns_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert out[3].turns_sha256 == hashlib.sha256("odd\n<|role\nx\n".encode()).hexdigest() and set(out) == {1, 2, 3}


# -- neighbours ---------------------------------------------------------------

def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 16)) * 2
    rows = (centres[rng.integers(0, 30, 5000)] + rng.standard_normal((5000, 16))).astype(np.float32)
    rows[100:1500] = rows[100]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<float>")
    out = neighbours.nearest_neighbours(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    exact, hits = rows.astype(np.float64), 0
    for q in range(0, 5000, 50):
        found = [r for r in out if r.query_id == q]
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(5000), -scores)) if i != q][:20]
        assert [r.rank for r in found] == list(range(1, 21)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & set(best))
    assert hits / 2000 > 0.93


def test_unusable_vectors_take_no_part(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]),
                                (7, [1.0]), (8, [])], "vec_id long, vector array<double>")
    out = neighbours.nearest_neighbours(df, df).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in out] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 1), (2, 0)]
    assert neighbours.nearest_neighbours(df.filter("vec_id = 3"), df).count() == 0


# -- all ----------------------------------------------------------------------

def test_empty_tables_give_empty_results(spark, odd):
    none = odd.filter("doc_id = 99")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (sharding.shard_records(none), mixing.mix_sources(none), decontamination.decontaminate(none, benchmark),
                   near_duplicates.drop_near_duplicates(none), language.predict(none, language.fit(none)), tokens.count_tokens(none, ["a"])):
        assert result.count() == 0
    assert decontamination.decontaminate(odd, benchmark).count() == odd.count()


def test_odd_rows_all_get_a_shard(spark, odd):
    out = sharding.shard_records(odd, shards=3)
    assert out.count() == odd.count() and out.filter("shard is null").count() == 0 and out.columns.count("shard") == 1
