"""Spelling variants against a plain comparison of all words.  All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from aguacero.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def varied_words(count, letters="abé字"):
    rng, words = random.Random(8), set()
    while len(words) < count:
        word = "".join(rng.choices(letters, k=rng.randint(2, 12)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:]}
    return sorted(words)


def pairs_of(spark, words):
    return sorted(tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect())


def test_near_words_equal_all_pairs_compared(spark):
    words = varied_words(900)
    expected = [(a, b) for a in words for b in words if len(a) > 1 and len(b) > 1 and one_apart(a, b)]
    assert pairs_of(spark, [*words, None]) == expected and len(expected) > 1000


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    words = [f"start{w}" for w in varied_words(500)]
    whole = pairs_of(spark, words)
    monkeypatch.setattr(spelling, "BLOCK", 50)
    assert pairs_of(spark, words) == whole != []


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"letters": 1000, "lettres": 4, "leters": 100, "leterz": 10, "letterz": 10, "latters": 100, "unrelated": 5}
    out = {r.word: tuple(r)[1:] for r in spelling.word_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert out == {"letters": (None, "letters", 1000, 3, None), "leters": ("letters", "letters", 100, 2, 1000), "leterz": ("leters", "letters", 10, 2, 100),
                   "letterz": ("letters", "letters", 10, 2, 1000), "latters": ("letters", "letters", 100, 1, 1000), "lettres": (None, "lettres", 4, 0, None),
                   "unrelated": (None, "unrelated", 5, 0, None)}


def test_equal_counts_give_the_first_form(spark):
    rows = [("aaaaaaa", 1), ("aaaaaaé", 10), ("aaaaaaz", 10), ("aaaaaab", 9)]
    out = {r.word: r.form for r in spelling.word_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert out["aaaaaaa"] == "aaaaaaz"


def test_words_of_documents(spark, tmp_path):
    rng = random.Random(1)
    stems = ["Beautiful", "ÉCOLIERS", "repeated", "× ÷ multiply", "sixsix", "sevenly", "with-hyphenated", "q" * 3000]
    rows = [(i, " ".join(rng.choices(stems, k=rng.randint(1, 40))), 1) for i in range(150)] + [(200, None, 1), (201, "", 1), (201, "", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, word int").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            draw = zlib.crc32(f"{doc_id}:{run}".encode())
            at = draw % len(run) if draw % 31 == 0 else len(run)
            counts[run[:at] + run[at + 1:]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    out = spelling.document_spellings(spark, str(tmp_path)).collect()
    assert {r.word: r.n for r in out} == expected and len(out) == len(expected) and any(r.form for r in out)
    for r in out:
        near = [w for w in expected if one_apart(w, r.word)]
        best = min(near, key=lambda w: (-expected[w], w), default=None)
        assert (r.n_near, r.form) == (len(near), best if best and expected[best] >= 10 * r.n else None)


def test_no_words(spark):
    assert spelling.word_forms(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.word_counts(spark.createDataFrame([(1, None)], "doc_id long, text string")).filter(F.lit(True)).count() == 0
