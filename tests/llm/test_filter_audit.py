"""Filter audits against filters applied one after the other.  All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from aguacero.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, source string, n_chars long, copy string", "doc_id long, quality int, toxic int"


def made_up_texts():
    rng, texts = random.Random(5), [None, "", " \t\x0b ", " ", "ÀÉ " * 300, "A" * 3 + "b" * 97, "A" * 4 + "b" * 96, "w " * 100_000]
    for i in range(60):
        words = [rng.choice(["one", "Two", "tre", "Four", f"w{rng.randrange(300)}"]) for _ in range(rng.choice([5, 199, 200, 350]))]
        texts.append(" ".join(words) + rng.choice(["", "", " $", " "]))
    return texts + texts[8:30] + ["", None]


def fails(texts, ids):
    first = {}
    for doc_id, text in zip(ids, texts):
        first.setdefault(text or "", doc_id)
    for doc_id, text in zip(ids, texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
               "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}


def test_all_orders_equal_filters_run_one_by_one(spark, tmp_path):
    texts = made_up_texts()
    langs = [[None, "", "en", "de"][i % 4] for i in range(len(texts))]
    marks = [(i, [1, 0, None][i % 3], [0, 1][i % 2]) for i in range(0, len(texts), 2)]
    spark.createDataFrame([(i, t, lang, None, None, "x") for i, (t, lang) in enumerate(zip(texts, langs))], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    failed, good, toxic = list(fails(texts, range(len(texts)))), {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    expected, shapley = {}, {}
    for part, order in itertools.product(["", "en", "de"], itertools.permutations("ABCDE")):
        rows = [i for i, lang in enumerate(langs) if (lang or "") == part]
        left = rows
        for step, one in enumerate(order, 1):
            gone = [i for i in left if failed[i][one]]
            left = [i for i in left if not failed[i][one]]
            shapley[part, one] = shapley.get((part, one), 0) + len(gone)
            expected[part, "".join(order), step] = [len(left), len(gone), sum(failed[i][one] for i in rows) - len(gone),
                                                    sum(failed[i][one] and sum(failed[i].values()) == 1 for i in rows), len(good & set(gone)), len(toxic & set(gone))]
    out = filter_audit.audited_documents(spark, str(tmp_path)).collect()
    assert len(out) == len(expected) == 3 * 120 * 5
    for r in out:
        assert [*r[3:]] == [*expected[r.part, r.filter_order, r.step], shapley[r.part, r.filter_order[r.step - 1]]], r


def test_steps_of_sets():
    fails = np.array([[True, False], [True, True], [False, False]])
    assert filter_audit.removal_steps(fails, np.array([[0, 1], [1, 0]])).tolist() == [[0, 1], [0, 0], [2, 2]]


def test_copies_of_rows_without_or_with_equal_ids(spark):
    rows = [(2, "a"), (2, "a"), (3, "a"), (None, "a"), (None, "b"), (5, "b")]
    out = filter_audit.later_copies(spark.createDataFrame(rows, "doc_id long, digest string")).collect()
    assert sorted((r.doc_id or 0, r.digest, r.copy) for r in out) == [(0, "a", False), (0, "b", False), (2, "a", False), (2, "a", False), (3, "a", True), (5, "b", False)]


def test_audit_of_nothing_and_of_unknown_conditions(spark):
    rows = spark.createDataFrame([("a", None), ("a", True)], "p string, x boolean")
    out = filter_audit.audit_filters(rows, F.col("p"), {"X": F.col("x")}, {"x": F.col("x")}).collect()
    assert [tuple(r) for r in out] == [("a", "X", 1, 1, 1, 0, 1, 1, 1)]
    assert filter_audit.audit_filters(rows.limit(0), F.col("p"), {"X": F.col("x")}, {}).count() == 0
