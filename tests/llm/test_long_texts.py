"""Long texts and many languages: the same results in bounded memory."""

import tracemalloc

import numpy as np

from aguacero.llm import language, quality


def test_blocks_of_a_long_text_give_its_score():
    rng = np.random.default_rng(1)
    net = quality.new_network(rng)
    for size in (0, 1, 127, 128, 5000, 5120, 77_777):
        data = rng.integers(1, 256, size).astype(np.uint8)
        whole = quality.forward(net, *quality.padded(data, np.array([0, size])))["score"]
        for block in (1, 256, 1024, 1 << 20):
            assert np.allclose(quality.long_score(net, data, block), whole, atol=1e-6)


def test_memory_of_a_long_text_is_bounded():
    rng = np.random.default_rng(2)
    net, data = quality.new_network(rng), rng.integers(1, 256, 24 << 20).astype(np.uint8)
    for work in (lambda: quality.long_score(net, data), lambda: language.presence(data, np.array([0, len(data)]))):
        tracemalloc.start()
        work()
        assert tracemalloc.get_traced_memory()[1] < 250 << 20
        tracemalloc.stop()


def test_segments_keep_texts_apart(monkeypatch):
    data = np.frombuffer(b"abcdefghijklmnop" * 5, np.uint8)
    offsets = np.array([0, 0, 7, 30, 30, 31, 80, 80])
    whole = language.presence(data, offsets)
    monkeypatch.setattr(language, "SEGMENT", 9)
    assert (language.presence(data, offsets) == whole).all()
    assert whole[0].sum() == 0 and whole[1].sum() == 7 + 6 + 5 + 4


def test_landmarks_are_shared_among_many_languages(spark, monkeypatch):
    # made-up languages, each with an alphabet of its own
    monkeypatch.setattr(language, "ALL_LANDMARKS", 24)
    rng = np.random.default_rng(3)
    text = lambda k: " ".join("".join(chr(0x4E00 + 20 * k + c) for c in rng.integers(0, 20, 4)) for _ in range(30))
    rows = [(text(k), f"l{k}") for k in range(12) for _ in range(6)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    unseen = spark.createDataFrame([(text(k), f"l{k}") for k in range(12)], "text string, lang string")
    assert language.predict(unseen, model).where("lang <> lang_pred").isEmpty()
