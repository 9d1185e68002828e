"""Quality scores from a byte-level convolutional network in numpy.

The bytes of a text are embedded and seen by learned filters eight bytes wide.  Each
filter's largest answer is kept in every chunk of 256 bytes; chunks overlap by half and
cover the whole text.  A hidden layer describes each chunk, and the mean over the chunks
gives one probability, so a text's length does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, stored
from aguacero.llm.text_bytes import byte_blocks

STEP, STEPS = 4, 32
HALF = STEP * STEPS
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
#: Texts learned from for each label, and the bytes that they may have together.
PER_LABEL, LABEL_BYTES = 1500, 64 << 20
#: A training step sees a longer text as so many pieces of so many bytes, drawn anew from all parts of it.
PIECES, PIECE = 12, 512
#: Training steps, the texts in each (half of either label) and the learning rate at the start.
TRAINING_STEPS, BATCH, RATE = 1000, 32, 0.004
#: Bytes handled at once; a longer text is scored in blocks of this size.
BLOCK = 1 << 20

Network = dict[str, np.ndarray]


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half chunks x bytes, zeros after each text (at least one step), and half chunks per text."""
    lengths = np.diff(offsets)
    halves = (lengths + STEP) // HALF + 1
    out = np.zeros(halves.sum() * HALF, np.uint8)
    starts = (np.cumsum(halves) - halves) * HALF
    for start, offset, length in zip(starts, offsets, lengths):
        out[start:start + length] = data[offset:offset + length]
    return out.reshape(-1, HALF), halves


def new_network(rng: np.random.Generator) -> Network:
    scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {"embedding": rng.standard_normal((256, EMBEDDING)).astype(np.float32) * np.float32(0.5),
            "before": scaled(STEP * EMBEDDING, FILTERS), "here": scaled(STEP * EMBEDDING, FILTERS),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": scaled(FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": scaled(HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}


def filter_answers(net: Network, halves: np.ndarray) -> np.ndarray:
    """Half chunks x steps x filters; a step sees its own four bytes and the four before."""
    seen = net["embedding"][halves.reshape(-1)].reshape(-1, STEP * EMBEDDING)
    answers = seen @ net["here"]
    answers[1:] += (seen @ net["before"])[:-1]
    return answers.reshape(len(halves), STEPS, FILTERS)


def probability(net: Network, mean: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(mean @ net["out"] + net["out_bias"], -30, 30)[:, 0]))


def forward(net: Network, halves: np.ndarray, per_text: np.ndarray) -> dict[str, np.ndarray]:
    """All layers; ``score`` holds a probability per text."""
    answers = filter_answers(net, halves)
    best = answers.max(axis=1)
    last = np.cumsum(per_text) - 1
    following = np.minimum(np.arange(1, len(halves) + 1), len(halves) - 1)
    following[last] = last
    pooled = np.maximum(best, best[following]) + net["filter_bias"]
    hidden = np.maximum(pooled, 0) @ net["hidden"] + net["hidden_bias"]
    mean = np.add.reduceat(np.maximum(hidden, 0), last + 1 - per_text, axis=0) / per_text[:, None]
    return {"answers": answers, "best": best, "following": following, "pooled": pooled, "hidden": hidden, "mean": mean,
            "score": probability(net, mean)}


def long_score(net: Network, data: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """What ``forward`` gives for one text, worked out in blocks so that memory does not grow with its length."""
    count, step, total = (len(data) + STEP) // HALF + 1, max(block // HALF, 1), np.zeros((1, HIDDEN))
    for start in range(0, count, step):
        end = min(start + step, count)
        # the half chunk before completes the first filter's view, the one after the last chunk
        low, high = max(start - 1, 0), min(end + 1, count)
        part = np.zeros((high - low) * HALF, np.uint8)
        seen = data[low * HALF:high * HALF]
        part[:len(seen)] = seen
        hidden = forward(net, part.reshape(-1, HALF), np.array([high - low]))["hidden"]
        total += np.maximum(hidden[start - low:end - low], 0).sum(axis=0, dtype=np.float64)
    return probability(net, total / count)


def gradients(net: Network, halves: np.ndarray, per_text: np.ndarray, labels: np.ndarray) -> Network:
    """Gradients of the mean cross entropy; only the winning step of each filter and chunk gets any."""
    x = forward(net, halves, per_text)
    error = ((x["score"] - labels) / len(labels)).astype(np.float32)[:, None]
    out = {"out": x["mean"].T @ error, "out_bias": error.sum(axis=0)}
    hidden = np.repeat(error @ net["out"].T / per_text[:, None], per_text, axis=0).astype(np.float32) * (x["hidden"] > 0)
    active = np.maximum(x["pooled"], 0)
    out |= {"hidden": active.T @ hidden, "hidden_bias": hidden.sum(axis=0)}
    pooled = (hidden @ net["hidden"].T) * (x["pooled"] > 0)
    out["filter_bias"] = pooled.sum(axis=0)
    own = x["best"] >= x["best"][x["following"]]
    half = np.where(own, np.arange(len(halves))[:, None], x["following"][:, None])
    which = np.broadcast_to(np.arange(FILTERS), half.shape)
    step = half * STEPS + x["answers"].argmax(axis=1)[half, which]
    steps = halves.reshape(-1, STEP)
    out["embedding"] = np.zeros_like(net["embedding"])
    for name, shift in (("here", 0), ("before", 1)):
        content = steps[np.maximum(step - shift, 0)]
        seen = net["embedding"][content].reshape(*step.shape, -1)
        weight = pooled * (step >= shift)
        out[name] = np.einsum("cf,cfw->wf", weight, seen, optimize=True)
        back = (weight[:, :, None] * net[name].T[None]).reshape(-1, EMBEDDING)
        for k in range(EMBEDDING):
            out["embedding"][:, k] += np.bincount(content.reshape(-1), back[:, k], 256).astype(np.float32)
    return out


def drawn(text: bytes, rng: np.random.Generator) -> bytes:
    """The text, or if it is long one piece from a random place in each of ``PIECES`` equal parts."""
    if len(text) <= PIECES * PIECE:
        return text
    edges = np.linspace(0, len(text) - PIECE, PIECES + 1).astype(np.int64)
    return b"".join(text[start:start + PIECE] for start in rng.integers(edges[:-1], edges[1:], endpoint=True))


def train(texts: list[bytes], labels: np.ndarray, prior: float, seed: int = 5) -> Network:
    """Fit a network with Adam on batches that hold both labels equally often.

    ``prior`` is the share of label 1 among all texts; the scores are shifted to it afterwards.
    """
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    first = {name: np.zeros_like(value) for name, value in net.items()}
    second = {name: np.zeros_like(value) for name, value in net.items()}
    by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, TRAINING_STEPS + 1):
        part = np.concatenate([rng.choice(rows, BATCH // 2) for rows in by_label])
        chosen = [drawn(texts[i], rng) for i in part]
        halves, per_text = padded(np.frombuffer(b"".join(chosen), np.uint8), np.cumsum([0, *map(len, chosen)]))
        rate = RATE * (1 - step / (TRAINING_STEPS + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for name, g in gradients(net, halves, per_text, labels[part]).items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.001 * (g * g - second[name])
            net[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    net["out_bias"] += np.float32(np.log(prior / (1 - prior)))
    return net


def fit(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Network | None:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` 0 or 1); None if a label has no text.

    Each label gives the ``per_label`` documents whose ids have the smallest hashes, or fewer
    if their whole texts have more than ``LABEL_BYTES``, but at least one.  The ids are chosen
    before any text is read, so only texts of the sample are shuffled.
    """
    marked = labels.filter("quality in (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id").alias("key"))
    order = Window.partitionBy("quality").orderBy("key", "doc_id")
    chosen = stored(marked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label)
                    .drop("place"), "quality_sample")
    texts = stored(docs.filter("text is not null").join(F.broadcast(chosen), "doc_id").select("quality", "key", "text")
                   .dropDuplicates(["quality", "key"]), "quality_texts")
    order = Window.partitionBy("quality").orderBy("key")
    fitting = (texts.select("quality", "key", F.octet_length("text").alias("bytes"))
               .select("quality", "key", F.sum("bytes").over(order).alias("total"), F.row_number().over(order).alias("place"))
               .filter((F.col("total") <= LABEL_BYTES) | (F.col("place") == 1)).select("quality", "key"))
    sample = texts.join(F.broadcast(fitting), ["quality", "key"]).orderBy("key", "quality").collect()
    if len({r.quality for r in sample}) < 2:
        return None
    prior = marked.agg(F.avg("quality")).first()[0]
    return train([r.text.encode() for r in sample], np.array([r.quality for r in sample], np.float32), prior)


def _scorer(net: Network | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch, "content", 4096, BLOCK):
                values = np.full(end - start, 0.5)
                if net:
                    score = long_score(net, data) if len(data) > BLOCK else forward(net, *padded(data, offsets))["score"]
                    values = score.astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, end - start), pa.array(values)],
                                                 ["row", "quality_score"])
    return score


def predict(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of label 1; a column of that name is replaced.

    Only ``text`` decides, all of it.  A null text scores as an empty one, and without a
    network every text gets 0.5.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c.lower() != "quality_score")).alias("row"),
                       F.coalesce("text", F.lit("")).alias("content"))
    out = rows.mapInArrow(_scorer(net), f"row {rows.schema['row'].dataType.simpleString()}, quality_score double")
    return out.select("row.*", "quality_score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = corpus_table(spark, tables, "labels").filter(~held_out)
    scored = predict(docs, fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
