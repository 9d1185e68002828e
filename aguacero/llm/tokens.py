"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  Every node knows where matching goes on when no longer piece
fits (its failure link), and how many tokens are settled by going there.  A word is then
counted in one pass over its characters, without going back and without building pieces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task remembers before it starts over.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Tokens of a word, by word.  Asking for a new word counts and remembers it.

    A character that no piece covers costs its UTF-8 bytes, as with byte fallback.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][char]
            cost[node] = 1
        for char, node in self.next[0].items():
            cost[node] = cost[node] or len(char.encode())
        self.failure, self.settled = [0] * len(cost), [0] * len(cost)
        nodes = deque(self.next[0].values())
        for node in nodes:
            self.settled[node] = cost[node]
        while nodes:
            node = nodes.popleft()
            for char, child in self.next[node].items():
                if cost[child]:
                    self.settled[child] = cost[child]
                else:
                    self.failure[child], tokens = self.step(self.failure[node], char)
                    self.settled[child] = self.settled[node] + tokens
                nodes.append(child)

    def step(self, node: int, char: str) -> tuple[int, int]:
        """The node after ``char``, and the tokens settled on the way."""
        tokens = 0
        while char not in self.next[node]:
            if not node:
                return 0, tokens + len(char.encode("utf-8", "surrogatepass"))
            tokens += self.settled[node]
            node = self.failure[node]
        return self.next[node][char], tokens

    def __missing__(self, word: str) -> int:
        node = total = 0
        for char in WORD_START + word:
            child = self.next[node].get(char)
            if child is None:
                child, tokens = self.step(node, char)
                total += tokens
            node = child
        while node:
            total += self.settled[node]
            node = self.failure[node]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = total
        return total


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file; control, unknown and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def _counting(counter: PieceCounter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("content"):
                parts = text.as_py().split()
                words.append(len(parts))
                tokens.append(sum(map(counter.__getitem__, parts)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["row", "n_words", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """``docs`` with ``n_words`` (runs between white space) and ``n_tokens``; columns of those names are replaced.

    A null text has none of either.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c.lower() not in ("n_words", "n_tokens"))).alias("row"),
                       F.coalesce("text", F.lit("")).alias("content"))
    out = rows.mapInArrow(_counting(PieceCounter(pieces)),
                          f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_tokens long")
    return out.select("row.*", "n_words", "n_tokens")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document.  ``vocabulary`` defaults to the 32k model in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = corpus_table(spark, tables, "documents")
    return count_tokens(docs.select("doc_id", "source", "lang", "text"), sentencepiece_vocabulary(path)).drop("text")
