"""Chat formatting: records of many layouts into marked turns with a loss mask.

A record's nested field paths are hashed to a fingerprint, which selects a declarative
mapping to turns of role and text: the one that uses most of the fields there are.  Turns are written between control strings; the same
strings inside a text are escaped, so the text can be read back exactly.  Every turn is a
row of its own, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Names other data sets use for the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Turn(NamedTuple):
    """Where a turn's text lies, and its role: a field path if it starts with a dot, else the role itself."""
    role: str
    text: str


class Layout(NamedTuple):
    name: str
    turns: tuple[Turn, ...]
    each: str = ""  # the list whose items hold the turns, if any
    optional: frozenset[str] = frozenset()


LAYOUTS = (
    Layout("turn", (Turn(".role", ".text"),)),
    Layout("messages", (Turn(".role", ".content"),), "messages", frozenset({".content"})),
    Layout("conversations", (Turn(".from", ".value"),), "conversations", frozenset({".value"})),
    Layout("prompt", (Turn("system", ".system"), Turn("user", ".prompt"), Turn("assistant", ".completion")), "", frozenset({".system"})),
    Layout("response", (Turn("system", ".system"), Turn("user", ".prompt"), Turn("assistant", ".response")), "", frozenset({".system"})),
    Layout("instruction", (Turn("system", ".system"), Turn("user", ".instruction"), Turn("user", ".input"), Turn("assistant", ".output")),
           "", frozenset({".system", ".input"})),
    Layout("question", (Turn("user", ".question"), Turn("assistant", ".answer"))),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all leaves; items of a list share one path."""
    if isinstance(value, dict):
        yield from chain.from_iterable(field_paths(v, f"{path}.{k}") for k, v in value.items())
    elif isinstance(value, list):
        yield from chain.from_iterable(field_paths(v, f"{path}[]") for v in value)
    else:
        yield path


def _layout_paths(layout: Layout, needed: bool = False) -> frozenset[str]:
    prefix = f".{layout.each}[]" if layout.each else ""
    return frozenset(prefix + p for turn in layout.turns for p in turn if p.startswith(".") and not (needed and p in layout.optional))


KNOWN = frozenset().union(*map(_layout_paths, LAYOUTS))


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of the set of paths that any layout knows; other fields don't matter."""
    return hashlib.sha1("\n".join(sorted(set(paths) & KNOWN)).encode()).hexdigest()


def most_specific(paths: frozenset[str]) -> Layout | None:
    """The layout that uses most of the paths, of those whose needed ones are all there; lists go before single fields."""
    fitting = [layout for layout in LAYOUTS if _layout_paths(layout, needed=True) <= paths]
    return max(fitting, key=lambda layout: (bool(layout.each), len(_layout_paths(layout) & paths)), default=None)


#: Layouts by fingerprint, filled as records come: they may mix fields of several layouts.
MAPPINGS: dict[str, Layout | None] = {}


def layout_of(value: dict) -> Layout | None:
    paths = KNOWN.intersection(field_paths(value))
    key = fingerprint(paths)
    if key not in MAPPINGS:
        MAPPINGS[key] = most_specific(paths)
    return MAPPINGS[key]


def _text(value: object) -> str | None:
    """Text as it is; the texts of a list of content parts, one a line; anything else as JSON."""
    if isinstance(value, list) and value and all(isinstance(part, dict) and "type" in part for part in value):
        return "\n".join(part["text"] for part in value if isinstance(part.get("text"), str))
    return value if isinstance(value, str) or value is None else json.dumps(value, ensure_ascii=False)


def turns_of(record: str | None) -> tuple[str | None, list[tuple[str | None, str | None]]]:
    """Layout name and turns of a JSON record; no layout and no turns if it has no known one.

    A message without text, such as a call of a tool, is a turn with a null text.
    """
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None, []
    layout = layout_of(value) if isinstance(value, dict) else None
    if not layout:
        return None, []
    found = []
    for item in filter(lambda item: isinstance(item, dict), value[layout.each]) if layout.each else [value]:
        for turn in layout.turns:
            if layout.each or turn.text[1:] in item:
                role = _text(item.get(turn.role[1:])) if turn.role.startswith(".") else turn.role
                found.append((ROLES.get(role, role), _text(item.get(turn.text[1:]))))
    return layout.name, found


def _to_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, turn, record in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "record"))):
            layout, turns = turns_of(record)
            rows += [(conv, turn, k, layout, role, text) for k, (role, text) in enumerate(turns)] or [(conv, turn, 0, None, None, record)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()))],
            ["conv_id", "turn", "item", "layout", "role", "text"]) if rows else pa.RecordBatch.from_pylist(
                [], pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("item", pa.int32()), ("layout", pa.string()), ("role", pa.string()), ("text", pa.string())]))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turn, item, layout, role, text`` from rows ``conv_id, turn, record`` with JSON records.

    A record may hold one turn of a conversation or many, which ``item`` numbers.  One
    whose layout is unknown, or that is no JSON object, stays as a row with a null layout
    and the record as its text.
    """
    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("record").cast("string")).mapInArrow(
        _to_turns, "conv_id long, turn long, item int, layout string, role string, text string")


def unknown_records(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, record`` of the records that :func:`format_turns` leaves out, to be kept aside."""
    return turns.filter("layout is null").select("conv_id", "turn", F.col("text").alias("record"))


def escaped(text: Column) -> Column:
    """Without any control string; line breaks stay."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """The text before escaping; ``\\\\n`` only occurs in roles."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` of known layouts with ``formatted``, ``loss_start`` and ``loss_chars``.

    A conversation's formatted text is that of its turns in order of ``turn`` and ``item``.
    The loss mask covers an assistant's text, as characters from ``loss_start``.  Null
    roles and texts are written as empty ones.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    return turns.filter("layout is not null").withColumns({
        "formatted": F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n")),
        "loss_start": F.length(role) + len(START) + 1,
        "loss_chars": F.when(F.col("role") == "assistant", F.length(text)).otherwise(0)})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    row_of = lambda s: dict(zip(names, (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])))
    kinds = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    state = None
    for batch in batches:
        done = []
        for conv, formatted, start, count in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_chars"))):
            if state is None or state[0] != conv:
                done += [row_of(state)] if state else []
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = map(unescape, formatted[len(START):-len(END) - 1].split("\n", 1))
            learned = unescape(formatted[start:start + count])
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            state[3] += len(learned)
            state[4].update(learned.encode("utf-8", "surrogatepass"))
            state[5] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, kinds)
    if state:
        yield pa.RecordBatch.from_pylist([row_of(state)], kinds)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and hashes of what is read back from its formatted text.

    Turns stream through in order, so a conversation never has to fit in memory.  Turns
    with the same place are ordered by their formatted text.
    """
    ordered = formatted.select("conv_id", "turn", "item", "formatted", "loss_start", "loss_chars").repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "item", "formatted")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
