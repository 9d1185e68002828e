"""JSON documents: typed extraction, flattening and field inventories.

A body is parsed once with ``try_parse_json`` into a ``VARIANT``; malformed
text becomes null instead of an error.  Typed columns are then read from the
variant by walking a declared ``StructType``, so one bad field nulls only
itself, and absent keys read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(keys: list[str] | tuple[str, ...]) -> str:
    """Variant path of nested object keys, each quoted by whatever quote it does not hold."""
    return "$" + "".join(f"['{k}']" if "'" not in k else f'["{k}"]' if '"' not in k else f".{k}" for k in keys)


def parse_json(text: str | Column) -> Column:
    """Text to ``VARIANT``; null unless the whole text is one JSON value."""
    return only_value(parse_marked(text))


def parse_marked(text: str | Column) -> Column:
    """The text as the first item of a list that ends with a mark, for :func:`only_value`.

    The parser ignores what follows a value; the mark shows whether anything did.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"end"]')))


def only_value(marked: str | Column) -> Column:
    """The first item of a list from :func:`parse_marked`, null unless the mark is the second and last one."""
    items = _col(marked)
    alone = (F.try_variant_get(items, "$[1]", "string") == "end") & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def is_object(v: str | Column, keys: list[str] | tuple[str, ...] = ()) -> Column:
    """True when the value at ``keys`` is a JSON object (false when absent)."""
    return F.coalesce(F.try_variant_get(_col(v), json_path(keys), "struct<>").isNotNull(),
                      F.lit(False))


def value_at(v: str | Column, keys: list[str] | tuple[str, ...], data_type: T.DataType) -> Column:
    """Typed value at ``keys``; absent, JSON null or unconvertible gives null."""
    return F.try_variant_get(_col(v), json_path(keys), data_type.simpleString())


def extract(v: str | Column, schema: T.StructType, keys: tuple[str, ...] = ()) -> Column:
    """Read a declared ``StructType`` out of a variant document.

    Absent keys and values that cannot take the declared type read as null.
    The result is a plain struct of per-field extractions, so Catalyst
    simplifies each field access to its own lookup and drops unused ones.
    """
    fields = []
    for field in schema.fields:
        path = keys + (field.name,)
        if isinstance(field.dataType, T.StructType):
            fields.append(extract(v, field.dataType, path).alias(field.name))
        else:
            fields.append(value_at(v, path, field.dataType).alias(field.name))
    return F.struct(*fields)


def flatten_columns(schema: T.StructType, root: str | None = None, sep: str = "_",
                    prefix: str = "") -> list[Column]:
    """One aliased column per leaf of a struct, named by its path joined with ``sep``.

    Arrays stay whole.  With ``root`` the walk starts inside that struct column.
    """
    out: list[Column] = []
    for field in schema.fields:
        ref = F.col(root)[field.name] if root else F.col(f"`{field.name}`")
        name = prefix + field.name
        out.extend(_flatten(ref, field.dataType, name, sep))
    return out


def _flatten(ref: Column, data_type: T.DataType, name: str, sep: str) -> list[Column]:
    if isinstance(data_type, T.StructType):
        cols: list[Column] = []
        for field in data_type.fields:
            cols.extend(_flatten(ref[field.name], field.dataType, name + sep + field.name, sep))
        return cols
    return [ref.alias(name)]


# -- field inventory -------------------------------------------------------

class _Node:
    """A node of a merged variant schema: object, leaf or conflicting type."""

    def __init__(self, kind: str, fields: dict[str, "_Node"] | None = None, type_name: str = ""):
        self.kind = kind            # "object", "leaf" or "variant"
        self.fields = fields or {}
        self.type_name = type_name


def _read_type(text: str, i: int = 0) -> tuple[_Node, int]:
    """Read one type of a ``schema_of_variant`` string starting at ``i``."""
    if text.startswith("OBJECT<", i):
        i += len("OBJECT<")
        fields: dict[str, _Node] = {}
        while text[i] != ">":
            if text[i] == "`":
                end = i + 1
                while True:
                    end = text.index("`", end)
                    if text.startswith("``", end):
                        end += 2
                        continue
                    break
                name = text[i + 1:end].replace("``", "`")
                i = end + 1
            else:
                end = text.index(":", i)
                name = text[i:end]
                i = end
            i += 2  # ": "
            node, i = _read_type(text, i)
            fields[name] = node
            if text.startswith(", ", i):
                i += 2
        return _Node("object", fields), i + 1
    depth, j = 0, i
    while j < len(text):
        ch = text[j]
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            if depth == 0:
                break
            depth -= 1
        elif ch == "," and depth == 0:
            break
        j += 1
    name = text[i:j]
    return _Node("variant" if name == "VARIANT" else "leaf", type_name=name), j


def _merged_schema(df: DataFrame, value: Column) -> _Node | None:
    row = df.select(F.schema_of_variant_agg(value).alias("s")).first()
    if row is None or row["s"] is None:
        return None
    return _read_type(row["s"])[0]


#: What a document holds at a path: JSON null, or a value that is not an object.
_NULL, _PRESENT = 1, 2


def field_inventory(df: DataFrame, v: str | Column, sep: str = ".", once: str | None = None) -> DataFrame:
    """Every leaf path of the documents in ``v`` with present and null counts.

    A leaf is a value that is not an object (arrays included).  ``present``
    counts documents where the path holds a non-null leaf, ``nulls`` those
    where it holds JSON null.  The merged schema comes from one distributed
    ``schema_of_variant_agg``; all counts come from one more aggregation.
    Only where documents disagree on a node's type is that node's object
    instances inspected again.  Rows equal in the column ``once`` are copies of one
    document and count once; no document is shuffled to find them.
    """
    vcol = _col(v)
    specs: list[tuple[str, Column]] = []

    def add(keys: tuple[str, ...], node: _Node) -> None:
        val = F.try_variant_get(vcol, json_path(keys), "variant")
        present = val.isNotNull() if node.kind == "leaf" else val.isNotNull() & ~is_object(vcol, keys)
        if keys:
            specs.append((sep.join(keys), F.when(F.is_variant_null(val), _NULL).when(present, _PRESENT)))
        if node.kind == "object":
            for name, child in node.fields.items():
                add(keys + (name,), child)
        elif node.kind == "variant":
            sub = _merged_schema(df.where(is_object(vcol, keys)), val)
            if sub is not None and sub.kind == "object":
                for name, child in sub.fields.items():
                    add(keys + (name,), child)

    root = _merged_schema(df, vcol)
    spark = df.sparkSession
    out_schema = "path string, present bigint, nulls bigint"
    if root is None:
        return spark.createDataFrame([], out_schema)
    add((), root)
    if not specs:
        return spark.createDataFrame([], out_schema)
    held = df.select(*[once] if once else [], F.array(*[state for _, state in specs]).alias("_held"))
    count = lambda i, state: F.count_if(F.col("_held")[i] == state)
    counts = (held.distinct() if once else held).agg(*[c for i in range(len(specs)) for c in (
        count(i, _PRESENT).alias(f"p{i}"), count(i, _NULL).alias(f"n{i}"))])
    rows = F.array(*[F.struct(F.lit(path).alias("path"), F.col(f"p{i}").alias("present"),
                              F.col(f"n{i}").alias("nulls"))
                     for i, (path, _) in enumerate(specs)])
    return (counts.select(F.inline(rows))
            .where((F.col("present") > 0) | (F.col("nulls") > 0)))


# -- types of fields that no schema declares ---------------------------------

def _column_type(variant_type: str) -> str | None:
    """Column type for a merged variant type; null if only JSON nulls were seen."""
    name = variant_type.split("(")[0]
    return {"VOID": None, "BOOLEAN": "boolean", "BIGINT": "bigint", "DECIMAL": "double", "DOUBLE": "double",
            "FLOAT": "double"}.get(name, "string")


def widest_type(one: str | None, other: str | None) -> str | None:
    """The type that holds the values of both: whole numbers fit into fractions, everything into text."""
    if one == other or other is None:
        return one
    if one is None:
        return other
    return "double" if {one, other} == {"bigint", "double"} else "string"


def leaf_types(df: DataFrame, v: str | Column) -> dict[tuple[str, ...], str]:
    """Column type of every leaf found in the documents in ``v``, by the keys that lead to it.

    Leaves are values that are not objects, arrays included.  Leaves that are JSON null in every
    document are left out.  One aggregate finds all; a field that is an object in some
    documents and a value in others is looked at again, and counts as both.
    """
    vcol, found = _col(v), {}

    def walk(keys: tuple[str, ...], node: _Node | None) -> None:
        if node is None:
            return
        if node.kind == "variant" and keys:
            value = F.try_variant_get(vcol, json_path(keys), "variant")
            objects, others = df.where(is_object(vcol, keys)), df.where(value.isNotNull() & ~is_object(vcol, keys))
            inner = _merged_schema(objects, value)
            walk(keys, inner if inner and inner.kind == "object" else None)
            node = _merged_schema(others, value) if inner else node
        if node and node.kind == "object":
            for name, child in node.fields.items():
                walk((*keys, name), child)
        elif node and keys and _column_type(node.type_name):
            found[keys] = _column_type(node.type_name)

    walk((), _merged_schema(df, vcol))
    return found


def leaf_value(v: str | Column, keys: tuple[str, ...], data_type: str) -> Column:
    """The value at ``keys`` as ``data_type``; null if it is absent, JSON null or an object."""
    value = F.try_variant_get(_col(v), json_path(keys), data_type)
    return F.when(~is_object(v, keys), value) if data_type == "string" else value
