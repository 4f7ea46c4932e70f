"""Reading dumps whose lines are Python literals (``{'id': u'1', 'genres': [...]}``).

Such lines are not JSON: they carry ``u''`` prefixes, ``\\xNN`` escapes,
``True``/``None`` and trailing commas, so Spark's JSON reader would null them.
Each line is parsed with ``ast.literal_eval`` (which never executes code)
inside ``mapInArrow``: Spark partitions the lines and ships Arrow batches to
the Python workers, and the parser emits only the declared fields, already
coerced to their column types.  Everything downstream is plain DataFrame work.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

# Parse outcome of one line.
STATUS_OK = "ok"
STATUS_UNPARSABLE = "unparsable"
STATUS_NOT_A_RECORD = "not_a_record"

_PLAIN_DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")


def _clean_text(s: str) -> str:
    """Arrow needs valid UTF-8: join escaped surrogate pairs, replace lone halves."""
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def number_text(v) -> str:
    """Shortest exact decimal text of a number: 4.99 -> '4.99', 10.0 -> '10.0', 10 -> '10'."""
    if isinstance(v, float):
        r = repr(v)
        if "e" in r or "E" in r:
            txt = format(Decimal(r), "f")
            if v.is_integer() and "." not in txt:
                txt += ".0"
            return txt
        return r
    return str(v)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return _clean_text(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return number_text(v)
    return _clean_text(str(v))


def as_text_list(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return [as_text(e) for e in v if e is not None]
    return [as_text(v)]


def as_double(v):
    """A number, or a string that is a plain decimal number after trimming."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if _PLAIN_DECIMAL.match(t):
            return float(t)
    return None


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_bigint(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float) and v.is_integer() and -(2.0**63) <= v < 2.0**63:
        return int(v)
    return None


def scalar_text(v):
    """Text of a string or number; null for anything else."""
    return as_text(v) if isinstance(v, (str, int, float)) and not isinstance(v, bool) else None


def guarded(convert: Callable) -> Callable:
    """``convert``, with null for values that do not fit the column's type,
    such as integers too long for a double."""

    def safe(v):
        try:
            return convert(v)
        except (OverflowError, ValueError):
            return None

    return safe


def records_of(*keys: str) -> tuple[Callable, pa.DataType, str]:
    """Converter of a list of records to those text fields; elements that are
    no records are left out, and anything but a list is null."""
    text = guarded(scalar_text)

    def convert(v):
        return [{k: text(e.get(k)) for k in keys} for e in v if isinstance(e, dict)] if isinstance(v, list) else None

    arrow = pa.list_(pa.struct([(k, pa.string()) for k in keys]))
    return convert, arrow, f"array<struct<{','.join(f'{k}:string' for k in keys)}>>"


def element_kinds(values: list) -> list[str]:
    """The kinds of a list's elements, without nulls; a list within a list is 'other'."""
    kinds = {value_kind(e) for e in values if e is not None}
    return sorted({"other" if k == "array" else k for k in kinds})


def plain_text(v):
    """As ``as_text``, with bools as SQL writes them."""
    return str(v).lower() if isinstance(v, bool) else as_text(v)


def entries_of(record: dict) -> list[dict]:
    """Every key of a record that holds a value: its kind and its text or, for a
    list, the kinds and texts of its elements."""
    named = {as_text(k): v for k, v in record.items() if v is not None}
    return [
        {"field": k, "kind": "array", "elem_kinds": element_kinds(v), "elements": [plain_text(e) for e in v]}
        if isinstance(v, list)
        else {"field": k, "kind": value_kind(v), "value": plain_text(v)}
        for k, v in named.items()
    ]


_TEXTS = pa.list_(pa.string())
_ENTRIES = pa.list_(
    pa.struct(
        [("field", pa.string()), ("kind", pa.string()), ("elem_kinds", _TEXTS), ("value", pa.string()), ("elements", _TEXTS)]
    )
)
_ENTRIES_DDL = (
    "array<struct<field:string,kind:string,elem_kinds:array<string>,value:string,elements:array<string>>>"
)

# Key that stands for the whole record.
WHOLE_RECORD = None

# Converter name -> (python converter, arrow type, Spark DDL type)
CONVERTERS: dict[str, tuple[Callable, pa.DataType, str]] = {
    "text": (as_text, pa.string(), "string"),
    "text_list": (as_text_list, pa.list_(pa.string()), "array<string>"),
    "double": (as_double, pa.float64(), "double"),
    "boolean": (as_bool, pa.bool_(), "boolean"),
    "bigint": (as_bigint, pa.int64(), "bigint"),
    "reviews": records_of("item_id", "review"),
    "items": records_of("item_id", "playtime_forever"),
    "entries": (entries_of, _ENTRIES, _ENTRIES_DDL),
}


def value_kind(v) -> str:
    """Kind of one literal value, as used by schema inference."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "other"


def parse_literal(text):
    """(status, record) for one line; record is a dict only when status is ok."""
    if text is None:
        return STATUS_UNPARSABLE, None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return STATUS_UNPARSABLE, None
    except Exception:
        return STATUS_UNPARSABLE, None
    if not isinstance(value, dict):
        return STATUS_NOT_A_RECORD, None
    return STATUS_OK, value


_KIND_TYPE = pa.list_(
    pa.struct(
        [
            pa.field("field", pa.string()),
            pa.field("kind", pa.string()),
            pa.field("elem_kinds", pa.list_(pa.string())),
        ]
    )
)
_KIND_DDL = "array<struct<field:string,kind:string,elem_kinds:array<string>>>"


def parse_literal_lines(
    lines: DataFrame,
    fields: dict[str, tuple[str | None, str]],
    *,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
    with_kinds: bool = False,
) -> DataFrame:
    """Parse a column of Python-literal lines into typed columns.

    ``fields`` maps output column -> (record key or ``WHOLE_RECORD``, converter name). Output:
    the ``keep`` columns, ``status`` (ok / unparsable / not_a_record), one
    column per field (null unless status is ok and the key holds a value) and,
    with ``with_kinds``, ``kinds``: every key of the record with the kind of
    its value, for schema inference.
    """
    keep = tuple(keep)
    in_schema = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    plan = [
        (out, key, (guarded(CONVERTERS[conv][0]), *CONVERTERS[conv][1:]))
        for out, (key, conv) in fields.items()
    ]

    out_ddl = [f"`{c}` {in_schema[c]}" for c in keep] + ["status string"]
    out_ddl += [f"`{out}` {conv[2]}" for out, _, conv in plan]
    arrow_fields = [pa.field("status", pa.string())]
    arrow_fields += [pa.field(out, conv[1]) for out, _, conv in plan]
    if with_kinds:
        out_ddl.append(f"kinds {_KIND_DDL}")
        arrow_fields.append(pa.field("kinds", _KIND_TYPE))
    parsed_schema = pa.schema(arrow_fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(line_col).to_pylist()
            cols: dict[str, list] = {f.name: [] for f in arrow_fields}
            for text in texts:
                status, rec = parse_literal(text)
                cols["status"].append(status)
                for out, key, conv in plan:
                    value = rec if rec is None or key is WHOLE_RECORD else rec.get(key)
                    cols[out].append(conv[0](value) if rec is not None else None)
                if with_kinds:
                    kinds = None
                    if rec is not None:
                        kinds = []
                        for k, v in rec.items():
                            kind = value_kind(v)
                            elems = element_kinds(v) if kind == "array" else None
                            kinds.append({"field": as_text(k), "kind": kind, "elem_kinds": elems})
                    cols["kinds"].append(kinds)
            parsed = pa.RecordBatch.from_pydict(cols, schema=parsed_schema)
            arrays = [batch.column(c) for c in keep] + list(parsed.columns)
            names = list(keep) + parsed.schema.names
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    inputs = list(dict.fromkeys((*keep, line_col)))
    return lines.select(*inputs).mapInArrow(parse_batches, ", ".join(out_ddl))


# Spark SQL that widens a set of value kinds to one type name: a single kind
# stays, int with float is double, any other mix (or an unknown kind) is string.
def widen_kinds_sql(kinds: str) -> str:
    return (
        f"CASE WHEN size({kinds}) = 0 THEN 'string' "
        f"WHEN size({kinds}) = 1 AND {kinds}[0] IN ('string','boolean','bigint','double') "
        f"THEN {kinds}[0] "
        f"WHEN size({kinds}) = 2 AND array_contains({kinds}, 'bigint') "
        f"AND array_contains({kinds}, 'double') THEN 'double' "
        f"ELSE 'string' END"
    )
