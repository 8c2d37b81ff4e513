"""Shape of a captured response body, judged the way a JSON client parses it.

A body is *accepted* when it is exactly one JSON value with optional
surrounding whitespace. That includes scalars, arrays, ``NaN`` and
``Infinity`` and objects with duplicate keys, and refuses empty, HTML,
truncated or trailing text. Spark's JSON readers differ on exactly those
edge cases (they refuse ``NaN`` and accept trailing text), so this one check
runs as an Arrow-batched pandas UDF around the standard-library parser,
which is implemented in C. Only the verdict and the top-level member names
of object bodies come back to the JVM; everything else stays a built-in
Spark expression.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from decimal import Context, Decimal, Inexact, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF itself, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPE_TYPE = T.StructType([
    T.StructField("accepted", T.BooleanType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
])


_PART = re.compile(r"""[ \t\n\r]*(?:([\[{\]},:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")
    |(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|NaN|-?Infinity))""", re.X)


def _deep_shape(text):
    """The shape of a value nested too deep for the standard parser, read part by part."""
    open_, keys, at, want, end = [], [], 0, "value", len(text.rstrip(" \t\n\r"))
    while at < end:
        part = _PART.match(text, at)
        if not part or want == "end":
            return False, None
        at, mark, string = part.end(), part[1], part[2]
        if want.startswith("key") and string:
            if len(open_) == 1:
                keys.append(json.loads(string))
            want = "colon"
        elif want == "colon" and mark == ":":
            want = "value"
        elif want.startswith("value") and mark and mark in "[{":
            open_.append(mark)
            want = "value or close" if mark == "[" else "key or close"
        elif want.startswith("value") and not mark:
            want = "next" if open_ else "end"
        elif want == "next" and mark == ",":
            want = "value" if open_[-1] == "[" else "key"
        elif (want == "next" or want.endswith("close")) and mark == {"[": "]", "{": "}"}[open_[-1]]:
            open_.pop()
            want = "next" if open_ else "end"
        else:
            return False, None
    return want == "end", keys if text.lstrip(" \t\n\r")[:1] == "{" else None


def _shape(text):
    if text is None:
        return False, None
    try:
        value = json.loads(text, parse_int=str)  # numbers may have any length
        accepted, keys = True, list(value) if isinstance(value, dict) else None
    except RecursionError:
        accepted, keys = _deep_shape(text)
    except ValueError:
        return False, None
    # A name with half a surrogate pair is no text and can't be one that is asked for.
    return accepted, keys and [k for k in keys if not re.search("[\ud800-\udfff]", k)]


@F.pandas_udf(SHAPE_TYPE)
def json_shape(bodies: pd.Series) -> pd.DataFrame:
    """``accepted`` and, for object bodies, the top-level member names."""
    accepted, keys = [], []
    for text in bodies:
        ok, k = _shape(text)
        accepted.append(ok)
        keys.append(k)
    return pd.DataFrame({"accepted": accepted, "keys": keys})


def has_top_level_key(keys: Column, key: str) -> Column:
    """True when an object body has a top-level member named exactly ``key``."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


# A list page holds its items in a member of the body's object.
ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("balance", T.DecimalType(20, 4)),
]))
# Brackets open around a member of an item; what lies deeper is no part of a record.
_ITEM_DEPTH = 3
_EXACT = Context(prec=20, traps=[Inexact, InvalidOperation])
_PLACES = Decimal("0.0001")


class _Number(str):
    """A number as it is written, so that no digit is lost and no length is too much."""


def _shallow(text, depth=_ITEM_DEPTH):
    """``text`` with every array and object below ``depth`` as null."""
    parts, open_, at = [], 0, 0
    while part := _PART.match(text, at):
        at = part.end()
        open_ += part[1] in ("[", "{") if part[1] else 0
        if open_ <= depth:
            parts.append(part[0])
        elif part[1] in ("]", "}") and open_ == depth + 1:
            parts.append("null")
        open_ -= part[1] in ("]", "}") if part[1] else 0
    return "".join(parts)


def _string(value):
    if not isinstance(value, str) or isinstance(value, _Number):
        return None
    # Half a surrogate pair is no character; such a name keeps a mark in its place.
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _exact_decimal(value):
    """The number as decimal(20,4), or None if that type can't hold it exactly."""
    if not isinstance(value, _Number):
        return None
    try:
        return Decimal(value).quantize(_PLACES, context=_EXACT)
    except (Inexact, InvalidOperation):
        return None


def _items(text):
    parse = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=lambda _: None).decode
    try:
        value = parse(text)
    except RecursionError:
        value = parse(_shallow(text))
    except (TypeError, ValueError):
        return None
    items = value.get("items") if isinstance(value, dict) else None
    if not isinstance(items, list):
        return None
    return [(i, _string(x.get("code")), _string(x.get("name")), _exact_decimal(x.get("balance")))
            for i, x in enumerate(items, 1) if isinstance(x, dict)]


@F.pandas_udf(ITEM_TYPE)
def list_items(bodies: pd.Series) -> pd.Series:
    """The objects in the array ``items`` of an object body, with their place in it; null for any other body.

    Of a name given twice in one object the last counts. ``code`` and ``name``
    are null unless they are strings, ``balance`` unless it is a number that
    its type holds exactly.
    """
    names = ITEM_TYPE.elementType.names
    return pd.Series([None if (found := _items(text)) is None else [dict(zip(names, x)) for x in found] for text in bodies], dtype=object)


MEMBER_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.ArrayType(T.StringType())), T.StructField("type", T.StringType()),
    T.StructField("occurrences", T.LongType()),
]))
_TYPE_NAMES = {dict: "object", list: "array", str: "string", _Number: "number", bool: "boolean", type(None): "null"}
_WORDS = {"true": True, "false": False, "null": None}


def _deep_value(text):
    """The value of a valid JSON text nested too deep for the standard parser, read part by part."""
    open_, name, at = [[]], None, 0
    whole = open_[0]
    while part := _PART.match(text, at):
        at, mark, string, into = part.end(), part[1], part[2], open_[-1]
        if mark in ("]", "}"):
            open_.pop()
        elif string and isinstance(into, dict) and name is None:
            name = json.loads(string)
        elif mark not in (",", ":"):
            value = {"[": [], "{": {}}[mark] if mark else json.loads(string) if string else _WORDS.get(part[3], _Number(part[3]))
            if isinstance(into, dict):
                into[name], name = value, None
            else:
                into.append(value)
            if mark:
                open_.append(value)
    return whole[0]


def _members(text):
    try:
        value = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_Number).decode(text)
    except RecursionError:
        if not _deep_shape(text)[0]:
            return None
        value = _deep_value(text)
    except (TypeError, ValueError):
        return None
    found, left = Counter(), [((), value)]
    while left:
        path, value = left.pop()
        found[path, _TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            left += [((*path, "." + _string(name)), v) for name, v in value.items()]
        elif isinstance(value, list):
            left += [((*path, "[]"), v) for v in value]
    return [{"path": list(path), "type": kind, "occurrences": n} for (path, kind), n in found.items()]


@F.pandas_udf(MEMBER_TYPE)
def json_members(bodies: pd.Series) -> pd.Series:
    """How often each path and type of value occurs in a JSON body; null for any other body.

    Of a name given twice in one object the last counts.
    """
    return pd.Series([_members(text) for text in bodies], dtype=object)
