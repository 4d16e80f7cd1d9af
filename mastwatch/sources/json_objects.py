"""Strict, typed parsing of flat JSON objects with built-in functions, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    timestamp_seconds,
    when,
)

from mastwatch.functions import text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# By default the parser rejects deep nesting and long strings, even in a field that is ignored.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)

# Patterns for values in canonical messages, with lengths bounded so that a match never overflows its type.
_CANONICAL_VALUES = {
    "bigint": "[1-9][0-9]{0,17}+",
    "int": "[1-9][0-9]{0,8}+",
    "double": r"-?(?:[1-9][0-9]{0,8}+|0)\.[0-9]{1,20}+",
    "boolean": "true|false",
    "timestamp": f'"{text.LOCAL_TIME_REGEX} UTC"',
}
# Matches the next number outside a string literal. Group 1 is the preceding text and group 2 is the number.
_NEXT_BARE_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])"
)


@dataclass(frozen=True)
class JsonField:
    """A JSON field's output column, SQL type and accepted key names, in order of precedence."""

    column: str
    type: str
    names: tuple[str, ...]


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that downstream filters reuse it instead of recomputing it."""
    return explode(array(expr))


def _matched_name_columns(
    field: JsonField, is_present: Callable[[str], Column]
) -> list[Column]:
    if len(field.names) == 1:
        return []
    matched_names = (when(is_present(name), name) for name in field.names)
    return [concat_ws(" ", *matched_names).alias(f"{field.column}_names")]


class JsonObjectReader:
    """Parses ``body`` into a ``record`` struct of the configured fields. Missing and null fields become null.

    Values may be quoted and unknown fields are ignored. ``record`` is null unless the body is
    exactly one JSON object with valid field values. For a field with several accepted names, the
    struct also has ``<column>_names``, which lists the names that have a non-null value.

    Nearly all bodies are canonical: only the configured fields, in order, without whitespace. A fast path
    detects these with one regex and splits them on commas, which is several times faster than JSON parsing.
    """

    def __init__(self, fields: Sequence[JsonField]):
        self._members = fields

    def read(self, messages: DataFrame) -> DataFrame:
        df = messages
        for name, expr in self._steps.items():
            df = df.withColumn(name, expr)
        return df.select(*messages.columns, "record")

    @cached_property
    def _steps(self) -> dict[str, Column]:
        return {
            "pieces": _evaluate_once(self._pieces()),
            "cut": _evaluate_once(self._cut_values()),
            "json": _evaluate_once(self._parsed()),
            "typed": _evaluate_once(self._parsed_values()),
            "record": _evaluate_once(
                when(self._is_cut(), col("cut")).when(self._all_good(), col("typed"))
            ),
        }

    def _pieces(self) -> Column:
        pattern = ",".join(
            f'"(?:{"|".join(f.names)})":(?:{_CANONICAL_VALUES[f.type]})'
            for f in self._members
        )
        return when(col("body").rlike(rf"\A\{{{pattern}\}}\z"), split("body", ","))

    def _cut_values(self) -> Column:
        columns = []
        for index, field in enumerate(self._members):
            token = col("pieces")[index]
            if field.type == "timestamp":
                value = timestamp_seconds(
                    text.parse_utc_seconds(
                        substring(token, -len('yyyy-MM-dd HH:mm:ss UTC"'), 19)
                    )
                )
            elif field.type == "boolean":
                value = token.contains(":true")
            else:
                number = substring_index(token, ":", -1)
                value = (
                    substring_index(number, "}", 1)
                    if field is self._members[-1]
                    else number
                ).cast(field.type)
            columns += [
                value.alias(field.column),
                *_matched_name_columns(field, lambda name: token.contains(f'"{name}"')),
            ]
        return struct(*columns)

    def _is_cut(self) -> Column:
        # The regex can match an invalid date, which then parses to null.
        return reduce(
            and_, (isnotnull(f"cut.{field.column}") for field in self._members)
        )

    def _parsed(self) -> Column:
        # from_json ignores trailing content after the first value. To detect it, wrap the body in an array
        # whose second and last item must be a sentinel: the body's own hash, which the body cannot contain.
        fields_ddl = ", ".join(
            f"{name} string" for field in self._members for name in field.names
        )
        schema = f"items array<struct<{fields_ddl}, _seal string>>, broken string"
        # Quote numbers to preserve their original text and bypass the parser's number length limit.
        quoted_body = regexp_replace("body", _NEXT_BARE_NUMBER, '$1"$2"')
        wrapped_body = concat(
            lit('{"items":['),
            quoted_body,
            F.expr("""concat(',{"_seal":"', xxhash64(body), '"}]}')"""),
        )
        return from_json(
            when(~self._is_cut(), wrapped_body),
            schema,
            {**_STRICT_JSON_OPTIONS, **_UNLIMITED_PARSER_OPTIONS},
        )

    def _text(self, *names: str) -> Column:
        return coalesce(*(F.expr(f"get(json.items, 0).{name}") for name in names))

    def _parsed_values(self) -> Column:
        columns = []
        for field in self._members:
            value = text.parse(self._text(*field.names), field.type).alias(field.column)
            columns += [
                value,
                *_matched_name_columns(
                    field, lambda name: self._text(name).isNotNull()
                ),
            ]
        is_single_object = F.expr(
            "json.broken IS NULL AND size(json.items) = 2 AND get(json.items, 0) IS NOT NULL "
            "AND get(json.items, 1)._seal = string(xxhash64(body))"
        )
        return when(is_single_object, struct(*columns))

    def _all_good(self) -> Column:
        return reduce(
            and_,
            (
                self._text(*f.names).isNull() | isnotnull(f"typed.{f.column}")
                for f in self._members
            ),
        )
