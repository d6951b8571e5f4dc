"""Parse JSON payloads in Arrow batches.

This step runs in Python because Spark's JSON functions do not match the producers' JSON dialect: they
accept trailing text, reject duplicate keys or NaN, and reformat numbers. Validation, routing and all
other downstream steps use Spark expressions.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each of the four event columns to its JSON key.
FIELD_KEYS = {
    "event_type": "EventType",
    "severity": "Severity",
    "details": "Details",
    "location": "Location",
}
_TEXT_KEYS = {**FIELD_KEYS, "time_text": "Timestamp"}

_ARROW_TYPES = {
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

_JSON_SPACE = " \t\n\r"
_ELEMENT_SEPARATOR = re.compile(f"[{_JSON_SPACE},]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])', re.DOTALL
)
_LEVELS_PER_LAYER = 100


class _InvalidPayloadError(Exception):
    """Raised when a payload yields no elements. The message is the fault code."""


class _RawNumber(str):
    """A JSON number preserved as its source text."""


class _DeepJsonDecoder(json.JSONDecoder):
    """JSON decoder that supports nesting beyond Python's recursion limit."""

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            return self._decode_in_layers(s, idx)

    def _decode_in_layers(self, text: str, start: int) -> tuple[object, int]:
        """Validate inner layers separately and replace them with empty lists. No field is read at that depth."""
        layers, depth = [[]], 0
        for token in _STRING_OR_BRACKET.finditer(text, start):
            depth += token.lastgroup == "opens"
            if token.lastgroup == "opens" and depth % _LEVELS_PER_LAYER == 0:
                layers[-1].append(f"{text[start : token.start()]}[]")
                layers.append([])
                start = token.start()
            elif token.lastgroup == "closes" and (
                depth == 1 or depth % _LEVELS_PER_LAYER == 0
            ):
                value = self.decode("".join([*layers.pop(), text[start : token.end()]]))
                start = token.end()
                if depth == 1:
                    return value, start
            depth -= token.lastgroup == "closes"
        raise ValueError("a bracket is not closed")


_JSON_TYPES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_PLAIN_TYPES = frozenset({str, _RawNumber, type(None)})


def explode_payloads(
    records: DataFrame, *, keep_raw: bool = False, aborted_tails: bool = False
) -> DataFrame:
    """Explode each record's ``payload`` into one row per item, passing the other columns through.

    An item is an event if its ``fault`` is null. ``pos`` is its list index, or 0 for a top-level object.
    The four event fields and ``time_text`` hold strings unchanged, and numbers and booleans as JSON
    text. A list or object becomes null and, in the four event fields, sets ``has_nested``.

    A non-object list element gets the fault ``non_object_element`` and aborts the list. A payload
    without elements yields one item at ``pos`` -1 with the fault ``null_value``, ``bad_utf8``,
    ``malformed_json``, ``unsupported_shape`` or ``empty_list``. Every record therefore has exactly one
    item with ``pos <= 0``.

    With ``keep_raw``, ``raw`` holds the event's original bytes, or the whole payload for a fault. With
    ``aborted_tails``, only the items after the element that aborted a list are returned.
    """
    output_columns = {
        "pos": "int",
        "fault": "string",
        **dict.fromkeys(_TEXT_KEYS, "string"),
        "has_nested": "boolean",
        "type_is_string": "boolean",
        **({"raw": "binary"} if keep_raw else {}),
    }
    return _flat_map_payloads(
        records,
        partial(_parse_item_rows, keep_raw=keep_raw, aborted_tails=aborted_tails),
        output_columns,
    )


def explode_payload_keys(records: DataFrame) -> DataFrame:
    """Explode each record's ``payload`` into one row per top-level key of its events.

    Rows have ``field_name``, ``json_type`` and, for strings, ``length``. Each event also emits one row
    with a null ``field_name``, so events can be counted in the same pass.
    """
    return _flat_map_payloads(
        records,
        _iter_field_type_rows,
        {"field_name": "string", "json_type": "string", "length": "int"},
    )


def _flat_map_payloads(
    records: DataFrame,
    to_rows: Callable[[pa.RecordBatch], Iterable],
    columns: dict[str, str],
) -> DataFrame:
    """Replace ``payload`` with ``columns``. ``to_rows`` produces ``(record index, *column values)`` tuples."""
    passthrough = {name: dtype for name, dtype in records.dtypes if name != "payload"}

    def convert_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indices, *values = list(zip(*to_rows(batch))) or [()] * (len(columns) + 1)
        expanded = batch.select(list(passthrough)).take(pa.array(indices, pa.int32()))
        new_arrays = [
            _to_arrow_array(column, _ARROW_TYPES[dtype])
            for column, dtype in zip(values, columns.values(), strict=True)
        ]
        return pa.record_batch(
            [*expanded.columns, *new_arrays], names=[*passthrough, *columns]
        )

    ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in (passthrough | columns).items()
    )
    return records.mapInArrow(partial(map, convert_batch), ddl)


def _decode_payload(
    payload: bytes | None, decoder: json.JSONDecoder
) -> tuple[dict | list, str]:
    """Parse a payload into an object or non-empty list and return it with the decoded text."""
    if payload is None:
        raise _InvalidPayloadError("null_value")
    try:
        text = payload.decode().strip(_JSON_SPACE)
        value, end = decoder.raw_decode(text)
    except UnicodeDecodeError:
        raise _InvalidPayloadError("bad_utf8") from None
    except ValueError:
        raise _InvalidPayloadError("malformed_json") from None
    if end < len(text):
        raise _InvalidPayloadError("malformed_json")
    if type(value) is dict or (type(value) is list and value):
        return value, text
    raise _InvalidPayloadError("empty_list" if value == [] else "unsupported_shape")


def _iter_payload_items(
    batch: pa.RecordBatch, keep_raw: bool = False, aborted_tails: bool = False
) -> Iterator[tuple]:
    """Yield ``(row_idx, pos, fault, event, raw)`` for each item of each payload in the batch."""
    decoder = _DeepJsonDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_RawNumber
    )
    for row_idx, payload in enumerate(
        batch.column("payload").to_numpy(zero_copy_only=False)
    ):
        try:
            value, text = _decode_payload(payload, decoder)
        except _InvalidPayloadError as error:
            head, tail = [(row_idx, -1, str(error), {}, payload)], []
        else:
            if type(value) is dict:
                head, tail = [(row_idx, 0, None, value, payload)], []
            else:
                raw_elements = (
                    _iter_raw_elements(text, decoder) if keep_raw else repeat(None)
                )
                head, tail = _split_at_first_non_object(
                    row_idx, zip(value, raw_elements), payload
                )
        yield from tail if aborted_tails else head


def _split_at_first_non_object(
    row_idx: int, elements: Iterable[tuple], payload: bytes
) -> tuple[list[tuple], list[tuple]]:
    """Split a list's items into those up to and including the first non-object, and the rest."""
    items = [
        (
            (row_idx, pos, None, element, text)
            if type(element) is dict
            else (row_idx, pos, "non_object_element", {}, payload)
        )
        for pos, (element, text) in enumerate(elements)
    ]
    split_idx = next((pos + 1 for _, pos, fault, _, _ in items if fault), len(items))
    return items[:split_idx], items[split_idx:]


def _iter_raw_elements(text: str, decoder: json.JSONDecoder) -> Iterator[str]:
    """Yield the source text of each element of a valid JSON list."""
    end = 1
    while (start := _ELEMENT_SEPARATOR.match(text, end).end()) < len(text) - 1:
        _, end = decoder.raw_decode(text, start)
        yield text[start:end]


def _fields(event: dict) -> tuple:
    """Return an event's values for ``_TEXT_KEYS``, followed by ``has_nested`` and ``type_is_string``."""
    values = tuple(map(event.get, _TEXT_KEYS.values()))
    type_is_string = type(values[0]) is str
    if _PLAIN_TYPES.issuperset(map(type, values)):
        return values + (False, type_is_string)
    nested_flags = [type(value) in (list, dict) for value in values]
    scalars = [
        None if is_nested else value for value, is_nested in zip(values, nested_flags)
    ]
    text_values = [
        json.dumps(value) if type(value) is bool else value for value in scalars
    ]
    return *text_values, any(nested_flags[: len(FIELD_KEYS)]), type_is_string


def _parse_item_rows(
    batch: pa.RecordBatch, keep_raw: bool, aborted_tails: bool
) -> list[tuple]:
    items = _iter_payload_items(batch, keep_raw, aborted_tails)
    if keep_raw:
        return [
            (row_idx, pos, fault) + _fields(event) + (raw,)
            for row_idx, pos, fault, event, raw in items
        ]
    return [
        (row_idx, pos, fault) + _fields(event)
        for row_idx, pos, fault, event, _ in items
    ]


def _iter_field_type_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_idx, _, fault, event, _ in _iter_payload_items(batch):
        if not fault:
            yield row_idx, None, "object", None
        for name, value in event.items():
            yield row_idx, name, _JSON_TYPES[type(value)], (
                len(value) if type(value) is str else None
            )


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    """Build an Arrow array. Lone surrogates, which JSON allows but UTF-8 cannot encode, become U+FFFD."""
    try:
        return pa.array(values, dtype)
    except UnicodeEncodeError:
        return pa.array(
            [
                text and _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
                for text in values
            ],
            dtype,
        )
