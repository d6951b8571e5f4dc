"""Payload decoding, validation and routing. All payloads, including the corrupt ones, are synthetic."""

import pytest

from tests.support import create_df, collect_sorted_rows
from wardwatch.operators.payloads import explode_payloads, explode_payload_keys
from wardwatch.operators.routing import fan_out_to_topics
from wardwatch.operators.validation import rejections, get_storable_events


@pytest.fixture
def records(spark):
    def build_records(*payloads: str | bytes | None):
        encoded = [
            payload.encode() if isinstance(payload, str) else payload
            for payload in payloads
        ]
        return create_df(spark, "record int, payload binary", enumerate(encoded))

    return build_records


def test_payload_without_events_yields_one_fault(records):
    faults = {
        None: "null_value",
        b"\xff": "bad_utf8",
        b'"\xed\xa0\x80"': "bad_utf8",
        "": "malformed_json",
        "\N{BYTE ORDER MARK}{}": "malformed_json",
        "{} x": "malformed_json",
        "{}\N{NO-BREAK SPACE}": "malformed_json",
        '{"a":1,}': "malformed_json",
        '{"a":nan}': "malformed_json",
        "[" * 200_000: "malformed_json",
        "-Infinity": "unsupported_shape",
        '"{}"': "unsupported_shape",
        " [ ] ": "empty_list",
    }
    actual = collect_sorted_rows(
        explode_payloads(records(*faults)).select("record", "pos", "fault")
    )
    assert actual == [
        (record, -1, fault) for record, fault in enumerate(faults.values())
    ]


def test_numbers_and_booleans_preserve_json_text(records):
    literals = ["1.50", "1E3", "-0", "9" * 5000, "NaN", "-Infinity", "true", "false"]
    items = explode_payloads(
        records(*(f'{{"Details": {literal}}}' for literal in literals))
    )
    assert collect_sorted_rows(items.select("record", "details")) == list(
        enumerate(literals)
    )


def test_duplicate_keys_use_last_value(records):
    items = explode_payloads(
        records('{"Severity":[],"Severity":"low"}', '{"Severity":"low","Severity":{}}')
    )
    assert collect_sorted_rows(items.select("record", "severity", "has_nested")) == [
        (0, "low", False),
        (1, None, True),
    ]


def test_unpaired_surrogate_is_replaced(records):
    payload = r'{"Details":"a\ud83db","\udc00":1}'
    assert collect_sorted_rows(
        explode_payloads(records(payload)).select("details")
    ) == [("a\N{REPLACEMENT CHARACTER}b",)]
    assert ("\N{REPLACEMENT CHARACTER}",) in collect_sorted_rows(
        explode_payload_keys(records(payload)).select("field_name")
    )


def test_list_parsing_stops_at_first_non_object(records):
    payloads = records(
        '[{"Details":"a"}, 1, {"Details":"b"}, [{"Details":"c"}], {"Details":"d"}]'
    )
    columns = ["pos", "fault", "details"]
    assert collect_sorted_rows(explode_payloads(payloads).select(columns)) == [
        (0, None, "a"),
        (1, "non_object_element", None),
    ]
    tail = explode_payloads(payloads, aborted_tails=True).filter("fault IS NULL")
    assert collect_sorted_rows(tail.select(columns)) == [(2, None, "b"), (4, None, "d")]


def test_list_events_preserve_raw_bytes(records):
    events = ['{"a": "é,]"}', '{ "b":[1.0, {}] }']
    items = explode_payloads(
        records(f" [\n{events[0]} ,\t{events[1]}] "), keep_raw=True
    )
    assert collect_sorted_rows(items.select("pos", "raw")) == [
        (pos, text.encode()) for pos, text in enumerate(events)
    ]


def test_only_trailing_spaces_may_exceed_length_limit(records):
    severities = ["x" * 20 + "   ", "low" + " " * 30, "x" * 21, "x" * 20 + r"\t"]
    items = explode_payloads(
        records(*(f'{{"EventType":"a","Severity":"{text}"}}' for text in severities))
    )
    assert collect_sorted_rows(
        get_storable_events(items).select("record", "severity")
    ) == [(0, "x" * 20), (1, "low".ljust(20))]
    assert collect_sorted_rows(rejections(items).select("record", "reason")) == [
        (2, "too_long"),
        (3, "too_long"),
    ]


def test_event_type_or_severity_routes_to_any_topic_even_for_rejected_events(records):
    items = explode_payloads(
        records(
            '{"EventType":"low","Severity":"low"}',
            '{"Severity":"vaccination"}',
            '{"EventType":"Vaccination","Severity":"high "}',
            '{"EventType":["low"],"Severity":"high"}',
        )
    )
    assert collect_sorted_rows(
        fan_out_to_topics(items).select("record", "matched_on", "topic")
    ) == [
        (0, "EventType", "low"),
        (0, "Severity", "low"),
        (1, "Severity", "vaccination"),
        (3, "Severity", "high"),
    ]


def test_deeply_nested_json_is_parsed_and_validated(records):
    nested_json = '{"a":[' * 20_000 + '"]}\\""' + "]}" * 20_000
    event = f'{{"Extra": {nested_json}, "Severity": "low"}}'
    items = explode_payloads(
        records(
            event, f"[{event}, {{}}]", event.replace('"]}', '1,,"]}', 1), f"{event}]"
        ),
        keep_raw=True,
    )
    assert collect_sorted_rows(items.select("record", "pos", "fault", "severity")) == [
        (0, 0, None, "low"),
        (1, 0, None, "low"),
        (1, 1, None, None),
        (2, -1, "malformed_json", None),
        (3, -1, "malformed_json", None),
    ]
    assert (
        collect_sorted_rows(items.filter("severity = 'low'").select("raw"))
        == [(event.encode(),)] * 2
    )
