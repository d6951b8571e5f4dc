"""Small edge-case datasets for every input table.

All data is synthetic, including the deliberately corrupted payloads and CSV lines.
"""

import json
import random
from datetime import timedelta

from tests.support import at, event
from wardwatch.operators.labelled_csv import HEADER
from wardwatch.schemas import (
    HEALTH_EVENTS,
    LOCATION_COORDINATES,
    MODEL_NODES,
    OFFSET_COMMITS,
    PREDICTIONS,
    SCORING_RUNS,
    TOPIC_MESSAGES,
    TRAINING_EVENTS,
    TRAINING_LINES,
    TableSchema,
)

DAYS = 40
# Days with no stored events.
OUTAGE_DAYS = (12, 13, 30)
SPECIAL_CHARS_TEXT = 'it\'s "odd" \\ ${spark.app.name} 100%\nnext line'

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
PLACES = [
    ("Paris", 48.8566, 2.3522),
    ("Orléans", 47.9, 1.9),
    ("Tours", 47.39, 0.69),
    ("Le Mans, Gare", 48.0, -0.2),
    ("East Cape", -0.3, 179.7),
    ("West Cape", 0.3, -179.8),
    ("Pole A", 89.6, 10.0),
    ("Pole B", 89.6, -170.0),
    ("Nobody's", -16.0, -32.0),
    ("Undated", 4.0, 4.0),
    ("Ab", 10.0, 10.0),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER A}", 20.0, 20.0),
    ("\N{HOSPITAL}", 20.1, 20.1),
]
_UNKNOWN_PLACES = [
    "paris",
    " Paris ",
    "Pariss",
    "ORLÉANS",
    "Orléans",
    "Pole C",
    "Tokyo",
    "",
    "b",
    None,
]
_LOCATIONS = (
    ["Paris"] * 10
    + [name for name, *_ in PLACES if name not in ("Nobody's", "Undated")]
    + _UNKNOWN_PLACES
)
_TYPES = (
    ["vaccination"] * 4
    + ["emergency_incident"] * 3
    + ["hospital_admission"] * 2
    + ["Vaccination", "low", ""]
)
_SEVERITIES = ["low"] * 4 + ["medium"] * 2 + ["high"] * 3 + ["High", "high ", ""]
_DETAILS = (
    ["fever"] * 4
    + ["cough"] * 3
    + ["rash", "", "\N{SYRINGE} dose", SPECIAL_CHARS_TEXT, None, None]
)

_INVALID_TIMESTAMPS = [
    "2023-02-30 10:00:00",
    "2023-1-5 10:00:00",
    "2023-01-05T10:00:00",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00:60",
    "2023-01-05 10:00:00.5",
    " 2023-01-05 10:00:00",
    "2023-01-05",
    "n/a",
]

_VALID_PAYLOAD = b'{"EventType":"vaccination","Severity":"high","Location":"Paris","Timestamp":"2024-11-30 03:00:00"}'
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"\xff\xfe",
    b'{"EventType":"caf\xe9","Severity":"low"}',
    b"\xef\xbb\xbf" + _VALID_PAYLOAD,
    _VALID_PAYLOAD[:-9],
    _VALID_PAYLOAD + b" ok",
    _VALID_PAYLOAD + _VALID_PAYLOAD,
    _VALID_PAYLOAD + b"," + _VALID_PAYLOAD,
    _VALID_PAYLOAD + b"]",
    b"[" + _VALID_PAYLOAD + b",]",
    b"{'EventType':'vaccination','Severity':'low'}",
    b'{"EventType":"a\tb","Severity":"low"}',
    b'{"EventType":01,"Severity":"low"}',
    b'{"EventType":+INF,"Severity":"low"}',
    b'{"EventType":"a\\1}',
    b'{1:2,"EventType":"a","Severity":"low"}',
    b"12",
    b"null",
    b"NaN",
    json.dumps(_VALID_PAYLOAD.decode()).encode(),
    b"[]",
    b"{}",
    b"[{}]",
    b" \t\r\n" + _VALID_PAYLOAD + b"\n",
    b"[7," + _VALID_PAYLOAD + b"]",
    b"[ "
    + _VALID_PAYLOAD
    + b" , null , "
    + _VALID_PAYLOAD
    + b',"x",{"Severity":"low"},['
    + _VALID_PAYLOAD
    + b"],"
    + _VALID_PAYLOAD
    + b" ]",
    b"[" + _VALID_PAYLOAD + b"," + json.dumps(_VALID_PAYLOAD.decode()).encode() + b"]",
    b"[" + b",".join([_VALID_PAYLOAD] * 300) + b"]",
    b'{"EventType":"low","Severity":"low"}',
    b'{"EventType":"high","Severity":"vaccination","Extra":{"EventType":"medium"}}',
    b'{"eventtype":"vaccination","Severity":"low"}',
    b'{"Event\\u0054ype":"vaccin\\u0061tion","Severity":"low","Details":"\\ud83d\\udc89 \\"x\\" \\\\","":1}',
    b'{"EventType":"vaccination","Severity":null}',
    b'{"EventType":["a"],"EventType":"vaccination","Severity":"low","Severity":"high"}',
    b'{"EventType":"vaccination","Severity":"low","Severity":null}',
    b'{"EventType":7,"Severity":true,"Details":-1.5,"Location":false,"Timestamp":"2024-11-30 03:00:00"}',
    b'{"EventType":"7","Severity":NaN,"Details":-Infinity,"Timestamp":20241130}',
    b'{"EventType":"[1]","Severity":"{}","Details":"null","Timestamp":["2024-11-30 03:00:00"]}',
    b'{"EventType":{"a":1},"Severity":"high"}',
    b'{"EventType":"vaccination","Details":[]}',
    *(
        json.dumps(
            {"EventType": "vaccination", "Severity": "low", key: value},
            ensure_ascii=False,
        ).encode()
        for key, limit in {"EventType": 50, "Severity": 20, "Location": 100}.items()
        for value in (
            "\N{HOSPITAL}" * limit,
            "x" * (limit + 1),
            "low" + " " * limit,
            "x" * limit + "\t",
        )
    ),
]

# Version 2 is a single leaf. Version 7 is missing some child nodes and split conditions, and its node 64 is unreachable.
_TREE_NODES = [
    (2, 1, None, None, None, 1, 0.6),
    (5, 1, "severity", None, ["high"], 0, 0.2),
    (5, 2, None, None, None, 1, 0.7),
    (5, 3, None, None, None, 0, 0.1),
    (7, 1, "severity", None, ["high", ""], 0, 0.2),
    (7, 2, "hour", 5.0, None, 1, 0.6),
    (7, 3, "details", None, [SPECIAL_CHARS_TEXT, None, "\N{SYRINGE} dose"], 0, 0.1),
    (7, 4, None, None, None, 1, 0.9),
    (
        7,
        5,
        "location",
        None,
        ["Paris", "Orléans", *(f"town {n}" for n in range(20))],
        1,
        0.55,
    ),
    (7, 6, "year", 2024.5, None, 1, 0.8),
    (7, 7, "event_type", None, None, 0, 0.05),
    (7, 11, "day", 15.0, None, 0, 0.3),
    (7, 12, None, None, None, 1, 0.9),
    (7, 13, None, None, None, 0, 0.4),
    (7, 14, None, None, None, 1, 1.0),
    (7, 15, "month", None, None, 0, 0.05),
    (7, 22, None, None, None, 0, 0.2),
    (7, 23, None, None, None, 1, 0.7),
    (7, 64, None, None, None, 1, 1.0),
]


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = _EDGE_CASE_PAYLOADS * 2
    for _ in range(200):
        timestamp = rng.choice(
            [str(at(minutes=rng.randrange(-4000, 4000)))] * 4
            + [rng.choice(_INVALID_TIMESTAMPS)]
        )
        values = [
            *map(rng.choice, (_TYPES, _SEVERITIES, _DETAILS, _LOCATIONS)),
            timestamp,
        ]
        keys = ("EventType", "Severity", "Details", "Location", "Timestamp")
        payloads.append(json.dumps(dict(zip(keys, values))).encode())
    rng.shuffle(payloads)
    last_offsets = {0: -1, 1: 2**16 - 20, 2**33: 2**40 - 20}
    records = []
    for index, payload in enumerate(payloads):
        partition = rng.choice(list(last_offsets))
        last_offsets[partition] += rng.choice([1] * 30 + [2, 70, 2**21, 2**41])
        delay = rng.choice([0] * 6 + [15, 16, 25, 75, 500])
        records.append(
            (
                partition,
                last_offsets[partition],
                at(minutes=15 * index - delay),
                payload,
            )
        )
    records.append((9, 5, at(microseconds=1), None))
    return records + rng.choices(records, k=40) + [records[7]] * 150


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    commits = [("idle", 77, 3, at(days=1)), ("late", 0, 2**62, at(days=50))]
    for partition, offset, *_ in rng.choices(messages[:250], k=40):
        group = rng.choice(
            ["health_events_consumer_group"] * (partition != 1) + ["audit"]
        )
        commits.append(
            (
                group,
                partition,
                offset + rng.choice([0, 1]),
                at(hours=12 * rng.randrange(-1, 6)),
            )
        )
    return commits + commits[5:9]


def _generate_events(rng: random.Random) -> list[tuple]:
    days = [day for day in range(DAYS) if day not in OUTAGE_DAYS]

    def random_timestamp():
        return at(
            days=rng.choice(days),
            minutes=10 * rng.randrange(144),
            microseconds=rng.choice([0, 0, 1, 120000]),
        )

    rows = [
        (
            rng.choice([random_timestamp()] * 20 + [None]),
            *map(rng.choice, (_LOCATIONS, _SEVERITIES, _TYPES, _DETAILS)),
        )
        for _ in range(1200)
    ]
    surges = {
        "Tours": (20,),
        "Orléans": (21, 23),
        "Le Mans, Gare": (19, 20),
        "East Cape": (15,),
        "West Cape": (16,),
    }
    surges |= {
        "Pole A": range(14, 30, 2),
        "Pole B": range(15, 29, 2),
        PLACES[-1][0]: (9,),
        PLACES[-2][0]: (9,),
    }
    for location, surge_days in surges.items():
        for day in surge_days:
            minutes = (0, 0, 30, 60, 91, 451)
            rows += [
                (
                    at(days=day, minutes=m),
                    location,
                    "high",
                    "emergency_incident",
                    "collapse",
                )
                for m in minutes
            ]
    rows += [
        (None, "Undated", "medium"),
        (None, "Undated", "high"),
        (at(days=DAYS), None),
        (at(days=DAYS), "Ab"),
    ]
    rows.append((at(days=3), "Tokyo", "low", "vaccination", "long\n" * 5000))
    rng.shuffle(rows)
    ids = [-3]
    for _ in rows:
        ids.append(ids[-1] + rng.choice([1] * 60 + [2, 5, 2**16, 2**42]))
    return [event(id_, *row) for id_, row in zip(ids, rows)]


def _generate_predictions(rng: random.Random, events: list[tuple]) -> list[tuple]:
    scored_events = [
        row for row in events if rng.random() < 0.8 and row[-1] != at(days=DAYS)
    ]
    predictions = [
        (row[0], rng.choice([int(row[2] == "high")] * 12 + [0, 1, None, 9]))
        for row in scored_events
    ]
    return [*predictions, (-50, 1), (2**60, None)]


def _generate_training_events(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(0, 1800, 3):
        severity = rng.choice(_SEVERITIES[:-1] + [None])
        details = rng.choice(_DETAILS + [f"note {row_id}"] * 6)
        timestamp = rng.choice(
            [str(at(hours=-rng.randrange(50, 5000)))] * 8
            + [rng.choice(_INVALID_TIMESTAMPS), None]
        )
        label = rng.choice([int(severity == "high")] * 25 + [0, 1, -1, 9, None])
        rows.append(
            (
                row_id,
                rng.choice(_TYPES + [None]),
                timestamp,
                rng.choice(_LOCATIONS[5:]),
                severity,
                details,
                label,
            )
        )
    return rows


def _generate_csv_lines(training_events: list[tuple]) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    prefix = "vaccination,2024-03-01 10:00:00"
    edge_case_suffixes = [
        ',"",low," a, ""b"" ",1',
        ',5" nail,low,a"",0',
        ',"Paris,low,fever,1',
        ',"Paris"x,low,fever,1',
        ', "Paris",low,"""",0',
        ',Paris,low,fever,"1"',
        ',Paris,low,"a,b"',
        ",Paris,low,fever,1,",
        ",Paris,low,back\\,1",
        *(f",Paris,-3,0.5,{label}" for label in ("yes", "1.0", " 1", "01", "")),
    ]
    files = {
        "a.csv": [
            HEADER,
            *(",".join(map(format_field, row[1:])) for row in training_events),
        ],
        "b.csv": [
            HEADER,
            "",
            " ",
            ",,,,,",
            '"',
            HEADER,
            HEADER.lower(),
            *(prefix + suffix for suffix in edge_case_suffixes),
        ],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    starts = [at(hours=2)]
    while starts[-1] < at(days=DAYS - 2):
        starts.append(
            starts[-1] + timedelta(minutes=rng.choice([0, 5, 5, 10, 10, 15, 20, 300]))
        )
    run_ids = rng.sample(range(len(starts)), len(starts))
    statuses = ["ok"] * 5 + ["failed", "killed", "OK"]
    ends = [
        rng.choice([start + timedelta(seconds=rng.randrange(900))] * 9 + [None])
        for start in starts
    ]
    return [(*run, rng.choice(statuses)) for run in zip(run_ids, starts, ends)]


def _build_tables() -> dict:
    rng = random.Random(7)
    messages = _generate_messages(rng)
    events = _generate_events(rng)
    training_events = _generate_training_events(rng)
    return {
        TOPIC_MESSAGES: messages,
        OFFSET_COMMITS: _generate_commits(rng, messages),
        HEALTH_EVENTS: events,
        PREDICTIONS: _generate_predictions(rng, events),
        TRAINING_EVENTS: training_events,
        TRAINING_LINES: _generate_csv_lines(training_events),
        MODEL_NODES: _TREE_NODES,
        LOCATION_COORDINATES: PLACES,
        SCORING_RUNS: _generate_runs(rng),
    }


EDGE_CASE_ROWS = _build_tables()


def odd(*schemas: TableSchema) -> dict[TableSchema, list[tuple]]:
    """Return the edge-case rows for the given tables, keyed by schema."""
    return {schema: EDGE_CASE_ROWS[schema] for schema in schemas}
