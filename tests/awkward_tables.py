"""Small input tables in which nearly every value is an edge case.

All data here is synthetic: the ids, the addresses, the model traffic and the deliberately corrupted CSV
and JSON. Values are drawn from short lists so that ties, duplicates and equal timestamps are common.
"""

import json
from collections.abc import Collection, Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom import schemas
from tagloom.feed_layout import FEED_COLUMNS, PLACEHOLDER_ID, FieldKind

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Midnight in Taipei; the wall-clock time 2.5 hours later falls in the Los Angeles DST gap on that date.
MIDNIGHT = datetime(2025, 3, 8, 16, tzinfo=UTC)
TICK = timedelta(microseconds=1)
DELIVERIES = [
    MIDNIGHT - timedelta(hours=9),
    MIDNIGHT - TICK,
    MIDNIGHT,
    MIDNIGHT + timedelta(hours=2.5),
]

IDS = [
    None,
    "",
    " c1",
    "C1",
    "c1",
    "c2",
    "c3",
    'c"4,',
    "客戶",
    "😀",
    "～",
    PLACEHOLDER_ID,
]
TAGS = [
    "MY_FOODIE",
    "MY_GAMING",
    "MY_3C",
    "MY_ELDERLY",
    "I_VIP",
    "P_CUBECARD_NA",
    "P_XYZCouponLTD",
    "I_FA",
]
EDGE_CASE_TAGS = [None, "", " ", f"{WIDE_SPACE}MY_3C\t", f"I_VIP{HARD_SPACE}", "my_3c"]
EDGE_CASE_TAGS += ["it's", "a\\%${spark.master}", "標籤", " I_DONTMKT"]
TEXTS = [
    None,
    "",
    " ",
    "x",
    "X",
    "x ",
    '說 "好", {tags} %s\\n',
    "one\r\ntwo\nthree\r",
    "😀" * 1500,
    "long " * 500,
]
GROUPS = ["g1", "g2", "G3", " g1", "g/4=%", "g'5", "組", "😀", "～", "g6", "g7", "g8"]

FIELD_VALUES_BY_KIND = {
    FieldKind.ID: IDS,
    FieldKind.FLAG: [
        "true",
        "TRUE",
        "tRuE",
        " true",
        "Y",
        "1",
        "ｔｒｕｅ",
        "",
        None,
        "FALSE",
        *["false"] * 20,
    ],
    FieldKind.SCORE: [
        None,
        None,
        -1,
        0,
        49,
        50,
        99,
        100,
        699,
        700,
        749,
        750,
        999,
        1000,
        1001,
        2**63 - 1,
        -(2**63),
    ],
    FieldKind.CATEGORY: ["UNDER25", "under25", "H", "h", "S", "N", None],
    FieldKind.PRESENCE: [
        None,
        None,
        None,
        "false",
        '"',
        '""',
        'a,"b"',
        "back\\",
        "#" + "x" * 9000,
    ],
    FieldKind.UNUSED: [None, "", " "],
}


def _random_tags(random: Random) -> list[str | None]:
    return random.choices(
        TAGS * 3 + EDGE_CASE_TAGS, k=random.choice([0, 1, 1, 2, 3, 5, 14])
    )


def _random_timestamp(random: Random) -> datetime:
    return (
        MIDNIGHT
        + timedelta(minutes=15 * random.randint(-9, 9))
        + TICK * random.choice([0, 0, 0, 1])
    )


def _random_record(random: Random) -> list:
    return [random.choice(FIELD_VALUES_BY_KIND[kind]) for kind in FEED_COLUMNS.values()]


def csv_line(values: list, quote_all: bool = False) -> str:
    texts = ("" if value is None else str(value) for value in values)
    fields = (
        (
            '"' + text.replace('"', '""') + '"'
            if quote_all or {'"', ","} & set(text)
            else text
        )
        for text in texts
    )
    return ",".join(fields)


def _generate_feature_feed(random: Random) -> Iterator[tuple]:
    for _ in range(70):
        yield from [
            (*_random_record(random), random.choice(DELIVERIES))
        ] * random.choice([1, 1, 1, 3])


def _generate_feed_lines(random: Random) -> Iterator[tuple]:
    def make_line_with_score(score: str) -> str:
        return ",".join(["c9", *[""] * 19, score, *[""] * 53])

    # Synthetic test data: unusual but accepted lines, and deliberately malformed lines.
    accepted = [
        None,
        "",
        *map(make_line_with_score, ["+750", "-0", '"700"', '""', "0" * 30 + "800"]),
    ]
    invalid_scores = [
        "1.0",
        " 5",
        "٣",
        "9223372036854775808",
        "+",
        '"5" ',
        '5"',
        '"5',
        '"5"""',
        '"1,2"',
        "1,2",
    ]
    malformed = [
        " ",
        "a;b",
        ",".join(FEED_COLUMNS),
        "," * 72,
        *map(make_line_with_score, invalid_scores),
    ]
    for delivery, extra_lines in zip(
        DELIVERIES, [malformed, accepted, accepted, [" "]], strict=True
    ):
        for file_name, header in [
            ("feed.csv", BYTE_ORDER_MARK + "HEADER"),
            ("名/2.csv", None),
        ]:
            lines = [
                header,
                *(
                    csv_line(_random_record(random), random.random() < 0.3)
                    for _ in range(8)
                ),
                *extra_lines,
            ]
            yield from (
                (file_name, delivery, line_number, line)
                for line_number, line in enumerate(lines, 1)
            )


def _generate_tag_rules(random: Random) -> Iterator[tuple]:
    yield from ((tag, 700, True) for tag in TAGS[:-1])
    yield from [
        ("MY_FOODIE", 700, True),
        ("MY_FOODIE", 1000, True),
        ("MY_3C", 1, False),
        ("MY_CVS", 2**63 - 1, True),
    ]
    yield from [
        ("I_FA", None, True),
        ("I_FA", 1, None),
        (None, 1, True),
        ("my_3c", 0, True),
        (" I_YOUTH", 0, True),
    ]


def _generate_marketing_groups(random: Random) -> Iterator[tuple]:
    tag_lists = [
        None,
        [],
        [None],
        TAGS[:2],
        TAGS[1::-1],
        ["I_VIP"],
        *(_random_tags(random) for _ in GROUPS),
    ]
    for group, tags in zip(reversed(GROUPS), tag_lists, strict=False):
        yield group, tags, *random.choices(TEXTS, k=4)


def _generate_run_status(random: Random) -> Iterator[tuple]:
    yield from ((f"2025030{day}", day not in (3, 8)) for day in (1, 2, 3, 5, 6, 7, 8))


def _generate_customer_tags(random: Random) -> Iterator[tuple]:
    for day in (2, 3, 4, 5, 6, 7, 8):
        for customer_id in [*IDS, *(f"d{n}" for n in range(30))]:
            if random.random() < 0.85:
                yield customer_id, _random_tags(random), f"2025030{day}"


def _generate_assignment_log(random: Random) -> Iterator[tuple]:
    yield "202503020000", None, None, "g1", None
    for _ in range(90):
        run_id = random.choice(
            [
                "202503010600",
                "202503011800",
                "202503030600",
                "202503040600",
                "202503090600",
            ]
        )
        tag_lists = [None, [], ["I_VIP"], TAGS[:2], _random_tags(random)]
        row = run_id, *map(
            random.choice, [IDS, tag_lists, ["", "組", "g6", "g6", "gone"], tag_lists]
        )
        yield from [row] * random.choice([1, 1, 2])


def _generate_group_uploads(random: Random) -> Iterator[tuple]:
    tag_literals = [
        None,
        "[]",
        "['I_VIP']",
        "['MY_3C', 'I_FA']",
        "['MY_3C','I_FA']",
        '["I_FA"],',
        "MY_FOODIE,MY_GAMING",
    ]
    for file_name, uploaded_at in sorted(
        {
            (random.choice(["a.csv", "b.csv", "表.csv"]), _random_timestamp(random))
            for _ in range(45)
        }
    ):
        for row_index in range(random.randint(1, 7)):
            group = random.choice([*GROUPS, None, None, "unknown"])
            yield file_name, uploaded_at, row_index + 2, group, random.choice(
                tag_literals
            ), *random.choices(TEXTS[:8], k=4)


def _generate_upload_events(random: Random) -> Iterator[tuple]:
    def maybe_replace(default, *alternatives):
        return (
            default if random.random() < 0.9 else random.choice([None, *alternatives])
        )

    for entry_id in range(120):
        author = maybe_replace(
            (
                random.choice(
                    [None, "", " ", "a@example.com", "A@example.com", "b@example.com"]
                ),
            )
        )
        resource_name = maybe_replace(
            "projects/_/buckets/group-sheets/objects/"
            + random.choice(["a.csv", "表.csv", "A.csv", ""])
        )
        resource = maybe_replace(
            (
                maybe_replace("gcs_bucket", "GCS_BUCKET"),
                maybe_replace((maybe_replace("group-sheets", "other"),)),
            )
        )
        payload = maybe_replace(
            (
                maybe_replace("storage.objects.create", "storage.objects.get"),
                resource_name,
                author,
            )
        )
        log_name = "projects/demo/logs/" + random.choice(
            ["activity", *["data_access"] * 9]
        )
        yield from [
            (entry_id, _random_timestamp(random), log_name, resource, payload)
        ] * random.choice([1, 1, 2])


def _generate_model_requests(random: Random) -> Iterator[tuple]:
    # Synthetic test data: chat turns and deliberately malformed requests.
    turn = {
        "parts": [{"text": '說 "hi"\n'}, {"text": None}, {}, None, {"text": ""}],
        "role": "model",
    }
    valid_bodies = [
        {
            "contents": [turn, {"role": "user"}, None, turn],
            "system_instruction": turn,
            "extra": [1],
        },
        {"contents": [{"parts": [{"text": "😀" * 2000}]}]},
        {"contents": [{"parts": [{"text": "x" * 2001}]}], "system_instruction": None},
        {"contents": [{"parts": [{"text": " "}]}], "system_instruction": {}},
    ]
    invalid_bodies = [
        {},
        None,
        5,
        [valid_bodies[0]],
        {"contents": turn},
        {"contents": [{"parts": [{"text": 5}]}]},
    ]
    invalid_bodies += [
        {"contents": [{"parts": [{"text": ""}]}]},
        {"contents": [turn], "system_instruction": "be brief"},
    ]
    valid_json = json.dumps(valid_bodies[0])
    malformed_json = [
        None,
        "",
        valid_json[:-1],
        valid_json + "x",
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        str(valid_bodies[3]),
    ]
    for request_id, request in enumerate(
        [
            *map(json.dumps, valid_bodies + invalid_bodies),
            f" {valid_json}\n",
            *malformed_json,
        ]
    ):
        row = (
            request_id,
            _random_timestamp(random),
            random.choice([*GROUPS[:4], None, "gone"]),
            request,
        )
        yield from [row] * random.choice([1, 2])


def _generate_model_responses(random: Random) -> Iterator[tuple]:
    def make_response(*texts, **fields) -> dict:
        content = {"parts": [{"text": text} for text in texts]}
        return {"candidates": [{"content": content, "finish_reason": "STOP"}], **fields}

    # Synthetic test data: model responses, some deliberately malformed.
    usage = {"prompt_tokens": 7, "output_tokens": 3}
    padded = make_response(f'{WIDE_SPACE}說 "好"\n', None, "二 ", usage=usage)
    bodies = [
        padded,
        make_response("ok", usage={"output_tokens": 1}),
        make_response("ok"),
    ]
    bodies += [
        make_response(HARD_SPACE, usage=usage),
        make_response(),
        {},
        {"candidates": []},
        {"candidates": [None]},
        None,
        [],
    ]
    bodies += [
        make_response(5),
        make_response("ok", usage={"prompt_tokens": "7"}),
        make_response("ok", usage=[]),
        {"candidates": "none"},
    ]
    valid_json = json.dumps(bodies[0])
    responses = [
        *map(json.dumps, bodies),
        *[valid_json] * 6,
        None,
        "",
        valid_json[:-1],
        valid_json + "}",
    ]
    for response_id in range(110):
        request_id = random.choice([0, 0, *range(30)])
        error = random.choice([*[None] * 8, "", "timed out"])
        yield from [
            (
                response_id,
                request_id,
                _random_timestamp(random),
                responses[response_id % len(responses)],
                error,
            )
        ] * random.choice([1, 2])


TABLES = {
    "feature_feed": (schemas.FEATURE_FEED, _generate_feature_feed),
    "feed_lines": (schemas.FEED_LINES, _generate_feed_lines),
    "tag_rules": (schemas.TAG_RULES, _generate_tag_rules),
    "marketing_groups": (schemas.MARKETING_GROUPS, _generate_marketing_groups),
    "run_status": (schemas.RUN_STATUS, _generate_run_status),
    "customer_tags": (schemas.CUSTOMER_TAGS, _generate_customer_tags),
    "assignment_log": (schemas.ASSIGNMENT_LOG, _generate_assignment_log),
    "group_uploads": (schemas.GROUP_UPLOADS, _generate_group_uploads),
    "upload_events": (schemas.UPLOAD_EVENTS, _generate_upload_events),
    "model_requests": (schemas.MODEL_REQUESTS, _generate_model_requests),
    "model_responses": (schemas.MODEL_RESPONSES, _generate_model_responses),
}


def write(output_dir: Path, emptied: Collection[str] = (), seed: int = 0) -> str:
    """Write all tables to `output_dir` as Parquet and return its path. Tables listed in `emptied` have no rows."""
    for name, (ddl, generate_rows) in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [] if name in emptied else generate_rows(Random(f"{name} {seed}"))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
