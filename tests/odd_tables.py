"""Small raw tables of edge-case data that satisfy only their key constraints.

All values are synthetic test data, including the deliberately malformed JSON and CSV text.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

USERS = [*range(1, 24), 2**40, 2**40 + 1]
ITEMS = [*range(100, 124), 2**41, 0]
TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "positive",
    "POSITIVE",
    " positive",
    "Good good, BAD\tterrible great\n",
    "\xa0no-break\xa0space\xa0",
    "\u2003Ünïcode ٣ digits 42 🙂\u3000",
    'quote " comma , back\\slash',
    "line\r\nbreak\rand\nmore",
    "a a a a",
]
TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 0, 0, 0, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 1),
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 24, 23, 59),
    datetime(2024, 3, 25),
    datetime(2024, 3, 31, 12),
]
PRICES = [
    None,
    *map(
        Decimal,
        "-5.00 -1.00 0.00 9.99 9.99 20.00 35.50 120.00 499.99 500.00 1000.00 1000.01 99999.00".split(),
    ),
]

API_FILES = {
    "api/1/1.json": '{"status": 200, "data": [{"id": 1, "name": "straße", "url": "u"}, {"id": "2", "name": 5}]}',
    "api/1/2.json": '{"status": 200, "data": [{"id": 99, "name": "too late", "url": "u"}]}',
    "api/2/1.json": '{"status": 429, "error": "slow down"}',
    "api/2/2.json": '{"status": 200, "data": [{"id": 3, "na',
    "api/2/3.json": '{"data": [7, null, "{}", {"ID": 4, "id": 5, "Name": "x", "URL": null, "url": "u"}, [], {}]}',
    "api/3/1.json": "",
    "api/3/2.json": '{"data": "[{\\"id\\": 1}]"}',
    "api/3/3.json": '{"data": [{"id": 1}]} trailing',
    "api/3/4.json": '{"data": [{"id": 6, "name": "fourth try", "url": "u"}]}',
    "api/4/2.json": '{"data": [{"id": 1.0}, {"id": 1e2}, {"id": 9223372036854775808}, {"id": -9223372036854775808}]}',
    "api/5/1.json": '{"data": []}',
    "api/5/2.json": '{"data": [{"id": 8}]}',
    "api/readme.json": '{"data": [{"id": 9}]}',
}
FEEDBACK_FILES = {
    "feedback/1.json": """[
        {"user_id": "1", "item_id": "100", "rating": 4.50}, {"user_id": "1", "item_id": "100", "rating": 4.50},
        {"user_id": "2", "item_id": "a,\\"b\\"\\n", "rating": -7}, {"user_id": "02", "item_id": "", "rating": 3.0},
        {"user_id": "3", "item_id": "100", "rating": "4"}, {"user_id": "3", "item_id": "100", "rating": true},
        {"user_id": 4, "item_id": " x ", "rating": 0.10, "note": "\\"rating\\": 1.10,"}, 5, null, "{}",
        {"user_id": null, "rating": {"rating": 2}}, {}]""",
    "feedback/2.json": json.dumps(
        [{"user_id": str(user), "item_id": "1", "rating": user % 5} for user in USERS]
    ),
    "feedback/3.json": '[{"user_id": "1", "item_id": "100", "rating": 1}',
    "feedback/4.json": '[{"user_id": "1", "item_id": "100", "rating": 1}]]',
    "feedback/5.json": '{"user_id": "1", "item_id": "100", "rating": 1}',
    "feedback/6.json": "[]",
    "feedback/7.json": "",
}
CSV_FILES = {
    "source/1.csv": (
        'id,name,date\n1,"a,b",2024-02-29\n\n-2,"say ""hi""\nagain",2023-02-29\n+3, x ,2024-1-1\n,,\n4\n5,a,,x'
    ),
    "source/deep/2.CSV": 'name,id,channel\r\n"one\r\ntwo",007,web\r\n\r\n"",9223372036854775808,\r\n5" disk,٣,"x"\r\n',
    "source/3.csv": "id,name,date\n",
    "source/4.csv": "",
    "source/5.csv": "\nID,name\n1,a\n1,a\n \n",
    "source/6.txt": "id,name,date\n1,not csv,2024-01-01\n",
}
OTHER_FILES = {
    "notes/empty": "",
    "notes/.hidden": "h",
    "notes/_a b%20.tar.GZ": "é🙂",
    "..dots": "x",
    "top.": "y",
}


def event(**overrides) -> str:
    """Return a valid interaction event as JSON with ``overrides`` applied. Fields set to ``...`` are omitted."""
    fields = {
        "event_id": "0123456789abcdef01234567",
        "event_type": "interaction",
        "timestamp": "2024-03-25T10:00:00.123Z",
        "user_id": "1",
        "metadata": {"interaction_type": "click", "item_id": "100"},
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...},
        ensure_ascii=False,
    )


def _make_feedback_event(text) -> dict:
    return {
        "event_type": "feedback",
        "metadata": {"feedback_text": text, "recommendation_id": "9"},
    }


def _make_recommendation_event(items) -> dict:
    return {
        "event_type": "recommendation",
        "metadata": {"recommendation_items": items, "item_id": None},
    }


# Inbound messages paired with the first expected validation error (None if valid).
INBOUND_EVENT_CASES = [
    (event(), None),
    (
        event(
            event_id="0123456789ABCDEF01234567", timestamp="2024-02-29t23:59:59-05:30"
        ),
        None,
    ),
    (event(event_id="a" * 24, **_make_feedback_event("🙂" * 1000)), None),
    (event(event_id="b" * 24, **_make_recommendation_event([])), None),
    (event(event_id="c" * 24, **_make_recommendation_event(["1", "2"])), None),
    (' {"user_id": 5, ' + event()[1:] + "\n", None),
    (None, "not_json"),
    ("ping", "not_json"),
    (event()[:-1], "not_json"),
    (event() + "}", "not_json"),
    (f"[{event()}]", "not_json"),
    (event().replace('"', "'"), "not_json"),
    (event(user_id="tab").replace("tab", "\t"), "not_json"),
    ("{}", "missing_field"),
    (event(user_id=1), "missing_field"),
    (event(timestamp=None, extra=1), "missing_field"),
    (event(Metadata=None, event_id="x"), "unknown_field"),
    (event(event_id="a" * 24 + "\n"), "bad_id"),
    (event(event_id="g" * 24), "bad_id"),
    (event(event_type="Interaction"), "bad_type"),
    (event(timestamp="2024-03-25T10:00:00"), "bad_time"),
    (event(timestamp="2023-02-29T10:00:00Z"), "bad_time"),
    (event(timestamp="2024-03-25T24:00:00Z"), "bad_time"),
    (event(metadata=...), "bad_metadata"),
    (event(metadata='{"interaction_type": "click", "item_id": "100"}'), "bad_metadata"),
    (event(metadata=[{"interaction_type": "click", "item_id": "100"}]), "bad_metadata"),
    (event(metadata={"interaction_type": "buy", "item_id": "100"}), "bad_metadata"),
    (event(metadata={"interaction_type": "view", "item_id": 100}), "bad_metadata"),
    (
        event(metadata={"interaction_type": "view", "item_id": "100", "screen": None}),
        "bad_metadata",
    ),
    (
        event(
            metadata={"interaction_type": "view", "item_id": "100", "feedback_text": 1}
        ),
        "bad_metadata",
    ),
    (event(**_make_feedback_event("x" * 1001)), "bad_metadata"),
    (event(**_make_feedback_event(None)), "bad_metadata"),
    (event(**_make_recommendation_event(["1", None])), "bad_metadata"),
    (event(**_make_recommendation_event([1])), "bad_metadata"),
    (event(**_make_recommendation_event("[]")), "bad_metadata"),
]
REQUEST_BODIES = [
    None,
    "",
    "[1, 100]",
    '{"user_id": 1, "item_id": 100} x',
    '{"user_id": 1}',
    '{"user_id": "1"}',
    '{"user_id": 1.0, "item_id": null}',
    '{"user_id": 1e2, "item_id": 100}',
    '{"user_id": true, "item_id": 100}',
    '{"user_id": 9223372036854775808, "item_id": 100}',
    '{"user_id": null, "item_id": 100}',
    '{"user_id": 1, "item_id": -1}',
    '{"user_id": 0, "item_id": 0, "slot": {}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_list(factory, max_length: int) -> list:
        return [factory() for _ in range(rng.randint(0, max_length))]

    def make_key_value_pairs(prefix: str, keys: list, values: list) -> list | None:
        return pick(
            None,
            *[
                random_list(
                    lambda: pick(
                        None,
                        *[
                            {
                                f"{prefix}_key": pick(*keys),
                                f"{prefix}_value": pick(*values),
                            }
                        ]
                        * 5,
                    ),
                    6,
                )
            ]
            * 4,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_factor_rows(id_col: str, ids: list[int]) -> list[dict]:
        vectors = [[rng.randint(-32, 96) / 64 for _ in range(10)] for _ in ids]
        base_vector = vectors[-1]
        vectors[2:11] = (
            None,
            [],
            [1.0] * 4 + [6.0],
            [0.0] * 10,
            [None, *base_vector[1:]],
            [
                math.nan,
                math.inf,
                *base_vector[2:],
            ],
            base_vector,
            [2 * x for x in base_vector],
            [-x for x in base_vector],
        )
        return [
            {id_col: entity_id, "features": vector}
            for entity_id, vector in zip(ids, vectors)
        ]

    def make_recommended_items_json() -> str:
        def make_entry():
            valid_entry = {
                "item_id": pick(*ITEMS[:8], 2**41),
                "score": pick(-1, 2.5, 2.5, 3, 4.25, 4.75),
            }
            return pick(
                *[valid_entry] * 8,
                {"item_id": "100", "score": 1},
                {"item_id": 101, "score": "9"},
                {"item_id": 1.5},
                7,
                None,
            )

        return pick(
            *[json.dumps(random_list(make_entry, 16))] * 8,
            "[]",
            "null",
            '{"error": "timeout"}',
            '[{"item_id": 100, "sco',
        )

    def make_flat_payload(topic: str) -> str:
        if topic == "user_feedback":
            fields = {
                "user_id": pick("1", "1", 1),
                "recommendation_id": "9",
                "feedback_text": pick(*TEXTS),
                "feedback_date": "soon",
            }
        else:
            fields = {
                "user_id": pick("1", "1", "2", "03", 4, str(2**40)),
                "interaction_type": pick("click", "view", "View", None),
                "n": pick(1, 2, 3),
            }
        return pick(*[json.dumps(fields)] * 6, "ping", None)

    ratings = [
        None,
        *map(
            Decimal,
            "0.0 6.0 1.0 1.0 1.5 2.0 2.5 3.0 3.0 3.5 4.0 4.0 4.5 5.0 5.0".split(),
        ),
    ]
    category_parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
        7: 99,
        8: 7,
        9: 9,
        10: 11,
        11: 10,
        12: 11,
        13: None,
    }
    messages = [("inbound", payload) for payload, _ in INBOUND_EVENT_CASES]
    messages += [
        (topic, make_flat_payload(topic))
        for topic in [
            "user_interactions",
            "user_interactions",
            "user_feedback",
            "Inbound",
        ]
        * 30
    ]
    return {
        "user_accounts": [
            {
                "user_id": user,
                "username": pick(None, "", "ann", "Ann", f"u{user}"),
                "email": pick(None, "a@shop.example", f"{user}@shop.example"),
                "status": pick(
                    None, "active", "active", "inactive", "banned", "Banned"
                ),
                "age": pick(None, -1, 25, 26, 40, 200),
                "gender": pick(None, "", "male", "female", "other", "Male"),
                "country": pick(None, "", "Z", "a", "É", "🙂", "\uffee"),
                "city": pick(None, "", "Town"),
                "monthly_income": pick(*PRICES),
                "role_names": pick(
                    None,
                    random_list(lambda: pick(None, "", "admin", "Admin", "member"), 5),
                ),
                "preferences": make_key_value_pairs(
                    "preference",
                    [
                        None,
                        "theme",
                        "Theme",
                        "city",
                        "average_rating",
                        "weight.a",
                        "weight.a",
                        "weight.b",
                    ],
                    [None, "", "0", "2", "0.5", "1.", "-1", "1e1", "3\n"],
                ),
            }
            for user in [*USERS[1:], 77, 78]
        ],
        "item_catalog": [
            {
                "item_id": item,
                "item_name": pick(None, "", "lamp", "lamp", "🙂" * 255, "x" * 256),
                "category_id": pick(None, 1, 3, 3, 3, 6, 8, 9, 12, 50),
                "genre": pick(None, "", "a", "a", "b", "A"),
                "tags": pick(
                    None,
                    "x,y",
                    *[
                        ",".join(
                            random_list(
                                lambda: pick(
                                    "",
                                    "x",
                                    "x",
                                    "y",
                                    " y",
                                    "Y",
                                    "z🙂",
                                    "polygenelubricants",
                                ),
                                5,
                            )
                        )
                    ]
                    * 6,
                ),
                "price": pick(*PRICES),
                "stock_quantity": pick(None, 0, 5),
                "status": pick(
                    None,
                    "available",
                    "available",
                    "unavailable",
                    "discontinued",
                    "gone",
                ),
                "created_at": pick(None, *TIMES[:2]),
                "attributes": make_key_value_pairs(
                    "attribute",
                    [None, "color", "Color", "color ", "brand", "weight_g", "size"],
                    [None, "", "red", "5"],
                ),
            }
            for item in [*ITEMS[1:], 500, 501, 502]
        ],
        "item_categories": [
            {
                "category_id": category_id,
                "category_name": pick("", "a > b", f"c{category_id}"),
                "parent_category_id": parent_id,
                "created_at": TIMES[0],
            }
            for category_id, parent_id in category_parents.items()
        ],
        "item_feed": add_duplicates(
            [
                {
                    "item_id": pick(None, *ITEMS),
                    "source_name": pick("shop", "outlet", "legacy", "a/b=c", ""),
                    "category": pick(
                        None, "", "toys", "toys", "toys", "Toys ", "unknown"
                    ),
                    "price": pick(*PRICES),
                    "is_active": pick(None, False, True, True, True),
                    "stock_quantity": pick(None, 0, 3, 1000),
                    "updated_at": pick(None, *TIMES),
                    "listed_on": pick(
                        None,
                        "",
                        "2024-02-29",
                        "2023-02-29",
                        "2024-2-9",
                        " 2024-01-01",
                        "2024-01-01\n",
                    ),
                    "description": pick(*TEXTS),
                    "units_sold": pick(None, -2, -1, 0, 7),
                    "age_days": pick(None, 0, 2, 4, 5, 10),
                    "import_note": pick(None, ""),
                }
                for _ in range(150)
            ]
        ),
        "ratings": add_duplicates(
            [
                {
                    "rating_id": i,
                    "user_id": pick(USERS[1], pick(*USERS), pick(*USERS)),
                    "item_id": pick(ITEMS[1], pick(*ITEMS), pick(*ITEMS)),
                    "rating": pick(*ratings),
                    "review": pick(*TEXTS),
                    "rated_at": pick(*TIMES),
                }
                for i in range(480)
            ]
        ),
        "purchases": [
            {
                "transaction_id": 3 * i,
                "user_id": pick(*USERS),
                "item_id": pick(ITEMS[1], pick(*ITEMS)),
                "transaction_date": pick(*TIMES),
                "quantity": pick(None, -1, 0, 1, 2),
                "list_price": pick(*PRICES),
                "total_amount": pick(*PRICES),
                "status": pick(
                    None,
                    "completed",
                    "completed",
                    "completed",
                    "Completed",
                    "failed",
                    "🙂",
                ),
            }
            for i in range(160)
        ],
        "served_lists": [
            {
                "recommendation_id": i,
                "user_id": pick(*USERS[:12]),
                "recommender": pick(None, "CF", *["cf", "mf", "dl"] * 3),
                "model_version": pick(None, "", "V2", "v1", "v2", "v2", "v3", "v3"),
                "confidence": pick(None, 50, 50, 90),
                "recommended_items": make_recommended_items_json(),
                "generated_at": pick(*TIMES[:3]),
            }
            for i in range(140)
        ],
        "inference_log": add_duplicates(
            [
                {
                    "request_id": i,
                    "requested_at": pick(*TIMES) + timedelta(seconds=pick(0, 59, 60)),
                    "endpoint": pick(
                        "/predict", "/predict", "/predict-detailed", "/Predict", ""
                    ),
                    "request_body": pick(
                        pick(*REQUEST_BODIES),
                        json.dumps({"user_id": pick(*USERS), "item_id": pick(*ITEMS)}),
                    ),
                    "status_code": pick(None, 200, 200, 200, 500),
                    "latency_ms": pick(None, -1, 0, 200, 201, 2**31 - 1),
                    "model_version": pick(None, "", "v2", "v2", "v3", "v3"),
                    "prediction": pick(
                        None,
                        math.nan,
                        math.inf,
                        -math.inf,
                        -0.25,
                        0.0,
                        0.1,
                        0.3,
                        0.5,
                        0.5,
                        0.75,
                        1.0,
                        2.25,
                    ),
                    "outcome": pick(None, True, False, False),
                }
                for i in range(260)
            ]
        ),
        "user_factors": make_factor_rows("user_id", [*USERS[:-1], 999]),
        "item_factors": make_factor_rows("item_id", [*ITEMS, 999]),
        "bus_messages": [
            {
                "message_id": i,
                "topic": topic,
                "partition_no": 0,
                "msg_value": payload,
                "appended_at": pick(*TIMES),
            }
            for i, (topic, payload) in enumerate(messages)
        ],
        "lake_files": [
            {
                "file_path": path,
                "modified_at": pick(*TIMES, datetime(2030, 1, 1)),
                "file_text": text,
            }
            for path, text in {
                **API_FILES,
                **FEEDBACK_FILES,
                **CSV_FILES,
                **OTHER_FILES,
            }.items()
        ],
    }
