"""Small input tables sampled from a few edge-case values, so that ties, nulls and key collisions are common.

All data, including the deliberately corrupted JSON, is synthetic test data.
"""

import json
import math
from datetime import date, timedelta
from random import Random

from tests.building import utc_time, path, make_response

PATHS = [
    *(
        path(name)
        for name in (
            "vm-a",
            "vm-b",
            "db",
            "default",
            'copy of "x", old ',
            "café",
            "café",
        )
    ),
    *(
        path(name)
        for name in ("\U00020bb7", "ｄb", "two\nlines", "back\\slash", "n" * 1200)
    ),
    path("default", provider="cloud.network"),
    path("default", subscription="sub-1"),
    path("a_b", subscription="c"),
    path("a", subscription="b_c"),
    path("vm-a").replace("resourcegroups", "resourceGroups"),
    path("vm-a") + "/",
    "no-slash",
    "",
    None,
]
GROUPS = ["rg-app"] * 6 + ["RG-APP", " rg-app", "", None]
CURRENCIES = ["BRL"] * 5 + ["USD", "", None]
AMOUNTS = [
    0.0,
    0.0,
    -0.0,
    1.0,
    1.0,
    2.0,
    2.5,
    8.0,
    0.1,
    0.2,
    0.3,
    100.0,
    101.005,
    -3.0,
    0.0004,
]
COSTS = [*AMOUNTS, *AMOUNTS, None, None, math.nan, math.inf, -math.inf]
JSON_COSTS = [
    *AMOUNTS,
    *AMOUNTS,
    7,
    None,
    "4.5",
    "1e-3",
    " 6 ",
    "n/a",
    "1,5",
    "1.5d",
    "",
    "NaN",
    "1e999",
    True,
    [1],
]
DAYS = ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-02"]
TIMES = ["00:00", "00:05", "01:05", "02:06", "11:55", "23:50", "23:55"]
MINUTES = [f"{day}T{time}" for day in DAYS for time in TIMES]
INVALID_MINUTES = [
    *(
        "2023-02-29T10:00",
        "2024-03-09T24:00",
        "2024-03-09T10:60",
        "2024-03-09T10:00:00",
        "2024-03-09 10:00",
    ),
    *(
        "2024-03-09T10:00\n",
        " 2024-03-09T10:00",
        "2024-3-9T10:00",
        "2024_02_28_00_05",
        "20240309",
        "soon",
        "",
        None,
    ),
]
INGEST_DAYS = [
    *DAYS,
    *DAYS,
    "2024-03-03",
    "2024-03-03",
    "2024-02-30",
    "0 day/unknown",
    "",
]
INVALID_PAYLOADS = [
    "",
    "  ",
    "null",
    "[]",
    "7",
    '"text"',
    "timeout",
    "{'ResourceId': 'x'}",
]
COLUMNS = ["PreTaxCost", "UsageDate", "ResourceGroup", "ResourceId", "Currency"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    bronze_rows = _random_bronze_rows(rng)
    return {
        "bronze_costs": bronze_rows,
        "cost_responses": [_random_response(rng, poll_id) for poll_id in range(120)],
        "cost_messages": _messages(rng),
        "landing_files": _random_landing_files(rng, bronze_rows),
        "daily_exports": _with_duplicates(
            rng, [_random_export_row(rng, row_id) for row_id in range(1500)]
        ),
        "export_lines": _with_duplicates(
            rng, [_random_export_line(rng) for _ in range(200)]
        ),
        "usage_charges": _with_duplicates(
            rng, [_random_charge(rng, charge_id) for charge_id in range(400)]
        ),
        "stored_resources": [
            _random_stored_resource(rng, key) for key in rng.sample(range(-5, 500), 40)
        ],
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_record_values(rng: Random, costs: list) -> tuple:
    minute = rng.choice(MINUTES if rng.random() < 0.9 else INVALID_MINUTES)
    return (
        rng.choice(costs),
        minute,
        rng.choice(GROUPS),
        rng.choice(PATHS),
        rng.choice(CURRENCIES),
    )


def _random_bronze_rows(rng: Random) -> list[tuple]:
    records = [_random_record_values(rng, COSTS) for _ in range(900)]
    records += [
        (0.0, minute, "rg-idle", path("never-charged"), "BRL")
        for minute in MINUTES[-3:]
    ]
    records += [
        (cost, minute, None, path("idle"), "BRL")
        for cost, minute in [(5.0, MINUTES[0]), (0.0, MINUTES[-1])]
    ]
    return [
        (*record, rng.choice(INGEST_DAYS)) for record in _with_duplicates(rng, records)
    ]


def _maybe_corrupt(rng: Random, text: str) -> str:
    if rng.random() < 0.85:
        return text
    return rng.choice(
        [
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            text + text,
            f"[{text}]",
            *INVALID_PAYLOADS,
        ]
    )


def _random_json(rng: Random, fields: dict) -> str:
    items = [
        (name if rng.random() < 0.97 else name.lower(), value)
        for name, value in fields.items()
    ]
    rng.shuffle(items)
    separators = rng.choice([(",", ":"), (" , ", " : ")])
    return _maybe_corrupt(
        rng,
        json.dumps(dict(items), ensure_ascii=rng.random() < 0.5, separators=separators),
    )


def _random_record(rng: Random) -> str:
    return _random_json(
        rng,
        {
            **dict(zip(COLUMNS, _random_record_values(rng, JSON_COSTS), strict=True)),
            "Tags": {"ResourceId": "x"},
        },
    )


def _random_response(rng: Random, poll_id: int) -> tuple:
    columns = rng.sample([*COLUMNS, "Extra"], 6)[
        : rng.choice([6, 6, 6, 5])
    ] + rng.choice([[], [], ["Currency"]])
    rows = []
    for _ in range(rng.choice([0, 3, 8, 8])):
        fields = dict(
            zip(COLUMNS, _random_record_values(rng, JSON_COSTS), strict=True)
        ) | {"UsageDate": 20240228, "Extra": False}
        values = [fields[name] for name in columns]
        rows.append(
            rng.choice(
                [values] * 8
                + [values[:-2], [*values, "surplus"], [], None, 5, {"a": 1}]
            )
        )
    malformed_bodies = [
        "{}",
        '{"properties": 5}',
        '{"properties": {"rows": []}}',
        '{"properties": {"columns": [], "rows": {}}}',
    ]
    body = rng.choice(
        [_maybe_corrupt(rng, make_response(columns, rows))] * 20
        + [*malformed_bodies, None]
    )
    polled_at = utc_time("2024-02-28T23:52") + timedelta(
        minutes=5 * rng.randrange(4), seconds=rng.uniform(0, 59)
    )
    status = rng.choice([200] * 12 + [204, 399, 400, 503, None])
    return poll_id, rng.choice(["sub-0", "SUB-0", ""]), polled_at, status, body


def _messages(rng: Random) -> list[tuple]:
    payloads = _with_duplicates(rng, [_random_record(rng) for _ in range(700)] + [None])
    offsets = rng.sample(range(5000), len(payloads))
    delays = [timedelta(seconds=seconds) for seconds in (-0.5, 0, 299.999, 300.5, 301)]
    return [
        (offset, utc_time(rng.choice(MINUTES)) + rng.choice(delays), payload)
        for offset, payload in zip(offsets, payloads, strict=True)
    ]


def _random_landing_files(rng: Random, bronze_rows: list[tuple]) -> list[tuple]:
    bronze_json = [
        json.dumps(dict(zip(COLUMNS, row[:5], strict=True)))
        for row in bronze_rows
        if math.isfinite(row[0] or 0)
    ]
    name_templates = ["inbound/{}.json"] * 8 + [
        "inbound/_{}.json",
        "inbound/.{}.json",
        "inbound/retry/{}.json",
    ]
    name_templates += [
        "inbound/{}.JSON",
        "inbound/{}.json.tmp",
        "inbound_old/{}.json",
        "x/inbound/{}.json",
    ]
    ages = [timedelta(seconds=seconds) for seconds in (0, 60, 3600, 3600.001, 90_000)]
    files = []
    for index in range(150):
        lines = [
            rng.choice([_random_record(rng), rng.choice(bronze_json), " "])
            for _ in range(rng.choice([1, 1, 3]))
        ]
        text = rng.choice([rng.choice(["\n", "\r\n"]).join(lines)] * 20 + [None])
        files.append(
            (
                rng.choice(name_templates).format(index),
                utc_time("2024-03-04T00:30") - rng.choice(ages),
                1,
                text,
            )
        )
    return files


def _random_billing_day(rng: Random) -> int | None:
    day = date(2023, 11, 20) + timedelta(
        days=rng.choice([*range(25), *range(27, 36), *range(80, 90)])
    )
    return rng.choice(
        [int(f"{day:%Y%m%d}")] * 60
        + [20230229, 20231301, 202311, 0, -2023112, 202311200, None]
    )


def _random_export_row(rng: Random, row_id: int) -> tuple:
    cost, _, group, resource, currency = _random_record_values(rng, COSTS)
    return (
        f"{row_id:024x}",
        "2024-03-01.json",
        cost,
        _random_billing_day(rng),
        group,
        resource,
        currency,
    )


def _random_export_line(rng: Random) -> tuple:
    fields = dict(zip(COLUMNS, _random_record_values(rng, JSON_COSTS), strict=True))
    day = _random_billing_day(rng)
    fields["UsageDate"] = rng.choice([day, day, str(day), "2023-11-20"])
    fields["_id"] = rng.choice(
        [{"$oid": f"{rng.randrange(150):024x}"}] * 8 + [{}, "plain", None]
    )
    return rng.choice(["2023-11-20.json", "2023-11-21.json"]), _random_json(rng, fields)


def _random_charge(rng: Random, charge_id: int) -> tuple:
    cost, _, group, resource, currency = _random_record_values(rng, COSTS)
    second = rng.choice([0, 30, 59.999999])
    used_at = utc_time("2024-02-28T23:50") + timedelta(
        minutes=rng.randrange(20), seconds=second
    )
    reported_at = used_at + timedelta(
        seconds=rng.choice([1, 3600, 3600.000001, 170_000])
    )
    return (
        charge_id,
        rng.choice([used_at] * 15 + [None]),
        reported_at,
        cost,
        group,
        resource,
        currency,
    )


def _random_stored_resource(rng: Random, key: int) -> tuple:
    return (
        key,
        rng.choice(["vm-a", "vm-b", "default", "long-gone", "", None]),
        rng.choice(["sub-0", "sub-0", "sub-0", "", None]),
        rng.choice(GROUPS),
        rng.choice(["cloud.compute", "cloud.compute", None]),
        rng.choice(["Ativo", "Inativo", None]),
        rng.choice(CURRENCIES),
        rng.choice(["Subindo", "Descendo", "Estável", None]),
    )
