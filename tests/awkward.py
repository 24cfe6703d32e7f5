"""Generators for small edge-case datasets with many ties, duplicates, nulls and invalid values.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import json
import random
from datetime import date, datetime, timedelta

from macrotide.indicators import DEBT, INTEREST_PAYMENTS, PANEL_INDICATORS, POLICY_RATE
from tests.support import write_folder

MALFORMED_DATES = [
    "2021-1-01",
    " 2021-03-01",
    "2021-03-01 ",
    "2021-03-1T",
    "20210301",
    "2021-03",
]
BAD_DATES = [None, "", "soon", "2021-02-30", *MALFORMED_DATES]
EDGE_CASE_VALUES = [
    None,
    "",
    ".",
    "NaN",
    "inf",
    "1d",
    "1,000",
    "\t5",
    "1e999",
    "0x10",
    " 7 ",
    "+.5",
    "2.",
    "1e2",
    "0",
    "-3",
]
MARKET_SPELLINGS = ["Apps", " Apps ", "apps", "Apps\t"]
MARKETS = [
    None,
    "",
    "  ",
    *MARKET_SPELLINGS,
    "Bio",
    "Cars",
    "Éclairs",
    "éclairs",
    "Hulls",
    "Ice Rinks",
]
STATUSES = [None, "operating", "operating", "acquired", "closed", "Closed", "ipo"]
ALIASES = [
    (" A ", "A"),
    ("A", "Z"),
    ("A", None),
    ("a", "A"),
    ("F", None),
    (None, "A"),
    *zip("BCDE", "BCDE"),
]
AREAS = ["USA", "usa", "Nord"]

# Clocks in New York skipped from 02:00 to 03:00 on this night.
DST_TRANSITION = datetime(2025, 3, 9, 1)


def write_edge_case_folder(folder, seed):
    rng = random.Random(seed)
    return write_folder(
        folder,
        series_observations=_with_duplicates(rng, _generate_observations(rng)),
        api_responses=_with_duplicates(rng, _generate_responses(rng)),
        static_series_files=_generate_static_files(rng),
        companies=_with_duplicates(
            rng, [_generate_company(rng) for _ in range(500)] + [{}]
        ),
        company_export_lines=_with_duplicates(rng, _generate_export_lines(rng)),
        load_log=_generate_load_log(rng),
        market_gics=[
            ("Apps  ", "Tech"),
            ("Apps", "Media"),
            ("Apps", None),
            ("Bio", None),
            (" Cars", "Autos"),
            ("ÉCLAIRS", "Food"),
            ("IceRinks", "Fun"),
            (None, "Lost"),
            ("", "Blank"),
        ],
        economic_events=[
            (2019, "Slump", "a"),
            (2020, "Slump", None),
            (2020, "Slump", None),
            (2020, "Strike", "b"),
            (2022, "Slump", "c"),
            (2023, None, "d"),
            (None, "Rumour", "e"),
            (2031, "Later", "f"),
        ],
        sector_performance=[
            (
                rng.choice([None, 1999, 2019, 2020, 2022, 2023]),
                "x",
                rng.choice([None, *"ABCDE"]),
                value,
                None,
            )
            for value in EDGE_CASE_VALUES + ["7", "-3", "+12"] * 10
        ],
        sector_returns=_generate_sector_returns(random.Random(seed)),
        sector_aliases=ALIASES,
        data_sources=[
            ("hot", "B", None),
            ("hot", "A", None),
            ("unused", None, None),
            (None, "C", None),
        ],
        calendar_days=[(text,) for text in BAD_DATES + _generate_calendar(rng)],
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _month_starts(first_year=2017):
    return [
        date(year, month, 1)
        for year in range(first_year, 2025)
        for month in range(1, 13)
    ]


def _generate_calendar(rng):
    sampled_months = [
        month for month in _month_starts(2018)[1:-4] if rng.random() > 0.05
    ]
    months_outside_gap = [
        month
        for month in sampled_months
        if not date(2021, 7, 1) <= month <= date(2021, 9, 1)
    ]
    return [
        str(month + timedelta(rng.choice([0, 14])))
        for month in months_outside_gap
        for _ in range(2)
    ]


def _generate_points(rng, indicator, fraction):
    days = _month_starts()
    if indicator == INTEREST_PAYMENTS:
        days = [day + timedelta(29) for day in days if day.month in (6, 8, 9)]
    elif indicator == DEBT:
        days = days[::3]
    else:
        days = days + [day + timedelta(rng.randrange(1, 28)) for day in days[::2]]
    date_strings = [str(day) for day in days if rng.random() < fraction] + rng.sample(
        BAD_DATES, 2
    )
    return [
        (
            text,
            (
                rng.choice(EDGE_CASE_VALUES)
                if rng.random() < 0.1
                else str(rng.randrange(8, 14))
            ),
        )
        for text in date_strings
    ]


def _random_fetch_time(rng):
    return datetime(rng.choice([2022, 2023]), rng.choice([3, 4]), 1) - timedelta(
        seconds=rng.randrange(2)
    )


def _generate_observations(rng):
    rows = [(-1, "Void", "gold", "soon", "1", _random_fetch_time(rng))]
    rows += [(-2, "Flat", "gold", "2020-01-01", ".", _random_fetch_time(rng))]
    rows += [
        (-3, "Flat", "interest_rate_10yr", "2018-06-01", "2", datetime(2022, 1, 1))
    ]
    rows += [
        (-4, "Flat", "sp500", str(day), str(day.month), datetime(2022, 1, 1))
        for day in _month_starts()
    ]
    for area in AREAS:
        for indicator in (*PANEL_INDICATORS, POLICY_RATE):
            for fraction in (0.8, 0.3, 0.3):
                fetch_id, fetched_at = rng.getrandbits(62), _random_fetch_time(rng)
                rows += [
                    (fetch_id, area, indicator, *point, fetched_at)
                    for point in _generate_points(rng, indicator, fraction)
                ]
    return rows


def _generate_responses(rng):
    rows = []
    for response_id in rng.sample(range(10**6), 90):
        indicator = rng.choice(["gold", "cpi", INTEREST_PAYMENTS])
        elements = [
            {"date": text, "value": value}
            for _ in range(2)
            for text, value in _generate_points(rng, indicator, 0.1)
        ]
        date_only = {"date": "2020-01-01"}
        elements += rng.choice(
            [[], [], [None, {}], [7, "x", [date_only]], [date_only | {"value": 5}]]
        )
        body = json.dumps(
            {"units": "u", "extra": [{}], "observations": elements},
            indent=rng.choice([None, 1]),
        )
        empty_bodies = ['{"observations": {}}', '{"observations": []}', "null"]
        invalid_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            body + "}",
            f"[{body}]",
            *empty_bodies,
        ]
        status = rng.choice([200] * 8 + [500, None])
        body = rng.choice(invalid_bodies) if rng.random() < 0.4 else body
        rows.append(
            (
                response_id,
                rng.choice([*AREAS, "New"]),
                indicator,
                _random_fetch_time(rng),
                status,
                body,
            )
        )
    return rows


def _generate_static_files(rng):
    lines = [
        "2020-01-01,1",
        "2020-01-01,2",
        '"01/01/2020"," 3 "',
        '02/01/2020,"1,000"',
        "2020-03-01,",
        "",
    ]
    lines += [
        "2020-04-01",
        "2020-05-01,1,2",
        "13/01/2020,1",
        "1/1/2020,1",
        '2020-06-01,"4',
        '2020-07-01,4"',
    ]
    lines += [" 2020-08-01,5", "2020-09-01,."]
    rows = [("empty.csv", "Empty", "gold", "date,value")]
    for area in ["USA", "Void", "New", "Old"]:
        line_ending = rng.choice(["\n", "\r\n"])
        text = rng.choice(["", "\ufeff"]) + line_ending.join(
            ["2019-01-01,9", *rng.sample(lines, len(lines))]
        )
        rows.append((f"{area}.csv", area, "gold", text + rng.choice(["", line_ending])))
    return rows


def _generate_company(rng):
    def random_date():
        if rng.random() < 0.15:
            return rng.choice([*BAD_DATES, "1900-01-01", "9999-12-31", "2020-02-29"])
        return str(
            date(rng.randrange(2017, 2025), rng.choice([2, 8]), rng.choice([1, 5, 20]))
        )

    domain = f"site{rng.randrange(500)}.example"
    urls = [domain, f" HTTPS://WWW.{domain}// ", f"www.www.{domain}", f"{domain}/a"]
    return {
        "permalink": rng.choice(
            [None, "", "/é", "/\U0001f600", "/Ａ", *[f"/{rng.randrange(300)}"] * 40]
        ),
        "name": rng.choice([None, 'Say "hi", Inc', "Plain", "back\\slash"]),
        "homepage_url": rng.choice([None, "", "http://", *urls]),
        "category_list": rng.choice(
            [
                None,
                "",
                "||",
                *["|".join(rng.choices([*MARKETS[1:], *"uvwxyz"], k=3))] * 5,
            ]
        ),
        "market": rng.choice(MARKETS),
        "funding_total_usd": rng.choice(
            [None, 0, -5, 7, 7, 10, 2**53 + 1, *[rng.randrange(1, 1000)] * 4]
        ),
        "status": rng.choice(STATUSES),
        "country_code": rng.choice([None, "usa", "USA ", "XAL", *["USA"] * 8]),
        "state_code": rng.choice([None, "XA"]),
        "region": rng.choice([None, "Nord", "Void", "Far"]),
        "city": rng.choice([None, "Ay", "Bee"]),
        "funding_rounds": rng.choice([None, 0, 1, 2, 2**31 - 1]),
        "founded_at": random_date(),
        "founded_month": None,
        "founded_quarter": None,
        "founded_year": rng.choice([None, 2001]),
        "first_funding_at": random_date(),
        "last_funding_at": random_date(),
        "gics_sector": rng.choice([None, None, "Stale", "Tech"]),
    }


def _generate_export_lines(rng):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.1
            else text
        )

    records = [_generate_company(rng) for _ in range(40)]
    rows = []
    for export_id in rng.sample(range(100), 12):
        exported_at = DST_TRANSITION + timedelta(minutes=30 * rng.randrange(8))
        for line_no in range(1, 40):
            record = dict(rng.choice(records))
            for name, choices in {
                "permalink": [None, "/hot", "/hot", "/new"],
                "status": STATUSES,
                "funding_total_usd": ["+5", "007", " 5", "2.5M", "1e3", 2**63, "٣"],
                "funding_rounds": [2**31, -1],
            }.items():
                if rng.random() < 0.12:
                    record[name] = rng.choice(choices)
            text = ",".join(map(format_csv_field, list(record.values())[:18]))
            invalid_lines = [
                "",
                "," * 17,
                text + ",",
                '"' + text,
                'a"b' + text,
                text.rpartition(",")[0],
            ]
            rows.append(
                (
                    export_id,
                    line_no,
                    exported_at,
                    rng.choice(invalid_lines) if rng.random() < 0.1 else text,
                )
            )
    return rows


def _generate_load_log(rng):
    def random_timestamp():
        start = rng.choice([DST_TRANSITION, datetime(2025, 12, 29, 12)])
        return start + timedelta(
            minutes=30 * rng.randrange(70), seconds=rng.choice([0, 0, 1])
        )

    return [
        (
            log_id,
            rng.choice([None, "p", "p", "p", "q"]),
            rng.choice([None, "hot", "hot", "hot", "Hot", "cold", f"rare{log_id}"]),
            rng.choice([None, "failed", *["SUCCESS", "FAILED"] * 4]),
            None,
            rng.choice([None, 0, 5, 10, 10, 10, 20, 21]),
            random_timestamp() if rng.random() < 0.95 else None,
        )
        for log_id in rng.sample(range(10**6), 500)
    ]


def _generate_sector_returns(rng):
    rows = [
        (
            return_id,
            rng.choice(AREAS),
            rng.choice([None, *range(2018, 2024)]),
            rng.choice([None, "", "a", "B ", "B\t", *"ABCDEFG"]),
            rng.choice([*EDGE_CASE_VALUES, "7%", *["4", "-120.5", "16"] * 4]),
            DST_TRANSITION + timedelta(hours=rng.randrange(3)),
        )
        for return_id in rng.sample(range(2**40), 500)
    ]
    return _with_duplicates(rng, rows)
