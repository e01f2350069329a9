"""Synthetic test feeds. All names and values are fictional, and many are deliberately invalid."""

import csv
import io
import unicodedata
from collections.abc import Iterable, Iterator
from datetime import date, datetime, time, timedelta
from itertools import count
from random import Random

from epibrief.plans.cases.feed import MEASURES
from epibrief.sources.feeds import CASE_SHEET_HEADERS, LAB_CSV_HEADERS

SKEWED_ENTITY = "Busyvale"
# The last two sort differently by code point than by UTF-16 code unit.
AREAS = [
    SKEWED_ENTITY,
    "Ashby",
    "Île Verte",
    'Port "North", East',
    "Zeroton",
    "Ａrea",
    "\U0001d400rea",
]
NAME_VARIANTS = [
    " ashby ",
    unicodedata.normalize("NFD", "Île Verte"),
    "Old Ashby",
    "Loop A",
    "",
    None,
]
RESERVED_NAMES = ["Nationwide", "Repatriated", "Repatriated travellers"]
DATE_FORMATS = [
    "%Y-%m-%d, 14:30:00",
    "%Y/%m/%d 02:30:09",
    "%Y-%m-%dT23:59:59",
    "%Y-%m-%d",
    "%Y-%m-%d 25:00:00",
]
BAD_DATES = [
    None,
    "",
    "pending",
    "2021-02-30",
    "2021-13-04, 16:30",
    "2021-3-4",
    " 2021-03-04",
    "2021-03/04",
    "44271",
]

_ids = count(1)


def days(first: str, last: str) -> Iterator[date]:
    start = date.fromisoformat(first)
    end = date.fromisoformat(last)
    return (start + timedelta(days=n) for n in range((end - start).days + 1))


def lab_row(entity, day, tests, positives=None, percent=None, **overrides) -> dict:
    """Build a lab submission row with a unique ID."""
    measures = {"tests": tests, "positives": positives, "percent_positive": percent}
    return {
        "submission_id": next(_ids),
        "entity": entity,
        "reported_at": day and str(day),
        **measures,
        **overrides,
    }


def case_row(entity, day, **measures) -> dict:
    """Build a case sheet row with a unique ID."""
    return {
        "row_id": next(_ids),
        "entity": entity,
        "dated_at": day and datetime.fromisoformat(str(day)),
        **measures,
    }


def to_csv_text(records: Iterable[Iterable], line_terminator: str = "\n") -> str:
    """Serialize records as RFC 4180 CSV. Each is written with CRLF first, so fields containing CR or LF are quoted."""

    def format_record(record: Iterable) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, records))


def generate_dirty_feeds(seed: int, last_day: str = "2021-05-20") -> dict[str, list]:
    """Generate a small version of every feed, with many edge cases and a third of the lab rows on one skewed entity."""
    rng = Random(seed)
    reports = _generate_lab_reports(rng, last_day)
    return {
        "lab_reports": reports,
        "lab_revisions": _generate_lab_revisions(rng, reports),
        "lab_files": _generate_lab_files(rng),
        "daily_cases": _generate_daily_cases(rng, last_day),
        "sheet_exports": _generate_sheet_exports(rng),
        "care_deaths": [
            ("BU", 1204),
            ("BU", 99),
            ("BU", None),
            ("as", 1),
            (None, 2),
            ("ALL", 5000),
            ("Zeroton", 3),
        ],
        "population": [
            (SKEWED_ENTITY, 2_500_000),
            ("Ashby", 800),
            ("Île Verte", None),
            ("Zeroton", 0),
            (AREAS[5], 40_000),
            (AREAS[6], 40_000),
            ("Nationwide", 3_000_000),
            ("Unheard Of", -5),
        ],
        "entities": [
            (SKEWED_ENTITY, "BU", 20),
            ("Ashby", "AS", 20),
            ("ASHBY", "AS", 5),
            ("Île Verte", "IV", None),
            ("Zeroton", None, 1),
            ("Silent", "SI", 30),
            ("Repatriated travellers", None, 900),
            ("Nationwide", "ALL", 2),
        ],
        "entity_aliases": [
            ("Old Ashby", " ashby "),
            (" ashby ", "Ashby"),
            ("Loop A", "Loop B"),
            ("Loop B", "Loop A"),
            ("Into Loop", "Loop A"),
            ("Itself", "Itself"),
            ("Zeroton", "Nowhere"),
        ],
    }


def _generate_submission(rng: Random, entity: str | None, day: date) -> dict:
    tests = (
        0
        if entity == "Zeroton"
        else rng.choice([rng.randrange(2000), rng.randrange(5, 20)])
    )
    tests = _maybe_edge_case(rng, tests, [None, -40, -3, 60_000], 0.015)
    positives = _maybe_edge_case(
        rng, rng.randrange(abs(tests or 0) // 5 + 1), [-2, 9000], 0.02
    )
    percent = _maybe_edge_case(
        rng,
        rng.choice([2.5, 25.0, 0.04, 7.125]),
        [float("nan"), float("inf"), 140.0],
        0.01,
    )
    positives, percent = rng.choice(
        [(positives, percent), (positives, None), (None, percent)]
    )
    date_format = rng.choice(DATE_FORMATS)
    entry_date = day + timedelta(days=rng.choice([0, 0, 0, 1, 1, 2, 5, 12, -1]))
    reported_at = _maybe_edge_case(rng, day.strftime(date_format), BAD_DATES, 0.02)
    updated_at = (
        _maybe_edge_case(rng, f"{entry_date}, 09:00:00", BAD_DATES, 0.03)
        if entry_date <= date(2021, 5, 20)
        else None
    )
    note = _maybe_edge_case(rng, None, ['a "b",\r\nc'], 0.1)
    return lab_row(
        entity, reported_at, tests, positives, percent, updated_at=updated_at, note=note
    )


def _generate_lab_reports(rng: Random, last_day: str) -> list[dict]:
    rows = [
        _generate_submission(rng, "Ashby", day)
        for day in (date(1999, 12, 31), date(2020, 1, 1))
    ]
    for day in days("2021-01-10", last_day):
        if day != date(2021, 3, 3):
            submitters = [name for name in AREAS if rng.random() < 0.85] + [
                SKEWED_ENTITY
            ] * 3
            submitters += [
                name for name in NAME_VARIANTS + RESERVED_NAMES if rng.random() < 0.1
            ]
            rows += [_generate_submission(rng, name, day) for name in submitters]
    rows += rng.choices(rows, k=40) + [rng.choice(rows)] * 30
    rng.shuffle(rows)
    return rows


def _generate_lab_revisions(rng: Random, reports: list[dict]) -> list[dict]:
    submission_ids = [row["submission_id"] for row in rng.sample(reports, 50)] + [
        -1,
        -2,
        10**15,
    ]
    rows = []
    for revision_id in range(150):
        withdrawn = rng.random() < 0.25
        day = date(2021, 5, 1) + timedelta(days=rng.randrange(-60, 40))
        values = (
            {}
            if withdrawn and rng.random() < 0.8
            else _generate_submission(rng, rng.choice([*AREAS, None]), day)
        )
        received_at = datetime(2021, 5, 21) + timedelta(hours=rng.randrange(150))
        metadata = {
            "revision_id": revision_id,
            "received_at": received_at,
            "withdrawn": withdrawn,
        }
        rows.append({**values, **metadata, "submission_id": rng.choice(submission_ids)})
    rows += rng.choices(rows, k=15)
    rng.shuffle(rows)
    return rows


def _generate_daily_cases(rng: Random, last_day: str) -> list[dict]:
    rows = []
    for day_index, day in enumerate(days("2021-02-20", last_day)):
        names = [
            name
            for name in [*AREAS, "Nationwide", "Repatriated travellers"]
            if rng.random() < 0.95
        ]
        names += [SKEWED_ENTITY] * 2 + [
            name
            for name in [*NAME_VARIANTS, "Nationwide", "Repatriated"]
            if rng.random() < 0.15
        ]
        for name in names if day != date(2021, 5, 12) else []:
            scale = 0 if name == "Zeroton" else 1
            measures = {
                measure: _maybe_edge_case(
                    rng, scale * (day_index * 20 + rng.randrange(300)), [None, -7], 0.04
                )
                for measure in MEASURES
            }
            if rng.random() < 0.25:
                measures.update(
                    update_flag="FALSE",
                    new_cases=_maybe_edge_case(rng, 0, [None, 3], 0.05),
                )
            dated_at = datetime.combine(
                day, rng.choice([time(0), time(2, 30), time(23, 59)])
            )
            rows.append(
                case_row(
                    name, _maybe_edge_case(rng, dated_at, [None], 0.02), **measures
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_lab_files(rng: Random) -> list[dict]:
    expected_headers = list(LAB_CSV_HEADERS.values())
    header_variants = [
        expected_headers,
        [header.replace(" ", ".") for header in expected_headers],
        [f" {header.upper()}\n" for header in expected_headers],
        expected_headers[:-1],
        [
            "Day",
            "# Swabs",
            "# Swabs",
            "number_swabs_2",
            "% Réactif",
            "",
            "14-day note",
            'Doctor\'s "noteText"',
        ],
    ]
    numeric_edge_cases = [
        "-3",
        "007",
        "",
        "NA",
        "1,204",
        "12.5",
        "1e-04",
        "4.5%",
        " 7",
        "7\n",
        "NaN",
        "9" * 19,
        str(2**63 - 1),
    ]
    texts = [
        "2021-05-21, 08:15:00",
        " padded ",
        "",
        "NA",
        "na",
        '"',
        'say "hi",\r\n\r\nbye',
        "#1\\",
        "検査" * 9000,
    ]

    def generate_record() -> list[str]:
        measures = [
            _maybe_edge_case(rng, str(rng.randrange(99)), numeric_edge_cases, 0.3)
            for _ in range(3)
        ]
        fields = [*rng.choices(texts, k=2), *measures, *rng.choices(texts, k=2)]
        return _maybe_edge_case(
            rng, fields, [[], fields[:3], [*fields, ""], [""]], 0.15
        )

    bodies = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        to_csv_text([expected_headers]),
        "\ufeff\n" + to_csv_text([expected_headers, generate_record()]).rstrip(),
    ]
    for header in header_variants * 3:
        bodies.append(
            to_csv_text(
                [header, *(generate_record() for _ in range(12))],
                rng.choice(["\n", "\r\n"]),
            )
        )
    bodies += [bodies[6], bodies[6], None]
    return [
        {
            "file_id": file_id,
            "file_name": "upload.csv",
            "received_at": datetime(2021, 5, 22, file_id % 5),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def _generate_sheet_exports(rng: Random) -> list[dict]:
    numeric_edge_cases = [
        "",
        "1,050",
        "-4",
        "<5",
        "12*",
        "N/A",
        "3.0",
        "9" * 19,
        ",",
        "+4",
    ]

    def generate_count() -> str:
        return _maybe_edge_case(rng, str(rng.randrange(5000)), numeric_edge_cases, 0.25)

    def generate_case_tab() -> str:
        headers = rng.sample(
            [*CASE_SHEET_HEADERS.values(), "numtotal", "Remarks", "date "], k=12
        )
        dates = [
            "2021-05-19 00:00:00",
            "2021/05/20",
            "2021-06-01",
            "2021-06-02",
            "",
            "May 3",
        ]
        choices = {
            "prname": [*AREAS, "", "NA"],
            "date": dates,
            "update": ["TRUE", "", "two\nlines"],
        }
        records = [
            [
                rng.choice(choices[h]) if h in choices else generate_count()
                for h in headers
            ]
            for _ in range(20)
        ]
        return to_csv_text(
            [
                [],
                headers,
                *(
                    _maybe_edge_case(rng, r, [[], r[:5], [*r, "x"]], 0.15)
                    for r in records
                ),
            ],
            "\r\n",
        )

    def generate_care_tab() -> str:
        headers = rng.sample(["P/T", "P/T", "# Deaths in LTC", *"abcdefghijkl"], k=15)
        codes = ["BU", "AS", "ALL", " IV", "XX", ""]
        records = [
            [rng.choice(codes) if h == "P/T" else generate_count() for h in headers]
            for _ in range(17)
        ]
        rows = [
            _maybe_edge_case(rng, r, [[], r[:4]], 0.15)
            for r in records[: rng.choice([3, 17])]
        ]
        return to_csv_text(
            [["", "Title over\ntwo lines"], [], headers, *rows],
            rng.choice(["\n", "\r\n"]),
        )

    tabs = [("PT Data", generate_case_tab()) for _ in range(10)] + [
        ("LTC", generate_care_tab()) for _ in range(16)
    ]
    tabs += [
        ("PT Data", None),
        ("PT Data", ""),
        ("LTC", None),
        ("LTC", "x"),
        ("PT Data (old)", generate_case_tab()),
    ]
    timestamps = [
        datetime(2021, 2, 1, 17),
        datetime(2021, 5, 12, 9),
        datetime(2021, 5, 12, 23),
        datetime(2021, 6, 3),
    ]
    return [
        {
            "export_id": export_id,
            "workbook": "book",
            "tab_name": tab,
            "exported_at": rng.choice(timestamps),
            "body": body,
        }
        for export_id, (tab, body) in enumerate(tabs)
    ]


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float):
    return rng.choice(edge_cases) if rng.random() < probability else default
