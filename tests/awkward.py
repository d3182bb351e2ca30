"""A small snapshot that is dense in ties, nulls, duplicates and edge-case values, with one hot key per table.

All data here is synthetic, including the malformed files and reports.
"""

import json
from datetime import date
from random import Random

from tests.rows import day, make_line_records, make_report_json, result

NAN, INFINITY = float("nan"), float("inf")
HOT_CIRCUIT_ID = 2**40

_TEXTS = [None, "", " ", "a", "A", "a ", "Zürich", "￮", "🏁", 'say "go", now', r"\N"]
_CIRCUIT_IDS = [None, -1, 0, *range(1, 13), *[HOT_CIRCUIT_ID] * 7]
_CIRCUIT_VALUES = {
    "circuit_ref": [
        None,
        None,
        "",
        "sepang",
        "Sepang",
        "bahrain",
        "shared",
        *(f"ref{i}" for i in range(30)),
    ],
    "name": _TEXTS,
    "location": _TEXTS,
    "country": [None, "", "Peru", "peru", "Perú", "🏁", "￮"],
    "latitude": [
        None,
        NAN,
        INFINITY,
        -91.0,
        -90.0,
        -10.0,
        -9.99,
        -0.0,
        0.0,
        9.99,
        10.0,
        45.5,
        90.0,
    ],
    "longitude": [
        None,
        NAN,
        -INFINITY,
        -180.0,
        -179.999,
        0.0,
        0.0,
        12.25,
        180.0,
        181.0,
    ],
    "altitude": [None, -7, 0, 99, 100, 199, 200, 200, 2**31 - 1, -(2**31)],
    "url": [
        None,
        None,
        "",
        "shared",
        *(f"https://example.org/{i}" for i in range(200)),
    ],
}
_BAD_TIMES = ["TBC", "14:00", "24:00:00", " 10:00:00", "10:00:00\n", "１0:00:00"]
_RACE_VALUES = {
    "race_id": [None, None, -5, *range(60), *[2**50] * 30],
    "race_year": [
        None,
        0,
        1978,
        1979,
        1999,
        2000,
        2001,
        2003,
        2009,
        2010,
        2020,
        2021,
        9999,
    ],
    "round": [None, -1, 1, 2, 3, 7],
    "circuit_id": [*_CIRCUIT_IDS, 77, 78, *[HOT_CIRCUIT_ID] * 2],
    "name": _TEXTS,
    "race_date": [
        None,
        date(1969, 12, 31),
        date(2000, 2, 29),
        date(2009, 3, 8),
        date(2010, 1, 1),
    ],
    "race_time": [None, "", r"\N", "02:30:00", "23:59:59", *_BAD_TIMES],
    "url": [None, "", "flat", "/", "a/1", "a/2", "a/b/1", "a/b/", "A/1"],
}
_TIMESTAMPS = [
    day(0),
    day(1e-6),
    day(7),
    day(7 + 1e-6),
    day(30.99),
    day(31),
    day(31.2),
    day(95),
]

_INTEGER_CELLS = [
    "",
    '""',
    r"\N",
    "+3",
    "007",
    '"2"',
    " 4",
    "4a",
    "2004.0",
    "٣",
    "2147483648",
    "9223372036854775808",
]
_DOUBLE_CELLS = [
    "",
    "NaN",
    "1e1",
    "-9.5",
    ".5",
    "5.",
    '"45.25"',
    r"\N",
    "12d",
    "88m",
    '"1,5"',
]
_DATE_CELLS = [
    "",
    "2009-03-29",
    "2009-03-29",
    '"2000-02-29"',
    "2011-02-30",
    "2009/03/29",
    r"\N",
]
_QUOTED_CELLS = ['""', '"a, b"', r'"say \"go\", now"', r'"\N"']
_TEXT_CELLS = [
    "",
    "sepang",
    " padded ",
    r"\N",
    "Zürich 🏁",
    "#1",
    "x" * 20_000,
    *_QUOTED_CELLS,
]
_ID_CELLS = [*_INTEGER_CELLS, *"1234" * 6]
_YEAR_CELLS = [*_INTEGER_CELLS, *["1978", "1979", "2000", "2005"] * 6]

_MALFORMED_REPORTS = [
    "",
    " \t\r\n",
    "[]",
    "null",
    "7",
    '"text"',
    "<html></html>",
    '{"runs": [',
    "{} trailing",
    "{}{}",
]
_MALFORMED_REPORTS += [
    "{},{}",
    f"[{make_report_json(result('HIGH'))}]",
    make_report_json(result("HIGH"))[:-1],
    "{'runs': []}",
]
_MALFORMED_REPORTS += [
    '{}], "x": [1',
    '{}], "end_of_text": true} junk',
    '{}], "values": [{}, {}',
]
_REPORTS_WITHOUT_FINDINGS = [
    "{}",
    ' {"runs": null}\n',
    '{"runs": []}',
    '{"runs": [{}, null, {"results": null}]}',
    '{"misfit": 1}',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(11)

    def random_rows(count: int, choices: dict[str, list]) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def with_duplicates(rows: list[dict], **overrides: object) -> list[dict]:
        return rows + [row | overrides for row in rng.sample(rows, len(rows) // 8)]

    def with_update_ids(updates: list[dict]) -> list[dict]:
        return with_duplicates(
            [row | {"update_id": i} for i, row in enumerate(updates)]
        )

    ingestion_choices = {"ingestion_date": [day(-30), day(-2), day(0)]}
    timestamp_choices = {"changed_at": _TIMESTAMPS, "ingestion_date": _TIMESTAMPS}
    circuits = random_rows(
        32, {"circuit_id": _CIRCUIT_IDS} | _CIRCUIT_VALUES | ingestion_choices
    )
    races = random_rows(240, _RACE_VALUES | ingestion_choices)
    circuit_updates = random_rows(
        24,
        {"circuit_id": [None, 1, 2, 3, 77, *[HOT_CIRCUIT_ID] * 3]}
        | _CIRCUIT_VALUES
        | timestamp_choices,
    )
    race_update_choices = {
        "race_id": [None, *range(40, 70), *[2**50] * 15],
        "is_deleted": [False, False, True],
    }
    unchanged_race = {"race_id": 99, "race_year": 2000, "circuit_id": 1}
    return {
        "circuits": with_duplicates(with_duplicates(circuits), ingestion_date=day(-1))
        + [{}, {"circuit_id": 50}],
        "races": with_duplicates(with_duplicates(races), ingestion_date=day(-1))
        + [{}, {"url": "a/9"}, unchanged_race],
        "circuit_updates": with_update_ids(
            with_duplicates(circuit_updates, changed_at=day(8))
        ),
        "race_updates": with_update_ids(
            [
                *random_rows(
                    90, _RACE_VALUES | race_update_choices | timestamp_choices
                ),
                unchanged_race,
            ]
        ),
        "circuit_csv_lines": _make_csv_lines(
            rng,
            "circuitId,circuitRef,name,location,country,lat,lng,alt,url",
            [
                _ID_CELLS,
                *[_TEXT_CELLS] * 4,
                _DOUBLE_CELLS,
                _DOUBLE_CELLS,
                _ID_CELLS,
                _TEXT_CELLS,
            ],
        ),
        "race_csv_lines": _make_csv_lines(
            rng,
            "raceId,year,round,circuitId,name,date,time,url",
            [
                _ID_CELLS,
                _YEAR_CELLS,
                _ID_CELLS,
                _ID_CELLS,
                _TEXT_CELLS,
                _DATE_CELLS,
                _TEXT_CELLS,
                _TEXT_CELLS,
            ],
        ),
        "scan_reports": _make_scan_reports(rng),
    }


def _make_csv_lines(
    rng: Random, header: str, column_choices: list[list[str]]
) -> list[dict]:
    columns = header.split(",")

    def make_body_lines() -> list[str]:
        records = [
            [rng.choice(choices) for choices in column_choices] for _ in range(12)
        ]
        records += [
            records[0][:3],
            [*records[1], "extra"],
            [*records[1], ""],
            records[2],
        ]
        return [
            *map(",".join, records),
            "",
            "   ",
            ",,,",
            "," * (len(columns) - 1),
            header,
        ]

    headers = {
        "plain.csv": header,
        "a b/swapped+1%20.csv": ",".join([columns[1], columns[0], *columns[2:]]),
        "_day=1/.upper.csv": ",".join(f'"{name.upper()}"' for name in columns),
        "at 10:30/año [2].csv": ",".join(
            [*columns[:-1], "remarks", "", columns[0], " url", "remarks"]
        ),
        "blank_first%5F%part1.csv": "  ",
    }
    return [
        *(
            row
            for file_path, first_line in headers.items()
            for row in make_line_records(file_path, first_line, *make_body_lines())
        ),
        *make_line_records("A/no_first_line.csv", *make_body_lines(), first_line_no=3),
        *make_line_records("header_only.csv", header),
    ]


def _make_scan_reports(rng: Random) -> list[dict]:
    severities = [
        None,
        "",
        "low",
        "Medium",
        "HIGH",
        "high",
        "high",
        "critical",
        " HIGH",
        "Moderate",
        "7.5",
    ]

    def make_finding() -> dict:
        finding = result(
            rng.choice(severities),
            rng.choice([None, "", "R1", "r1", "R2"]),
            rng.choice([None, "", "leak", 'a "quote"\nand more', "🔎" * 250]),
            rng.choice([None, "", "error", "note", "High"]),
        )
        return {name: value for name, value in finding.items() if rng.random() > 0.1}

    def make_sarif_json() -> str:
        runs = [
            {"results": [make_finding() for _ in range(rng.randrange(6))]}
            for _ in range(rng.randrange(1, 3))
        ]
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"version": "2.1.0", "runs": runs}, **json_options)

    nonstandard_extensions = [".json", ".SARIF", ".sarif.bak"]
    files = [(make_sarif_json(), ".sarif") for _ in range(45)] + [
        (make_sarif_json(), extension) for extension in nonstandard_extensions * 2
    ]
    files += [
        (text, ".sarif") for text in _MALFORMED_REPORTS + _REPORTS_WITHOUT_FINDINGS
    ] + [("scan stopped", ".log")]
    rows = []
    for i, (text, extension) in enumerate(files):
        repo = rng.choice(["a", "a", "a", "a-b", "a.b", "_tools", "é"])
        build_id = rng.randrange(1, 13)
        subdir = rng.choice(["", "", "all tools/", ".hidden/deep/er/"])
        file_metadata = {
            "file_path": f"{repo}/{build_id}/{subdir}scan{i}{extension}",
            "repo": repo,
            "build_id": build_id,
        }
        rows.append(
            file_metadata | {"modified_at": rng.choice(_TIMESTAMPS), "content": text}
        )
    return rows
