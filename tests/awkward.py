"""Small edge-case input tables: nulls, blanks, ties, corrupt data, and hot keys that hold a third of all rows.

All names, records and corrupted text here are synthetic.
"""

import random
import zipfile
from datetime import UTC, date, datetime, timedelta

from deedflow.schema import SALE_COLUMNS, SALE_FIELDS
from tests.support import make_zip

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    '"The Sheds"',
    'a","b',
    '"',
    "back\\",
    '\\"',
    "None",
    "NA",
    "青松",
    "#1",
    "007",
]
INVALID_NUMBERS = [
    "",
    "1,250,000",
    "12d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "١٢",
    ".",
    "1 2",
    "-",
]
EDGE_CASE_NUMBERS = [
    ".5",
    "640.",
    "+7",
    "-3",
    "1e3",
    "2771.0",
    "2771.5",
    "3000000000",
    "0",
    "1E-2",
]
INVALID_DATES = [
    "",
    "20230230",
    "2023011",
    "2023-01-05",
    "00000101",
    "20231301",
    "٢٠٢٣٠١٠١",
    "31/02/1995",
    "1/1/95",
]
EDGE_CASE_PRICES = [0.0, None, -1.5, 5e4, 5e6] * 4 + [12345678.25, 9e7]
TRAILER_LINES = ["Z;", "Z;9;2;", "Z;9; 2", "Z;1;" + "9" * 19]
BOUNDARY_DATES = [
    "19891231",
    "19900101",
    "20240304",
    "20240305",
    "20240229",
    "99991231",
]


def _skewed_choice(rng, hot_value, *other_values):
    """Return ``hot_value`` with 40% probability, otherwise a random choice from ``other_values``."""
    return hot_value if rng.random() < 0.4 else rng.choice(other_values)


def _maybe_edge_case(rng, default, edge_cases):
    return default if rng.random() < 0.8 else rng.choice(edge_cases)


def _generate_sale(rng):
    sale_date = date(2019, 1, 1) + timedelta(rng.randrange(1900))
    sale_date = _skewed_choice(
        rng, date(2023, 6, 30), *[sale_date] * 12, date(2022, 6, 30), None
    )
    settlement_date = (sale_date or date(2023, 1, 1)) + timedelta(
        rng.randrange(-5, 200)
    )
    return {
        "property_id": _skewed_choice(
            rng, "7", *map(str, range(40)), "", "É1", None, None, None
        ),
        "sale_counter": rng.choice(["1", "2", "", None]),
        "download_datetime": _maybe_edge_case(
            rng, f"{settlement_date:%Y%m%d} 01:00", ["20231301 01:00", "2023", "", None]
        ),
        "property_name": _maybe_edge_case(rng, None, EDGE_CASE_STRINGS),
        "unit_number": _maybe_edge_case(rng, None, ["1", "2", ""]),
        "house_number": _maybe_edge_case(
            rng, str(rng.randrange(400)), ["1", "12A", "", None]
        ),
        "street_name": _maybe_edge_case(
            rng, "Mill Lane", ["Mill Ln", "mill lane", "3Rd Ave", "", "*", None]
        ),
        "locality": _skewed_choice(
            rng,
            "Quillmere",
            "Velmoor",
            "Velmoor",
            "Ashkettle",
            "quillmere",
            "Côte",
            "",
            "*",
            None,
        ),
        "post_code": _maybe_edge_case(rng, 2771, [0, 2749, 2750, 2800, 2801, None]),
        "area": _skewed_choice(
            rng, 600.0, *[round(rng.lognormvariate(6.5, 1), 1)] * 12, 100.0, 0.0, None
        ),
        "area_type": rng.choice(["M", "H", None]),
        "contract_date": _maybe_edge_case(
            rng, sale_date, [sale_date] * 20 + [date(1989, 12, 31), date(1990, 1, 1)]
        ),
        "settlement_date": _maybe_edge_case(rng, settlement_date, [None]),
        "purchase_price": _maybe_edge_case(
            rng, rng.randrange(200, 900) * 1000.0, EDGE_CASE_PRICES
        ),
        "zoning": _skewed_choice(rng, "R2", "R2", "A", "B2", "r2", "None", "", None),
        "nature_of_property": rng.choice(["R", "V", None]),
        "primary_purpose": _skewed_choice(
            rng, "Residence", "Vacant Land", "Shop", "Service Stations", "", None
        ),
        "strata_lot_number": _maybe_edge_case(rng, None, ["3"]),
        "dealing_number": _skewed_choice(
            rng, "D0", *[f"D{rng.randrange(150)}"] * 5, None
        ),
        "legal_description": _maybe_edge_case(
            rng, f"{rng.randrange(9)}/555", [*EDGE_CASE_STRINGS, None]
        ),
    }


def _generate_sales_with_duplicates(rng, count, existing_sales=()):
    sales = []
    while len(sales) < count:
        duplicate = rng.choice([*existing_sales, *sales, _generate_sale(rng)])
        corrected = duplicate | {
            "purchase_price": rng.choice([None, 1000.0]),
            "locality": "Velmoor",
        }
        sales.append(
            _maybe_edge_case(
                rng,
                _generate_sale(rng),
                [duplicate, duplicate | {"sale_counter": "9"}, corrected],
            )
        )
    return sales


def _generate_feed(rng, history):
    rows = [
        sale
        | {"feed_id": 3 * i, "release_date": date(2023, 1, 2) + timedelta(weeks=i // 3)}
        for i, sale in enumerate(_generate_sales_with_duplicates(rng, 300, history))
    ]
    rows_with_duplicates = rows + rng.choices(rows, k=30) + [rows[-1]] * 160
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_raw_line(rng):
    def maybe_pad(field):
        return _maybe_edge_case(
            rng,
            field,
            [field] * 4 + [f" {field}\t", f"\xa0{field}{EM_SPACE}", f"{field}\x1f"],
        )

    def generate_number(default):
        return _maybe_edge_case(rng, str(default), INVALID_NUMBERS + EDGE_CASE_NUMBERS)

    key = _skewed_choice(
        rng,
        ["001", "7", "1"],
        *[[rng.choice(["001", "1", "002"]), str(rng.randrange(40)), "1"]] * 9,
        [""] * 3,
    )
    day = date(2021, 1, 1) + timedelta(rng.randrange(1100))
    name = rng.choice(
        [
            "",
            "O'BRIMM",
            "3RD AVE",
            "MILLER'S hill-top",
            "CÔTE ÉST",
            "青松house",
            'THE "A|B" \\',
        ]
    )
    address = [
        str(rng.randrange(9)),
        name,
        _skewed_choice(rng, "QUILLMERE", "velmoor", "ELSEWHERE", ""),
        generate_number(2771),
    ]
    price = generate_number(rng.randrange(200, 900) * 1000)
    area = [generate_number(650), rng.choice(["M", "H", "h", ""])]
    ymd_date = _maybe_edge_case(rng, f"{day:%Y%m%d}", INVALID_DATES + BOUNDARY_DATES)
    dmy_date = _maybe_edge_case(
        rng,
        f"{day.day}/{day.month}/{day.year}",
        [f"{day:%d/%m/%Y}", ymd_date, *INVALID_DATES],
    )
    tag = _maybe_edge_case(rng, "ARCHIVE", ["REGNET1", "É2", "Ünï", "A-1", "1A"])

    current = [
        *key,
        "20240108 01:00",
        name,
        "",
        *address,
        *area,
        ymd_date,
        _maybe_edge_case(rng, "20231215", INVALID_DATES),
        price,
    ]
    current += [
        "R2",
        "R",
        rng.choice(["RESIDENCE", "shop", ""]),
        "",
        "",
        "",
        "",
        "D1",
        "",
    ]
    archived = [
        key[0],
        tag,
        "x",
        key[1],
        "",
        *address,
        dmy_date,
        price,
        rng.choice(["LOT 8", ""]),
        *area,
        "",
        "",
        "A",
    ]
    sale_fields = rng.choice(
        [current] * 6
        + [archived] * 3
        + [current[:-1], archived[:-1], archived + [""] * 7]
    )
    legal_fields = [
        *map(maybe_pad, key),
        "x",
        maybe_pad(rng.choice(["", "LOT 1 ", f"PLAN {rng.randrange(99)}"])),
    ]
    other_lines = [
        "",
        "B",
        "B;",
        "C;",
        "b;1;2",
        f"{BOM}B;1",
        "A;HEAD",
        "D;1;2;3;4;5",
        *TRAILER_LINES,
    ]
    return rng.choice(
        [";".join(["B", *map(maybe_pad, sale_fields)])] * 5
        + [
            ";".join(
                [
                    "C",
                    *_maybe_edge_case(
                        rng, legal_fields, [legal_fields[:-1], [*legal_fields, ""]]
                    ),
                ]
            )
        ]
        * 4
        + [rng.choice(other_lines)]
    )


def _generate_dat_lines(rng):
    members = [
        [_generate_raw_line(rng) for _ in range(size)]
        for size in [400, *rng.choices(range(1, 50), k=12)]
    ]
    small = members[1] + ["A;ONE", "A;TWO"]
    members += [
        members[0],
        small,
        small,
        small[::-1],
        [*small, ""],
        [""],
        [""],
        ["", ""],
        ["B;1", "B;2", "Z;4;002"],
    ]
    numbered_lines = [
        (member_no, line_no, line)
        for member_no, lines in enumerate(members)
        for line_no, line in enumerate(lines, 1)
    ]
    # Members are read in parallel, so line ids within a member are not consecutive.
    numbered_lines.sort(key=lambda entry: entry[1] + 20 * entry[0])
    rows = [
        dict(
            line_id=5 * i,
            source_path=f"data/{2020 + member_no % 3}.zip",
            member_no=member_no,
            line_no=line_no,
            line=line,
        )
        for i, (member_no, line_no, line) in enumerate(numbered_lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_export_lines(rng, history):
    def to_csv_line(fields):
        return ",".join(
            '"{}"'.format("" if field is None else str(field).replace('"', '""'))
            for field in fields
        )

    lines = [to_csv_line(field.header for field in SALE_FIELDS)] * 2
    for sale in history:
        edge_value = rng.choice(
            [
                *INVALID_NUMBERS,
                *EDGE_CASE_NUMBERS,
                " 5",
                "2023-02-30",
                "2023-1-5",
                "2023-01-05 ",
                "0000-01-01",
            ]
        )
        overrides = [
            {name: edge_value}
            for name in ("post_code", "area", "purchase_price", "contract_date")
        ]
        modified_sale = sale | _maybe_edge_case(rng, {}, overrides)
        line = to_csv_line(modified_sale[name] for name in SALE_COLUMNS)
        malformed = [
            "",
            line[:-1],
            line[:60],
            line + ',""',
            line + " ",
            line.replace('"', "", 2),
            "x" + line,
        ]
        lines.append(_maybe_edge_case(rng, line, malformed))
    return [
        {"line_id": i, "file_name": "export.csv", "line_no": i, "line": line}
        for i, line in enumerate(lines, 1)
    ]


def make_zip_with_bad_checksum(entries, marker=b"MARKER"):
    """Build a ZIP in which the entry containing ``marker`` fails checksum validation."""
    return make_zip(entries, zipfile.ZIP_STORED).replace(marker, marker.lower())


def _generate_archives(rng):
    def make_member(num_lines=25):
        line_endings = ["\n"] * 9 + [
            "\r\n",
            "\r",
            "\x0b",
            "\x0c",
            "\x1c",
            "\x1d",
            "\x1e",
            "\x85",
            LINE_SEPARATOR,
        ]
        return "".join(
            _generate_raw_line(rng) + rng.choice(line_endings) for _ in range(num_lines)
        ).encode()

    week = make_member()
    other_week = make_member()
    invalid_utf8 = b"B;caf\xe9\n"
    nested_zip = make_zip(
        {
            "b.DAT": make_member(),
            "deep.zip": make_zip({"lost.dat": make_member()}),
            "c.dat": invalid_utf8,
            "d.dat": make_member(),
        }
    )
    contents = {
        "north/2023.zip": make_zip(
            {f"w{i}.zip": make_zip({"a.dat": make_member(40)}) for i in range(12)}
            | {"w.dat": week}
        ),
        "north/2023.ZIP": make_zip({"only.dat": other_week}),
        "north/20231009.zip": make_zip({"w.dat": week, "again.dat": week + other_week}),
        "north/20231016.zip": make_zip({"w.dat": week + make_member()}),
        "north/20231023.zip": b"",
        "north/20231332.zip": make_zip({"w.dat": week}),
        "north/2022.Zip": make_zip(
            {
                "sub/a.dat": make_member(),
                "notes.txt": b"\xff",
                "w.ZIP": nested_zip,
                "empty.dat": b"",
                "e.dat": b"\n\n",
            }
        ),
        "north/2021.zip": make_zip(
            {f"{i}.dat": make_member(60) for i in range(4)}
            | {"x.zip": b"junk", "last.dat": make_member(400)}
        ),
        "north/2020.zip": make_zip_with_bad_checksum(
            {
                "first.dat": invalid_utf8,
                "bad.dat": b"MARKER\xff",
                "last.dat": make_member(),
            }
        ),
        "north/2019.zip": make_zip(
            {
                "w.zip": make_zip_with_bad_checksum(
                    {"a.dat": make_member(), "b.dat": b"MARKER"}
                ),
                "c.dat": make_member(),
            }
        ),
        "north/2018.zip": make_zip_with_bad_checksum(
            {"notes.txt": b"MARKER", "a.dat": f"{BOM}B;1\nend".encode()}
        ),
        "north/2017.zip": make_zip({"a.dat": make_member()})[:200],
        "north/2016.zip": make_zip({}),
        "north/1988.zip": make_zip({"a.dat": make_member()}),
        "north/2019 (1).zip": make_zip({"a.dat": make_member()}, zipfile.ZIP_BZIP2),
        "north/_50% [a]:é#?.zip": make_zip({"a.dat": make_member()}, zipfile.ZIP_LZMA),
        "north/2022.zip.tmp": make_zip({"a.dat": make_member()}),
        "north/old/2015.zip": make_zip({"a.dat": make_member()}),
        "south side/20231009.zip": make_zip({"w.dat": week}),
        "south side/20240212.zip": make_zip({"a.dat": make_member()}),
        "south side/20240219.zip": make_zip({"a.dat": make_member()}),
        "../2014.zip": make_zip({"a.dat": make_member()}),
        "west/notes.txt": b"notes",
        "2013.zip": make_zip({"a.dat": make_member()}),
    }
    modified_times = [
        datetime(2023, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
    ]
    return [
        {
            "source_path": path,
            "modified_at": modified_times[i % 2],
            "size_bytes": len(data),
            "content": data,
        }
        for i, (path, data) in enumerate(contents.items())
    ]


def _searches(rng):
    choices = {
        "localities": [
            [],
            [None],
            ["Quillmere", "Quillmere", None],
            ["Velmoor", "QUILLMERE", ""],
            ["*"],
        ],
        "street_names": [[], ["Mill Lane", None]],
        "include_purposes": [[], [None], ["Residence", "Vacant Land"]],
        "exclude_zonings": [[], [None], ["B2", "A", None]],
        "exclude_purposes": [[], ["Shop", "Shop", "residence"]],
        "post_code_min": [0, 2750],
        "post_code_max": [0, 2800],
        "price_min": [0.0, -5.0, 5e5],
        "price_max": [0.0, 4e5, 5e6, -1.0],
        "area_min": [0.0, 100.0],
        "area_max": [0.0, 600.0],
        "start_date": [date(1990, 1, 1), date(2023, 6, 30)],
        "end_date": [date(2023, 6, 30), date(2100, 1, 1)],
    }
    single_filters = [
        {setting: value} for setting, values in choices.items() for value in values
    ]
    combined_filters = [
        {
            setting: rng.choice(choices[setting])
            for setting in rng.sample(list(choices), 5)
        }
        for _ in range(12)
    ]
    return [
        {"search_id": i} | settings
        for i, settings in enumerate([{}, {}, *single_filters, *combined_filters])
    ]


def _generate_snapshots(rng, sales):
    snapshot_dates = [date(2024, 3, 4), date(2023, 3, 6), date(2023, 9, 4)]
    rows = [
        sale | {"snapshot_date": day}
        for day in snapshot_dates
        for sale in rng.choices(sales, k=len(sales))
    ]
    return [row | {"row_id": i} for i, row in enumerate(rows)]


def _generate_plan_notice_side(rng):
    def generate_lot_group():
        lots = ", ".join(
            rng.choice(["1", "2", "03", "1-3", "2 - 2"])
            for _ in range(rng.randint(1, 2))
        )
        plan = _skewed_choice(
            rng,
            "7",
            *(
                f"{prefix}{number}"
                for prefix in ("", "SP", "sp 0")
                for number in range(40)
            ),
        )
        return rng.choice(
            [f"{lots}/{plan}", f"LOTS {lots} PLAN {plan}", f"lot{lots}plan{plan}"]
        )

    return f"{generate_lot_group()} {_maybe_edge_case(rng, '', [f'& {generate_lot_group()}'])}"


def _generate_lot_sales(rng):
    edge_cases = [
        None,
        "",
        "PT 1/7",
        "3-1/7",
        "1/7 AND MORE",
        "1/7\t",
        f"0-{10**18 - 1}/7",
        "1/510",
        "2/511",
        "1/7 & 1/7",
    ]
    return [
        {
            "lot_sale_id": i,
            "area": _maybe_edge_case(
                rng, rng.randrange(1, 900) * 1.0, [0.0, -1.0, None]
            ),
            "contract_date": _maybe_edge_case(
                rng, date(1990 + rng.randrange(30), 1, 1), [None]
            ),
            "purchase_price": _maybe_edge_case(
                rng, rng.randrange(200, 900) * 1000.0, EDGE_CASE_PRICES
            ),
            "legal_description": _maybe_edge_case(
                rng, _generate_plan_notice_side(rng), edge_cases
            ),
        }
        for i in range(300)
    ]


def _generate_plan_notices(rng):
    typical = [
        f"{_generate_plan_notice_side(rng)} REPLACES {_generate_plan_notice_side(rng)}"
        for _ in range(60)
    ]
    chain = [f"1-2/{plan + 1} replaces 1/{plan}" for plan in range(500, 521)]
    edge_cases = [
        "1/900 REPLACES 1/900",
        "1/900 REPLACES 1/521",
        f"{10**18 - 2}-{10**18 - 1}/9 REPLACES 0/0",
    ]
    malformed = [
        None,
        "",
        "3-1/5 REPLACES 1/7",
        "1/5 REPLACES",
        "1/5\tREPLACES 1/7",
        f"{10**18}/5 REPLACES 1/7",
    ]
    texts = [
        *typical,
        *chain,
        *edge_cases,
        *malformed,
        "1/5 REPLACEſ 1/7",
        f"1-{10**17}/5 REPLACES 1/7",
        *chain[:1] * 50,
    ]
    return [
        {
            "notice_id": i,
            "registered_on": _maybe_edge_case(rng, date(1990 + i % 30, 1, 1), [None]),
            "legal_description": text,
        }
        for i, text in enumerate(texts)
    ]


def generate_edge_case_tables(seed=1):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    sales = _generate_sales_with_duplicates(rng, 900)
    sale_ids = rng.sample([*range(-100, 700), *range(2**60, 2**60 + 100)], len(sales))
    return {
        "sale_history": [
            sale | {"sale_id": sale_id} for sale_id, sale in zip(sale_ids, sales)
        ],
        "weekly_feed": _generate_feed(rng, sales),
        "dat_lines": _generate_dat_lines(rng),
        "export_lines": _generate_export_lines(rng, sales),
        "release_archives": _generate_archives(rng),
        "saved_searches": _searches(rng),
        "snapshot_rows": _generate_snapshots(rng, sales),
        "plan_notices": _generate_plan_notices(rng),
        "lot_sales": _generate_lot_sales(rng),
        "districts": [
            {"district_code": code, "district_name": "Highfold"}
            for code in ("001", "003")
        ],
        "zone_codes": [
            {"zoning": "R2", "zone_name": "Houses", "zone_group": "residential"},
            {"zoning": "B2", "zone_name": "Shops", "zone_group": "business"},
        ],
    }
