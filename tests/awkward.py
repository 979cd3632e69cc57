"""Generate small, low-cardinality input tables with many ties, nulls, duplicates and boundary values.

All names, malformed timestamps and malformed CSV lines are synthetic.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from beatbook.schema import ENTRY
from tests.support import format_entry_time

REP_NAMES = [
    "Ana Lee",
    "ana lee",
    "B/C Desk",
    ' Padded, "Rep" ',
    "Zoë 商店",
    "50%=half:#1",
    "\t",
    " ",
    "",
    None,
]
SKUS = [
    "Acme Jam 12x1kg",
    "ACME  JAM 12X1KG ",
    "Acme Jam 250G x 6 (deal 4)",
    'Gel, 5" tube',
    "Two\nlines",
    "Two\r\nlines",
    "back\\slash\\",
    "Ｚ wide",
    "😀 astral",
    "#1 Tea",
    " ",
    "",
    None,
]
CUSTOMER_NAMES = [
    "corner",
    "Corner ",
    "corners",
    "cornet",
    "korner",
    "café",
    "cafe",
    "caf😀",
    "a",
    "b",
    "aa",
    "\t",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "2/30/2024 9:05",
    "3/4/2024 9:05:10",
    " 3/4/2024 9:05",
    "1/1/2024 24:00",
    None,
    None,
]
UNITS = ["1", "1", "1", "2", "3", "3", "6", "0.125", "0", "-1", "-2", None]
VALUES = [
    "1",
    "3",
    "3",
    "9",
    "9",
    "10",
    "27",
    "2.01",
    "0.01",
    "100",
    "0",
    "-3",
    "-30",
    None,
]


def _to_decimal(text):
    return None if text is None else Decimal(text)


def _format_time_randomly(rng, timestamp):
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    return (
        timestamp.strftime("%m/%d/%Y %H:%M")
        if rng.random() < 0.3
        else format_entry_time(timestamp)
    )


def _generate_visit(rng):
    rep_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, -6, 2**62, None])
    customer_id = rng.choice([500, 500, None, *[rng.randrange(40)] * 7])
    # The offsets cover a leap day and the start of daylight saving time, and leave one month with no data.
    day_offset = rng.choice(
        [-70, -69, 0, 1, 7, 14, 30, 31, 45, 58, 59, 60, 63, 69, 69, 70, 90, 91]
    )
    day_offset = (
        min(day_offset, 14)
        if customer_id is not None and customer_id < 8
        else day_offset
    )
    checkin = datetime(2024, 1, 1) + timedelta(
        days=day_offset, minutes=rng.choice([0, 30, 90, 150, 210, 271, 1410])
    )
    checkout = checkin + timedelta(
        minutes=rng.choice([-5, 0, 10, 30, 60, 60, 61, 3000])
    )
    for _ in range(rng.choice([1, 1, 2, 3, 8])):
        yield {
            "sales_rep_id": rep_id,
            "sales_rep": rng.choice(REP_NAMES),
            "customer_id": customer_id,
            "customer_code": rng.choice(
                [f"0{customer_id}"] * 60 + [f"{rng.randrange(9)}", "a", " ", None]
            ),
            "customer_name": (
                rng.choice(CUSTOMER_NAMES)
                if rng.random() < 0.02
                else f"Shop {customer_id}"
            ),
            "sku_name": rng.choice(SKUS),
            "unit_sold": _to_decimal(rng.choice(UNITS)),
            "total_value_sold": _to_decimal(rng.choice(VALUES)),
            "checkin_time": _format_time_randomly(rng, checkin),
            "checkout_time": _format_time_randomly(rng, checkout),
        }


def _generate_entries(rng, num_visits):
    records = [row for _ in range(num_visits) for row in _generate_visit(rng)]
    records += rng.choices(records[:20], k=num_visits // 10)
    rng.shuffle(records)
    return [{"entry_id": 3 * index - 50} | row for index, row in enumerate(records)]


def _generate_updates(rng):
    updates = []
    for update_id, entry in enumerate(_generate_entries(rng, 120)):
        edited_at = datetime(2024, 3, 9) + timedelta(
            hours=rng.choice([0, 6, 26, 26.5, 50])
        )
        lag = timedelta(
            hours=rng.choice([-1, 0, 2, 24, 24, 90]), microseconds=rng.choice([0, 0, 1])
        )
        is_void = rng.random() < 0.25
        updates.append(
            ({} if is_void and rng.random() < 0.7 else entry)
            | {
                "update_id": update_id,
                "edited_at": edited_at,
                "received_at": edited_at + lag,
                "is_void": is_void,
            }
            | {"entry_id": rng.randrange(-50, 150)}
        )
    updates += rng.choices(updates, k=40)
    rng.shuffle(updates)
    return updates


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    values = [
        "" if field is None else str(field).replace("\n", " ") for field in fields
    ]
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_lines(rng):
    records = _generate_entries(rng, 100)
    headers = {
        1: [name.upper() for name in ENTRY],
        2: list(reversed(ENTRY)),
        -3: ["device", *ENTRY, "Entry_Id"],
        4: list(ENTRY)[:-2],
        5: list(ENTRY),
    }
    bad_numbers = [
        "1.5",
        "1,000",
        "abc",
        " 7",
        "+7",
        "7.",
        ".5",
        "1e3",
        "9" * 19,
        "٣",
        "7.00",
        "-0",
        "0.0005",
        "",
    ]
    files = {6: [_format_csv_line(ENTRY)], 7: ["", "1,2"]}
    for file_id, header in headers.items():
        quoting = csv.QUOTE_ALL if file_id == 5 else csv.QUOTE_MINIMAL
        files[file_id] = [_format_csv_line(header, quoting)]
        for record in rng.choices(records, k=120):
            if rng.random() < 0.2:
                column = rng.choice(
                    ["entry_id", "sales_rep_id", "unit_sold", "total_value_sold"]
                )
                record = record | {column: rng.choice(bad_numbers)}
            line = _format_csv_line(
                [
                    "x" if name == "Entry_Id" else record.get(name.lower())
                    for name in header
                ],
                quoting,
            )
            malformed_lines = [
                "",
                " ",
                line[:-25],
                line + ",",
                '"' + line,
                line + '"',
                files[file_id][0],
            ]
            files[file_id].append(
                rng.choice(malformed_lines) if rng.random() < 0.12 else line
            )
    return [
        {"file_id": file_id, "line_no": 2 * index + file_id, "line_text": line}
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_steady_sales(rng):
    """Generate near-daily sales per SKU, with gaps of varying length, including at both ends of the period."""
    skus = [
        *SKUS,
        "acme jam(DEAL  12) 1kg",
        "(deal 1) Tea",
        "#1 Tea 5g (deal 2)\nnote",
        "#1 Tea (lot 3)",
    ]
    sales = []
    for sku in skus:
        gap_days = {
            day
            for start in rng.sample(range(70), 2)
            for day in range(start, start + rng.randint(3, 12))
        }
        sales += [
            (sku, day)
            for day in range(70)
            if day % 7 != 6 and day not in gap_days and rng.random() < 0.9
        ]
    return [
        {
            "entry_id": 10_000 + index,
            "sku_name": sku,
            "unit_sold": Decimal(1),
            "total_value_sold": Decimal(rng.choice(VALUES[:10])),
            "checkin_time": format_entry_time(
                datetime(2024, 1, 1, 9) + timedelta(days=day)
            ),
        }
        for index, (sku, day) in enumerate(sales)
    ]


def generate_edge_case_tables(seed=1):
    rng = Random(seed)
    requested_rep_ids = [1, 1, 3, -6, 77, None]
    return {
        "visit_entries": _generate_entries(rng, 600),
        "entry_updates": _generate_updates(rng),
        "entry_csv_lines": _generate_export_lines(rng),
        "report_requests": [
            {"request_id": request_id, "sales_rep_id": rep_id}
            for request_id, rep_id in enumerate(requested_rep_ids)
        ],
        "region_entries": _generate_entries(rng, 100) + _generate_steady_sales(rng),
    }
