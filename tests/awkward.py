"""Generate a small extract of edge cases: ties, boundary values, nulls, NaN and a hot account key.

All names, addresses and numbers are synthetic, and many values are deliberately malformed.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tellerlake.plans.feeds import FEEDS

UTC = timezone.utc
INSTANT = pa.timestamp("us", "UTC")
LOAD_TIMES = [
    datetime(2023, 11, 1, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2024, 7, 1, 0, 0, 0, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
]
VALID_DATES = [
    "2023-11-30",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-10",
    "2024-03-31",
]
VALID_DATES += ["2024-07-01", "2024-07-02", "2024-11-03", "2024-12-31"]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    " 2024-01-05",
    "2024-1-5",
    "05/01/2024",
    "2025-01-02",
]
# Seconds after midnight, chosen to fall on both sides of each time threshold the jobs use.
OFFSET_SECONDS = [
    0,
    0,
    120,
    120.000001,
    600,
    600.5,
    1800,
    3600,
    3600.25,
    5400.25,
    9000,
    86400,
    604800,
]
TYPES = ["payment", "TRANSFER"] * 4 + [
    "Deposit",
    "fee",
    "interest credit",
    "withdrawal",
]
AMOUNTS = [
    "10",
    "10",
    "10",
    "10.00",
    " 1e1 ",
    "80",
    "80.01",
    "1.005",
    "2.675",
    "0.004",
    "+900",
]
BAD_AMOUNTS = [None, "", "0", "-5", "+-5", "1,5", "INR 4", "1e15", "999999999999999.9"]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, values: list, edge_cases: list = (), edge_case_rate: float = 0.05):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        key = f"{prefix}{self.random.randrange(cardinality)}"
        return self.pick([key], [None, "", " ", f" {key}", f"{key}\t", key.lower()])

    def customers(self) -> list:
        pick, randrange = self.pick, self.random.randrange
        emails = [
            f" U{randrange(70)}@Example.TEST",
            "b@x.test",
            f"v{randrange(99)}@x.test",
        ]
        return [
            self.key("C", 90),
            pick(
                ["ann", " ANNA ", "änn", "nan", "an n", "ира", "a😀n"], [None, "", "  "]
            ),
            pick(["o'NEIL", "lee", "le"], [None, "\t"]),
            pick(emails, [None, "@"]),
            pick(
                [
                    f"+1 (555) 010-{randrange(40)}",
                    f"1555010{randrange(40)}",
                    "12",
                    "",
                    None,
                ]
            ),
            pick(['1 "Oak" Row, Town ', "2 Elm Row", None]),
            pick(
                ["1900-01-01"] * 2 + ["1990-05-01"],
                [*BAD_DATES, "1899-12-31", VALID_DATES[7]],
                0.2,
            ),
            pick(
                [
                    None,
                    "soon",
                    "2024-01-01",
                    "2024-03-10T02:30",
                    "2024-03-10 08:00:00+05:30",
                ]
            ),
        ]

    def branches(self) -> list:
        pick = self.pick
        return [
            self.key("B", 12),
            pick([" main STREET", None]),
            *(pick(["north", "NORTH ", "south", None]) for _ in range(3)),
            pick(
                ["Metro", "Semi-Urban", "Urban", "Rural"],
                [None, "metro", "Rural "],
                0.1,
            ),
            pick(["active", None]),
            pick(
                ["2001-01-01", "1900-01-01"],
                [*BAD_DATES, "2025-01-01", "1500-06-01"],
                0.2,
            ),
        ]

    def accounts(self) -> list:
        pick = self.pick
        status = pick(["active", "ACTIVE ", "dormant", "closed"], [None, "", "Frozen"])
        closing_date = (
            pick(["2024-03-31", "2024-10-01", "2030-01-01"])
            if status == "closed"
            else None
        )
        return [
            self.key("A", 60),
            self.key("C", 90),
            self.key("B", 12),
            pick(["savings", "CURRENT", "Salary", "business"], [None, "Loan"]),
            status,
            pick(
                ["2020-01-31", "2023-12-31", "2024-03-31"],
                [*BAD_DATES, VALID_DATES[7]],
                0.1,
            ),
            pick([closing_date], [None, "2019-01-01", "never"]),
            pick([" inr", "INR", "usd", None]),
            pick(["gold", "Basic", None]),
            pick(["3.25", "7", "0", None, "NaN", "Infinity", "4%", "-1"]),
        ]

    def transactions(self) -> list:
        pick = self.pick
        day = pick(VALID_DATES, ["1970-01-01", "1969-12-31", "2025-01-01"])
        timestamp = datetime.fromisoformat(day) + timedelta(
            seconds=pick(OFFSET_SECONDS)
        )
        local_timestamp = timestamp.replace(tzinfo=UTC).astimezone(
            timezone(-timedelta(hours=3, minutes=30))
        )
        timestamp_strings = [
            str(timestamp),
            f"\t{timestamp.isoformat()}Z ",
            local_timestamp.isoformat(),
            str(timestamp)[:16],
        ]
        account_id = pick(["HOT", " HOT", self.key("A", 60), self.key("A", 60)])
        bad_amounts = BAD_AMOUNTS + (
            ["NaN", "Infinity"] if day == VALID_DATES[0] else []
        )
        return [
            self.key("T", 20_000),
            account_id,
            pick(TYPES, [None, "Gift"]),
            pick(
                ["Mobile", "Internet Banking", " Branch", "ATM", "System"],
                [None, "atm"],
            ),
            pick(
                ["completed"] * 4 + ["FAILED"] * 3 + ["Reversed"], [None, "", "Pending"]
            ),
            pick(AMOUNTS, bad_amounts, 0.15),
            pick(["inr", "INR ", "INR", "usd", None]),
            pick([day], BAD_DATES),
            pick(
                timestamp_strings,
                [None, day, "10:30:00", f"{day} 25:00", "2077-01-01 00:00:00"],
            ),
            pick(
                ["Shop", " Shop", "shop", 'Café "Ü", Ltd'],
                ["", None, f"M{timestamp:%j}"],
                0.3,
            ),
            pick(["grocery", "FUEL", "", None]),
            pick([f"R{self.random.randrange(90)}"], [None, "", "R-busy"], 0.2),
            pick([str(timestamp), None, "later"]),
        ]

    def csv_file(self, columns: list[str], records: list[list]) -> str:
        """Render records as CSV with schema drift: reordered, missing or extra columns."""
        header = self.random.sample(
            columns, len(columns) - (self.random.random() < 0.15)
        )
        header += self.pick(
            [[], ["note"], ["note", "a.b `c`, d"], ["Note", "file_name"]]
        )
        header += self.pick(
            [[], ["is_valid_account", "is_valid_customer", "quarantine_reason"]]
        )

        def format_field(value: str | None) -> str:
            if value is not None and (
                {",", '"'} & set(value) or self.random.random() < 0.2
            ):
                return '"' + value.replace('"', '\\"') + '"'
            return value or ""

        lines = [",".join(map(format_field, header))]
        for record in records:
            values = dict(zip(columns, record))
            fields = [
                format_field(values.get(name, self.pick(["03", " x", None])))
                for name in header
            ]
            lines.append(
                ",".join(self.pick([fields], [fields[:-2], [*fields, "more"], [""]]))
            )
        line_ending = self.pick(["\n", "\r\n"])
        return (
            self.pick(["", "\ufeff"])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )


# Valid records that are loaded first so the hot account always passes validation.
HOT_KEY_RECORDS = {
    "customers": [["C-HOT", "Ann", "Lee", "hot@x.test", None, None, None, None]],
    "branches": [["B-HOT", None, None, None, None, "Metro", None, None]],
    "accounts": [
        [
            "HOT",
            "C-HOT",
            "B-HOT",
            "Current",
            "Active",
            "2020-01-01",
            None,
            "INR",
            None,
            "2",
        ]
    ],
    "transactions": [
        [
            None,
            "HOT",
            "Payment",
            "ATM",
            "Failed",
            "10",
            "INR",
            VALID_DATES[2],
            VALID_DATES[2],
            *[None] * 4,
        ]
    ],
}
ROW_COUNTS = {"customers": 260, "branches": 40, "accounts": 200, "transactions": 4000}


def write_extract(output_dir: Path, seed: int, empty: bool = False) -> None:
    generator, files = EdgeCaseGenerator(seed), []
    for feed in FEEDS:
        columns, row_count = list(feed.columns), ROW_COUNTS[feed.name]
        records = HOT_KEY_RECORDS[feed.name] + [
            getattr(generator, feed.name)() for _ in range(row_count)
        ]
        load_times = [LOAD_TIMES[0]] + [
            generator.pick(LOAD_TIMES) for _ in range(row_count)
        ]
        row_ids = [-1, *generator.random.sample(range(10 * row_count), row_count)]
        file_names = [f"{feed.name}_{row_id % 5}.csv" for row_id in row_ids]
        table = pa.table(
            {"row_id": row_ids}
            | {
                name: pa.array(values, pa.string())
                for name, values in zip(columns, zip(*records))
            }
            | {
                "file_name": file_names,
                "file_path": [f"/in/{name}" for name in file_names],
            }
            | dict.fromkeys(
                ["ingestion_date", "update_date"], pa.array(load_times, INSTANT)
            )
        )
        pq.write_table(
            table[: 0 if empty else None], output_dir / f"raw_{feed.name}.parquet"
        )

        hot_key_csv = (
            ",".join(columns) + "\n" + ",".join(value or "" for value in records[0])
        )
        contents = {"0": hot_key_csv, "empty": "", "bare": "only,header\n"}
        for part, name in enumerate(["a", "B", "_c d", ".é%20+", "[x]:*", "z.gz"]):
            contents[name] = generator.csv_file(columns, records[1 + part :: 6])
        for name, content in contents.items():
            landed_at = (
                datetime(2023, 1, 1, tzinfo=UTC)
                if name == "0"
                else generator.pick(LOAD_TIMES)
            )
            modified_at = generator.pick(
                [LOAD_TIMES[0] - timedelta(days=900), LOAD_TIMES[3], LOAD_TIMES[5]]
            )
            files.append(
                (
                    f"{name[0]}{feed.name}{name[1:]}",
                    feed.name,
                    modified_at,
                    landed_at,
                    content,
                )
            )

    types = {"file_name": pa.string(), "feed": pa.string(), "modified_at": INSTANT}
    schema = pa.schema(types | {"landed_at": INSTANT, "content": pa.string()})
    archive = pa.table([list(column) for column in zip(*files)], schema=schema)
    pq.write_table(
        archive[: 0 if empty else None], output_dir / "landing_files.parquet"
    )
