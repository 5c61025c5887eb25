"""Test data builders. All names, phone numbers and corrupted records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aeromart.rules import FEEDBACK_COLUMNS
from aeromart.schemas import (
    DELAYS,
    FEEDS,
    FLIGHTS,
    OPERATIONS,
    PASSENGERS,
    TICKETS,
    Feed,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_DEFAULTS = {
    PASSENGERS: dict.fromkeys(FEEDBACK_COLUMNS.values(), "Good")
    | {
        "first_name": "Ada",
        "last_name": "Marsh",
        "dob": "1990-01-31",
        "flight_id": "F1",
        "travel_class": "Economy",
        "total_fare_amount": "100.00",
        "reward_points": "10",
        "luggage_weight": "12.5",
    },
    FLIGHTS: {
        "flight_id": "F1",
        "airline": "North",
        "source_airport_code": "AAA",
        "destination_airport_code": "BBB",
        "status": "On Time",
        "scheduled_departure": "05-03-2024 09:00",
        "scheduled_arrival": "05-03-2024 11:00",
        "travel_duration_hours": "2",
    },
    OPERATIONS: {
        "airport_code": "AAA",
        "flight_id": "F1",
        "operation_time": "05-03-2024 08:00",
    },
    DELAYS: {"delay_code": "D01", "description": "Fog"},
}


def records(feed: Feed, *overrides: dict) -> list[dict]:
    """Build one record per override dict, applied on top of the feed's valid defaults. Record IDs start at 1."""
    load_metadata = {"load_nbr": 1, "received_at": datetime(2024, 3, 5, 12)}
    defaults = dict.fromkeys(feed.fields, "") | VALID_DEFAULTS[feed] | load_metadata
    return [
        defaults | {"record_id": i} | override
        for i, override in enumerate(overrides, 1)
    ]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
        ),
    )


def make_feed_df(spark, feed: Feed, *overrides: dict):
    """Return the output of `records` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(feed.received, records(feed, *overrides)), feed.received.ddl
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all nine input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in (
        TICKETS.received,
        *(table for feed in FEEDS for table in (feed.received, feed.archived)),
    ):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_feeds(folder: Path, **overrides: list[dict]) -> str:
    """Write the input tables from `records` overrides keyed by feed name, and return the folder path."""
    return write_tables(
        folder,
        {
            feed.received.name: records(feed, *overrides.get(feed.name, []))
            for feed in FEEDS
        },
    )


def format_csv_line(values, quote_all: bool = False) -> str:
    def format_field(value: str) -> str:
        needs_quotes = (
            quote_all or value.startswith('"') or any(c in value for c in ",\r\n")
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(value or "") for value in values)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with hot keys, overbooked cabins, boundary values and out-of-order loads."""
    gen = _EdgeCaseGenerator(seed)
    row_factories = {
        PASSENGERS: gen.bookings,
        FLIGHTS: gen.flights,
        OPERATIONS: gen.operations,
        DELAYS: gen.delays,
    }
    tables = {}
    for feed, make_rows in row_factories.items():
        tables[feed.received.name] = gen.received(make_rows())
        tables[feed.archived.name] = gen.archived(feed, make_rows())
    tickets = gen.tickets(
        tables[PASSENGERS.received.name], tables[FLIGHTS.received.name]
    )
    return tables | {TICKETS.received.name: gen.received(tickets)}


class _EdgeCaseGenerator(random.Random):
    NAMES = [
        "Ann",
        "ann",
        " Ann ",
        "Anne",
        "Anna",
        "Hanna",
        "Hannah",
        "Zoë",
        "Zoe\u0308",
        "Zoe",
        "ΟΔΟΣ",
        "οδος",
    ]
    NAMES += ["İpek", "ipek", "𝒜b", "ｚb", 'O"Neil, Jr', "two\nlines", "A", " "]
    NUMBERS = [
        "0",
        "-5.5",
        "+7",
        " 8.25 ",
        "1e2",
        ".5",
        "5.",
        "NaN",
        "1,000",
        "2d",
        "1e999",
        "٣",
        "7\n",
        "\t7",
        " ",
    ]
    DATES = [
        "2023-02-29",
        "2024-02-29",
        "1990-1-5",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        " 1990-01-01",
        "junk",
    ]
    TIMES = [
        "31-02-2024 10:00",
        "10-03-2024 24:00",
        "10-03-2024 02:30:00",
        "2024-03-10 02:30",
        "10-03-2024 02:30 ",
    ]
    TIMES += [
        "10-03-24 02:30",
        "10-03-2024 02:60",
        "1-1-0000 0:0",
        "10-10-1582 12:00",
        "31-12-2999 23:59",
    ]
    DAYS = [
        datetime(2024, 3, 9, 12),
        datetime(2024, 3, 31, 12),
        datetime(2024, 10, 31, 12),
        datetime(2024, 11, 2, 12),
    ]

    def mostly(self, default, edge_cases=(), edge_case_rate: float = 0.06):
        return (
            self.choice([None, "", *edge_cases])
            if self.random() < edge_case_rate
            else default
        )

    def flight_id(self) -> str | None:
        return self.mostly(
            "HOT" if self.random() < 0.4 else f"F{int(self.expovariate(0.15))}",
            ["hot", "HOT "],
        )

    def airport(self) -> str | None:
        return self.mostly(
            self.choice(["HUB", "HUB", "HUB", "AAA", "BBB", "CCC"]), ["hub"]
        )

    def moment(self) -> datetime:
        return self.choice(self.DAYS) + timedelta(
            minutes=30 * self.randrange(48) + self.choice([0, 0, 0, 1, -1])
        )

    def written(self, time: datetime) -> str | None:
        unpadded = f"{time.day}-{time.month}-{time.year} {time.hour}:{time.minute}"
        return self.mostly(
            self.choice([f"{time:%d-%m-%Y %H:%M}", unpadded]), self.TIMES
        )

    def arrival_after(self, time: datetime) -> datetime:
        return time + timedelta(
            seconds=self.choice(
                [0, 60, 3600, 7200, 40000, 86400, 86400.5, 86460, -0.5, 900000]
            )
        )

    def bookings(self) -> list[dict]:
        def make_booking() -> dict:
            min_rating = self.randrange(3)
            labels = ["Poor", "Average", "Good", "Excellent"][
                min_rating : min_rating + 2
            ]
            return {
                name: self.mostly(self.choice(labels), ["good", " Poor"])
                for name in FEEDBACK_COLUMNS.values()
            } | {
                "first_name": self.mostly(self.choice(self.NAMES)),
                "last_name": self.mostly(self.choice(self.NAMES[:7])),
                "gender": self.mostly(self.choice(["Female", "Male"])),
                "dob": self.mostly(
                    self.choice(["1900-01-01", "1989-12-31", "1990-01-01"]), self.DATES
                ),
                "age_group": self.mostly("Adult"),
                "passenger_type": self.mostly(
                    self.choice(["Regular", "Regular", "Student"])
                ),
                "flight_id": self.flight_id(),
                "payment_method": self.mostly(
                    "Card", ["back\\slash", " padded ", "#1"]
                ),
                "travel_class": self.mostly(
                    self.choice(["Economy", "Business", "First Class"]), ["economy"]
                ),
                "meal_preference": self.mostly(
                    "Vegan",
                    ["é" * 100, "é" * 101, "𝒜" * 100, '"' * 100, "a\r\nb", "a\rb"],
                ),
                "total_fare_amount": self.mostly(
                    f"{self.randrange(200, 220) / 4}", self.NUMBERS, 0.03
                ),
                "reward_points": self.mostly(
                    self.choice("112"),
                    [*self.NUMBERS, str(2**63 - 1), str(2**63)],
                    0.03,
                ),
                "luggage_status": self.mostly(
                    self.choice(["Checked", "Checked", "Lost"])
                ),
                "luggage_weight": self.mostly(
                    f"{self.randrange(3000) / 100}", self.NUMBERS, 0.03
                ),
                "received_at": self.choice(self.DAYS)
                + timedelta(hours=6 * self.randrange(40)),
            }

        frequent_flyer = {
            "first_name": "Ever",
            "last_name": "Flying",
            "dob": "1970-01-01",
            "reward_points": "1",
        }
        charter = {
            "dob": "1900-01-01",
            "flight_id": "CHARTER",
            "travel_class": "Business",
        }
        return [
            *(make_booking() for _ in range(1000)),
            *(
                make_booking() | frequent_flyer | {"flight_id": "HOT"}
                for _ in range(400)
            ),
            *(
                make_booking() | frequent_flyer | {"flight_id": f"F{i}"}
                for i in range(170)
            ),
            *(
                make_booking() | charter | {"last_name": f"Guest{i % 40}"}
                for i in range(260)
            ),
        ]

    def flights(self) -> list[dict]:
        def make_flight() -> dict:
            departure = self.moment()
            minutes = self.choice([30, 60, 60, 90, 120, 0, -30])
            return {
                "flight_id": self.flight_id(),
                "airline": self.mostly(self.choice(["North", "North", "Süd"])),
                "source_airport_code": self.airport(),
                "destination_airport_code": self.airport(),
                "status": self.mostly(
                    self.choice(["On Time", "Delayed", "Delayed", "Cancelled"]),
                    ["delayed"],
                ),
                "delay_code": self.mostly(
                    self.choice(["D01", "D02", "D02", "D02", "D03", "D99"]), [" "], 0.2
                ),
                "scheduled_departure": self.written(departure),
                "scheduled_arrival": self.written(
                    departure + timedelta(minutes=minutes)
                ),
                "travel_duration_hours": self.mostly(
                    f"{(minutes + self.choice([0, 2, 3])) / 60:.3f}", self.NUMBERS
                ),
                "received_at": self.arrival_after(departure),
            }

        stops = ["HUB", *(f"R{i}" for i in range(12))]
        remote_legs = (
            VALID_DEFAULTS[FLIGHTS]
            | {
                "flight_id": f"TO{b}",
                "source_airport_code": a,
                "destination_airport_code": b,
            }
            for a, b in zip(stops, stops[1:])
        )
        return [
            *(make_flight() for _ in range(1200)),
            *(make_flight() | {"flight_id": "CHARTER"} for _ in range(2)),
            *(make_flight() | leg for leg in remote_legs),
        ]

    def operations(self) -> list[dict]:
        def make_operation() -> dict:
            time = self.moment()
            return {
                "operation_id": self.mostly(
                    f"OP{self.randrange(1500)}",
                    ["OP0"] * 8 + ["x" * 250, "x" * 251],
                    0.4,
                ),
                "airport_code": self.mostly(self.airport(), ["ZZZ"]),
                "operation_type": self.mostly(self.choice(["Boarding", "Cleaning"])),
                "flight_id": self.flight_id(),
                "operation_time": self.written(time),
                "operator_name": self.mostly(self.choice(["Kim"] * 12 + self.NAMES)),
                "operator_contact": self.mostly(
                    f"(555) 010-{self.randrange(30)}x4",
                    ["٥٥٥", "fax 5", "5X9", "²"],
                    0.2,
                ),
                "received_at": self.arrival_after(time),
            }

        return [make_operation() for _ in range(1200)]

    def delays(self) -> list[dict]:
        delay_codes = [
            ("D01", "Fog"),
            ("D01", "Fog"),
            ("D02", 'Late, "again"'),
            ("D03", ""),
            ("D03", None),
        ]
        delay_codes += [
            (None, "No code"),
            ("", "Blank code"),
            ("D04", "x" * 250),
            ("D05", "x" * 251),
        ]
        return [
            {"delay_code": c, "description": d, "received_at": self.moment()}
            for c, d in delay_codes
        ]

    def tickets(self, bookings: list[dict], flights: list[dict]) -> list[dict]:
        def sample_departure(flight_id: str | None) -> str | None:
            times = [
                flight["scheduled_departure"]
                for flight in flights
                if flight["flight_id"] == flight_id
            ]
            return self.mostly(self.choice(times or [None]), self.TIMES)

        ticketed = self.choices(bookings, k=2 * len(bookings))
        return [
            booking | {"scheduled_departure": sample_departure(booking["flight_id"])}
            for booking in ticketed
        ]

    def received(self, rows: list[dict]) -> list[dict]:
        ids = self.sample(range(-1000, 10**12), len(rows))
        loads = (
            (
                self.choice([1, 2, 4, 7])
                if self.random() < 0.2
                else [1, 2, 4, 7][i * 4 // 10**12]
            )
            for i in ids
        )
        return [
            row | {"record_id": i, "load_nbr": load}
            for row, i, load in zip(rows, ids, loads)
        ]

    def archived(self, feed: Feed, rows: list[dict]) -> list[dict]:
        def make_line(row: dict) -> str:
            line = format_csv_line(
                (row[name] for name in feed.fields), quote_all=self.random() < 0.2
            )
            corrupted = [
                f"{line},",
                f'{line},"x"y',
                f'"{line}',
                f'{line},"open',
                line.rpartition(",")[0],
                " ",
                '""',
            ]
            return (
                self.mostly(line, [*corrupted, "\ufeff" + ",".join(feed.fields)], 0.1)
                or ""
            )

        # The last file has no header row and has gaps in its record numbers.
        files = {
            "b.csv": (0, 1),
            "B 1+1%.csv": (0, 1),
            "_é/10.csv": (0, 1),
            "007": (0, 1),
            "c.csv": (2, 3),
        }
        self.shuffle(rows)
        return [
            {
                "record_id": n + 10**6 * f,
                "file_name": name,
                "record_no": start + n * step,
                "record_text": make_line(row),
            }
            for f, (name, (start, step)) in enumerate(files.items())
            for n, row in enumerate(
                rows[f :: len(files)] * (2 if feed is DELAYS else 1)
            )
        ]
