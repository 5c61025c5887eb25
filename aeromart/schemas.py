"""Explicit schemas for the four feeds and the staging, typed and star schema tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from aeromart.rules import BOOKING_KEY, FEEDBACK_COLUMNS

# Maximum field length accepted by staging, in code points.
FIELD_LIMIT = 100
WIDE_FIELD_LIMITS = {"operation_id": 250, "description": 250}

# Number of hash buckets used to cluster staged bookings by key.
KEY_BUCKETS = 4096

# Ingestion metadata for each record: arrival order, load number and arrival time.
INGESTION_COLUMNS = {
    "record_id": "bigint",
    "load_nbr": "int",
    "received_at": "timestamp_ntz",
}
FILE_POSITION_COLUMNS = {"file_name": "string", "record_no": "bigint"}
AUDIT_COLUMNS = {"etl_load_nbr": "int", "etl_loaded_date": "timestamp_ntz"}


def text(*names: str) -> dict[str, str]:
    """Declare string columns."""
    return dict.fromkeys(names, "string")


def count_columns(*names: str) -> dict[str, str]:
    """Declare bigint count columns."""
    return dict.fromkeys(names, "bigint")


@dataclass(frozen=True)
class Table:
    """Schema and write settings for a stored table.

    If `key` is set, loads upsert on that key. If `rewritten` is true, each load overwrites the whole table. Otherwise
    loads are append-only. `order` sets the sort order within each load. `cluster` is a low-cardinality integer SQL
    expression; files are sorted by it so that lookups can skip most pages. `lineage` columns are stored for use by
    later loads but are not part of the table's public schema.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    cluster: str = ""
    lineage: Mapping[str, str] = field(default_factory=dict)
    rewritten: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. Fields map by position; if `key` is set, only the first record per key is staged."""

    name: str
    singular: str
    fields: tuple[str, ...]
    key: tuple[str, ...] = ()
    ignores_extra_fields: bool = True

    @property
    def limits(self) -> dict[str, int]:
        return {name: WIDE_FIELD_LIMITS.get(name, FIELD_LIMIT) for name in self.fields}

    @property
    def received(self) -> Table:
        """The table of raw records parsed into string columns, in arrival order."""
        return Table(f"{self.singular}_feed", INGESTION_COLUMNS | text(*self.fields))

    @property
    def archived(self) -> Table:
        """The archive table for a delivery, with one row of unparsed CSV text per record."""
        return Table(
            f"{self.singular}_csv",
            {"record_id": "bigint"} | FILE_POSITION_COLUMNS | text("record_text"),
        )

    @property
    def staged(self) -> Table:
        bucket = f"pmod(hash({', '.join(self.key)}), {KEY_BUCKETS})" if self.key else ""
        return Table(
            f"{self.name}_staged",
            INGESTION_COLUMNS | FILE_POSITION_COLUMNS | text(*self.fields),
            cluster=bucket,
        )

    @property
    def rejected(self) -> Table:
        return Table(f"{self.name}_rejected", REJECTED_RECORDS.columns)


PASSENGERS = Feed(
    "passengers",
    "passenger",
    (
        "first_name",
        "last_name",
        "gender",
        "dob",
        "age_group",
        "passenger_type",
        "flight_id",
        "payment_method",
        "travel_class",
        "meal_preference",
        "total_fare_amount",
        "reward_points",
        "service_quality_feedback",
        "cleanliness_feedback",
        "timeliness_feedback",
        "overall_experience_feedback",
        "luggage_status",
        "luggage_weight",
        "meal_feedback",
        "gate_location_feedback",
        "other_services_feedback",
        "before_boarding_services_feedback",
    ),
    key=BOOKING_KEY,
    ignores_extra_fields=False,
)
FLIGHTS = Feed(
    "flights",
    "flight",
    (
        "flight_id",
        "airline",
        "source_airport_code",
        "destination_airport_code",
        "status",
        "delay_code",
        "scheduled_departure",
        "scheduled_arrival",
        "travel_duration_hours",
    ),
)
OPERATIONS = Feed(
    "operations",
    "operation",
    (
        "operation_id",
        "airport_code",
        "operation_type",
        "flight_id",
        "operation_time",
        "operator_name",
        "operator_contact",
    ),
)
DELAYS = Feed("delays", "delay", ("delay_code", "description"))
FEEDS = (PASSENGERS, FLIGHTS, OPERATIONS, DELAYS)

# Tickets provide the travel date for bookings. They arrive only as records and are not loaded into the warehouse.
TICKETS = Feed("tickets", "ticket", (*BOOKING_KEY, "scheduled_departure"))

REJECTED_RECORDS = Table(
    "rejected_csv_records",
    text("feed")
    | FILE_POSITION_COLUMNS
    | {"reason": "string", "field_count": "int", "record_text": "string"},
)
PASSENGERS_QUARANTINE = Table("passengers_quarantine", PASSENGERS.received.columns)

_LINEAGE_COLUMNS = {"record_id": "bigint", "load_nbr": "int"}
_SCHEDULE_COLUMNS = {
    "scheduled_departure": "timestamp_ntz",
    "scheduled_arrival": "timestamp_ntz",
}

PASSENGERS_TYPED = Table(
    "passengers_typed",
    INGESTION_COLUMNS
    | text(
        *(
            "total_fare" if name == "total_fare_amount" else name
            for name in PASSENGERS.fields
        )
    )
    | {
        "dob": "date",
        "total_fare": "double",
        "reward_points": "bigint",
        "luggage_weight": "double",
    }
    | dict.fromkeys(FEEDBACK_COLUMNS.values(), "int"),
)
FLIGHTS_TYPED = Table(
    "flights_typed",
    _LINEAGE_COLUMNS
    | text(*FLIGHTS.fields)
    | _SCHEDULE_COLUMNS
    | {"travel_duration_hours": "double"},
)
OPERATIONS_TYPED = Table(
    "operations_typed", _LINEAGE_COLUMNS | text(*OPERATIONS.fields)
)
DELAYS_TYPED = Table("delays_typed", _LINEAGE_COLUMNS | text(*DELAYS.fields))
TYPED_TABLES = dict(
    zip(FEEDS, (PASSENGERS_TYPED, FLIGHTS_TYPED, OPERATIONS_TYPED, DELAYS_TYPED))
)

DIM_PASSENGER = Table(
    "dim_passenger",
    {"passenger_sk": "bigint"}
    | text("first_name_txt", "last_name_txt", "gender_txt")
    | {"dob": "date", "reward_points": "bigint"}
    | AUDIT_COLUMNS
    | text("filename_txt"),
    lineage={"record_id": "bigint"},
)
DIM_FLIGHT = Table(
    "dim_flight",
    text(
        "flight_id_txt",
        "airline_txt",
        "source_airport_code_txt",
        "destination_airport_code_txt",
    )
    | text("status_txt", "delay_code_txt", "description_txt")
    | _SCHEDULE_COLUMNS
    | {"travel_duration_hours_dc": "double", "date": "date"}
    | AUDIT_COLUMNS
    | text("filename_txt"),
)
DIM_OPERATIONS = Table(
    "dim_operations",
    text("operation_id_txt", "flight_id_txt", "airport_code_txt", "operation_type_txt")
    | text("operation_time", "operator_contact_txt", "operator_name_txt")
    | AUDIT_COLUMNS
    | text("filename_txt"),
)
DIM_DATE = Table(
    "dim_date",
    {"date_key": "int", "date": "date"}
    | dict.fromkeys(
        ("year", "quarter", "month", "day", "iso_week", "iso_weekday"), "int"
    )
    | {"is_weekend": "boolean"},
)

# Fact table score column for each aspect. Note that the `other_services` column name is singular.
FACT_SCORE_COLUMNS = {
    aspect: f"{column}_nbr" for aspect, column in FEEDBACK_COLUMNS.items()
} | {"other_services": "other_service_feedback_nbr"}
FACT = Table(
    "fact",
    {"flight_id": "string", "passenger_sk": "bigint"}
    | text(
        "passenger_type_txt",
        "luggage_status_txt",
        "travel_class_txt",
        "meal_preference_txt",
    )
    | dict.fromkeys(FACT_SCORE_COLUMNS.values(), "int")
    | {
        "payment_method_txt": "string",
        "total_fare_amount": "double",
        "luggage_weight": "double",
    }
    | AUDIT_COLUMNS,
    key=("booking_record_id", "passenger_sk"),
    order=("passenger_sk",),
    lineage={"booking_record_id": "bigint", "queue": "bigint"},
)
FACT_WITHOUT_POINTS = replace(FACT, name="fact_without_points")
