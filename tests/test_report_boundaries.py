"""Boundary tests for reports, with hand-computed cases at and just past each threshold. All records are synthetic."""

from aeromart.jobs import flight_reports, ground_reports, live, passenger_reports
from tests.comparing import collect_column
from tests.made_up import write_feeds


def at(time: str) -> str:
    return f"05-03-2024 {time}"


def make_operations(*times: str) -> list[dict]:
    return [
        {"operation_id": time, "operator_name": "Kim", "operation_time": at(time)}
        for time in times
    ]


def test_knock_on_delay_matches_arrival_0_to_180_minutes_earlier(spark, tmp_path):
    delayed_flight = {
        "status": "Delayed",
        "delay_code": "D02",
        "source_airport_code": "BBB",
        "scheduled_arrival": at("23:00"),
    }
    outbound = [
        delayed_flight | {"scheduled_departure": at(time)}
        for time in ("10:59", "11:00", "14:00", "14:01")
    ]
    folder = write_feeds(tmp_path, flights=[{"status": "Delayed"}, *outbound])
    assert collect_column(
        flight_reports.knock_on_delay_chains(spark, folder), "parent_record_id"
    ) == [None, None, 1, 1, None]


def test_disrupted_flight_matches_operations_0_to_180_minutes_earlier(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        flights=[{"status": "Cancelled"}],
        operations=make_operations("5:59", "6:00", "9:00", "9:01"),
    )
    assert collect_column(
        live.stream_disrupted_flight_operations(spark, folder), "operations"
    ) == [2]


def test_new_shift_starts_only_when_gap_exceeds_240_minutes(spark, tmp_path):
    folder = write_feeds(
        tmp_path, operations=make_operations("1:00", "5:00", "9:00", "13:01")
    )
    assert collect_column(
        ground_reports.operator_shifts(spark, folder), "operations", "shift_start"
    ) == [3, 1]


def test_operation_matches_departure_0_to_360_minutes_later(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        flights=[{}],
        operations=make_operations("2:59", "3:00", "9:00", "9:01"),
    )
    assert collect_column(
        ground_reports.match_operations_to_departures(spark, folder), "lead_minutes"
    ) == [None, 360, 0, None]


def test_tied_airlines_share_rank_and_next_rank_is_skipped(spark, tmp_path):
    ratings = [("A", "Good"), ("B", "Excellent"), ("B", "Average"), ("C", "Poor")]
    bookings = [
        {"flight_id": code, "last_name": score, "overall_experience_feedback": score}
        for code, score in ratings
    ]
    folder = write_feeds(
        tmp_path,
        passengers=bookings,
        flights=[{"flight_id": code, "airline": code} for code in "ABC"],
    )
    assert collect_column(
        passenger_reports.airline_experience_ranking(spark, folder),
        "load_rank",
        "airline",
    ) == [1, 1, 3]


def test_complaint_combinations_require_at_least_one_percent_support(spark, tmp_path):
    feedback = [
        {"meal_feedback": "Poor"},
        {"meal_feedback": "Poor", "cleanliness_feedback": "Poor"},
        *[{}] * 198,
    ]
    folder = write_feeds(
        tmp_path,
        passengers=[
            values | {"last_name": str(i)} for i, values in enumerate(feedback)
        ],
    )
    result_df = passenger_reports.complaint_combinations(spark, folder).select(
        "complaints", "support"
    )
    assert dict(result_df.collect()) == {"meal": 0.01}
