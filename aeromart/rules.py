"""Business constants shared by loads and reports."""

# Seat capacity per departure for each cabin. Any other travel class has zero capacity.
CABIN_SEATS = {"Economy": 200, "First Class": 120, "Business": 80}

# Mapping of feedback labels to numeric scores.
FEEDBACK_SCALE = {"Poor": 1, "Average": 2, "Good": 3, "Excellent": 4}

# Aspects rated in the passenger survey. Each rating is stored in the column `<aspect>_feedback`.
ASPECTS = (
    "service_quality",
    "cleanliness",
    "timeliness",
    "overall_experience",
    "meal",
    "gate_location",
    "other_services",
    "before_boarding_services",
)
SERVICE_ASPECTS = tuple(aspect for aspect in ASPECTS if aspect != "overall_experience")
FEEDBACK_COLUMNS = {aspect: f"{aspect}_feedback" for aspect in ASPECTS}
OVERALL_SCORE_COLUMN = FEEDBACK_COLUMNS["overall_experience"]

# The feeds have no passenger id, so name and birth date form the natural key of a traveller.
TRAVELLER_KEY = ("first_name", "last_name", "dob")
BOOKING_KEY = (*TRAVELLER_KEY, "flight_id")
DEPARTURE_KEY = ("flight_id", "scheduled_departure")
ROUTE_KEY = ("source_airport_code", "destination_airport_code")

# Alternative join keys from bookings to the passenger dimension.
LOOKUP_KEY_WITH_POINTS = (*TRAVELLER_KEY, "reward_points")
LOOKUP_KEY_WITHOUT_POINTS = TRAVELLER_KEY

# Fact rows that share these values count towards the same seat capacity limit.
CAPACITY_GROUP = ("flight_id", "travel_class", "dob")

# Flight statuses used in reports.
ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"
DIVERTED = "Diverted"
DISRUPTED_STATUSES = (DELAYED, CANCELLED)

# The delay code for a late inbound aircraft, and the sentinel that source systems use for an unknown birth date.
LATE_INBOUND_CODE = "D02"
UNKNOWN_DOB = "1900-01-01"

# The `filename_txt` audit value of each dimension.
PASSENGER_SOURCE = "Passengers_data"
FLIGHT_SOURCE = "flight_data, delay_reasons_data"
OPERATION_SOURCE = "Operations_data"
