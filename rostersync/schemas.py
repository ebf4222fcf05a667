"""Declared schemas of the landed and stored tables and of the job outputs."""

LISTING_RESPONSES = (
    "batch_id bigint, schedule_type string, year int, month int, status int, "
    "fetched_at timestamp, body string"
)
DETAIL_RESPONSES = (
    "batch_id bigint, schedule_type string, reference_code string, status int, "
    "fetched_at timestamp, body string"
)
SHOWS = "schedule_id bigint, reference_code string, title string, show_date timestamp, event_type string"
SHOW_MEMBERS = "schedule_id bigint, member_id bigint"
MEMBERS = "member_id bigint, name string, member_type string"
EVENT_REVIEWS = "event_id bigint, reviewed_at timestamp, held_in_theater boolean, note string"
DELIVERY_ATTEMPTS = "batch_id bigint, message_no bigint, attempted_at timestamp, status int"

TABLES = {
    "listing_responses": LISTING_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "shows": SHOWS,
    "show_members": SHOW_MEMBERS,
    "members": MEMBERS,
    "event_reviews": EVENT_REVIEWS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
}

ROSTER = "array<struct<member_id:bigint,name:string,type:string>>"

# A record's place in processing order: the listing response it came from (its segment)
# and its 0-based position in that listing.
SEGMENT = ["batch_id", "year", "month", "type_rank"]
RECORD_KEY = SEGMENT + ["position"]
REQUEST_KEY = ["batch_id", "schedule_type", "reference_code"]
