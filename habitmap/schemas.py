"""Column names and schemas of the login tables."""

COUNT_MEASURES = (
    "desk_logins",
    "remote_logins",
    "app_logins",
    "admin_logins",
    "failed_logins",
    "hosts_reached",
    "lockouts",
)
MEASURES = (*COUNT_MEASURES, "session_minutes", "idle_minutes", "download_mb")

# A day vector holds the minutes logged in during each two-hour slot from midnight.
DAY_SLOTS = 12

TYPED_MEASURES = ", ".join(
    f"{name} {'bigint' if name in COUNT_MEASURES else 'double'}" for name in MEASURES
)
DOUBLE_MEASURES = ", ".join(f"{name} double" for name in MEASURES)

ACTIVITY_SCHEMA = f"record_id bigint, account_id bigint, workstation string, login_date date, {TYPED_MEASURES}"
ARRIVAL_SCHEMA = f"delivery_id bigint, {ACTIVITY_SCHEMA}, sent_at timestamp"
VECTOR_SCHEMA = (
    "vector_id bigint, account_id bigint, login_date date, features array<double>"
)
FEED_SCHEMA = f"{VECTOR_SCHEMA}, sent_at timestamp"
CELL_SCHEMA = (
    "row_key binary, qualifier binary, cell_value binary, written_at timestamp"
)

TABLE_SCHEMAS = {
    "accounts": "account_id bigint, account_name string, department string",
    "cluster_cells": CELL_SCHEMA,
    "day_vectors": VECTOR_SCHEMA,
    "given_centers": "center_id bigint, center_set string, center array<double>",
    "login_activity": ACTIVITY_SCHEMA,
    "login_arrivals": ARRIVAL_SCHEMA,
    "login_cells": CELL_SCHEMA,
    "login_csv_lines": "file_name string, line_no bigint, line string",
    "vector_feed": FEED_SCHEMA,
}
