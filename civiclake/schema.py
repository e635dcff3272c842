"""Schemas for event records and related tables. An event record has nine string fields describing one event request."""

# Field names in record order, mapped to their column headers in Arabic exports.
ARABIC_HEADERS = {
    "entity": "اسم الجهة الحكومية",
    "event_type": "نوع الفعالية",
    "title": "عنوان الفعالية",
    "start_date": "تاريخ بداية الفعالية",
    "end_date": "تاريخ نهاية الفعالية",
    "venue_type": "نوع الموقع",
    "venue": "موقع الفعالية",
    "city": "المدينة",
    "request_id": "رقم الطلب",
}

FIELDS = tuple(ARABIC_HEADERS)
DATE_FIELDS = ("start_date", "end_date")
EVENT_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

SILVER_COLUMNS = (*FIELDS, "duration_days")
SILVER_SCHEMA = ", ".join(
    [
        *(f"{name} {'date' if name in DATE_FIELDS else 'string'}" for name in FIELDS),
        "duration_days int",
    ]
)

KEY = "request_id"

# Fields that a change request may update on an existing event.
UPDATABLE_FIELDS = ("venue", "city")

# Matches a request id such as GOV-2026-0040. The flags allow Unicode digits and one trailing line feed.
REQUEST_ID_PATTERN = r"(?Ud)^GOV-\d{4}-\d{4}$"

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload string"

RUN_LOG_SCHEMA = (
    "event_time timestamp, event_type string, run struct<run_id: string>, "
    "job struct<namespace: string, name: string>, producer string"
)

# Input table schemas for the built-in queries.
TABLE_SCHEMAS = {
    "event_records": f"row_no bigint, delivery_id bigint, {EVENT_SCHEMA}",
    "reviewed_records": f"row_no bigint, {EVENT_SCHEMA}",
    "event_updates": f"update_no bigint, batch_id bigint, {EVENT_SCHEMA}",
    "export_files": "file_id bigint, file_name string, content string",
    "event_messages": MESSAGE_SCHEMA,
    "questions": "question_id bigint, question string",
    "question_log": "log_id bigint, question string",
    "judgments": "log_id bigint, request_id string, relevant int",
    "token_vectors": "token string, weights array<float>",
    "run_log": RUN_LOG_SCHEMA,
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
