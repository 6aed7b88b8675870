"""Schemas for meter readings and all input datasets."""

READING_COLUMNS = ("meter_id", "building", "consumption_kwh", "reading_ts")

# The timestamp comes first because Spark sorts on a prefix of the leading key, and meter IDs often share a prefix.
READING_KEY = ("reading_ts", "meter_id")

EMBEDDING_SIZE = 384

READING_SCHEMA = (
    "meter_id string, building string, consumption_kwh double, reading_ts timestamp"
)
LANDED_READING_SCHEMA = (
    f"seq bigint, batch_id bigint, {READING_SCHEMA}, ingested_at timestamp"
)
CORRECTION_SCHEMA = f"seq bigint, issued_at timestamp, {READING_SCHEMA}"
FEED_RECORD_SCHEMA = "seq bigint, received_at timestamp, payload string"
MESSAGE_SCHEMA = "seq bigint, msg_key binary, msg_value binary, broker_ts timestamp"
DOCUMENT_SCHEMA = "doc_id bigint, file_path string, loaded_at timestamp, body string"
STORED_CHUNK_SCHEMA = "chunk_id bigint, source_path string, page int, chunk_text string, embedding array<float>"
QUESTION_SCHEMA = "query_id bigint, question string, embedding array<float>"
RETRIEVER_HIT_SCHEMA = (
    "search_id bigint, query_id bigint, retriever_no int, hit_rank int, chunk_id bigint"
)
RELEVANCE_LABEL_SCHEMA = "query_id bigint, chunk_id bigint, grade int"
LINEAGE_EVENT_SCHEMA = "run_id string, event_type string, event_time timestamp, job_namespace string, job_name string, producer string"

DATASET_SCHEMAS = {
    "meter_readings": LANDED_READING_SCHEMA,
    "reading_feed": FEED_RECORD_SCHEMA,
    "reading_messages": MESSAGE_SCHEMA,
    "reading_corrections": CORRECTION_SCHEMA,
    "guide_docs": DOCUMENT_SCHEMA,
    "stored_chunks": STORED_CHUNK_SCHEMA,
    "user_questions": QUESTION_SCHEMA,
    "retriever_hits": RETRIEVER_HIT_SCHEMA,
    "relevance_labels": RELEVANCE_LABEL_SCHEMA,
    "lineage_events": LINEAGE_EVENT_SCHEMA,
}
