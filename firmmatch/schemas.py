"""Pinned schemas of every input table; nothing is inferred from values."""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, L, T = StringType(), LongType(), TimestampType()

LIST_COLUMNS = (
    "company_name",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state",
    "zip",
    "website",
    "primary_phone_number",
)

MASTER_COLUMNS = (
    "company_id",
    "company_name",
    "address",
    "city",
    "state",
    "zip",
    "phone_number",
    "website",
    "primary_contact",
)

DIMENSION_COLUMNS = MASTER_COLUMNS + ("source", "source_record_key")

CRM_COMPANY = _schema(("company_id", L), *[(c, S) for c in MASTER_COLUMNS[1:]])
LIST_ROW = _schema(*[(c, S) for c in LIST_COLUMNS])
INCOMING_LIST = _schema(("source_file", S), ("row_num", L), *[(c, S) for c in LIST_COLUMNS])
LIST_FILES = _schema(("source_file", S), ("file_name", S), ("header", S), ("byte_size", L), ("arrived_at", T))
LOAD_LEDGER = _schema(("source_file", S), ("load_seq", L), ("loaded_at", T))
COMPANY_ALIAS = _schema(("alias", S), ("canonical_name", S))
COMPANY_SNAPSHOT = _schema(
    ("company_id", L), *[(c, S) for c in DIMENSION_COLUMNS[1:]], ("run_timestamp", T)
)
BUILD_AUDIT = _schema(("model_name", S), ("row_count", L), ("invocation_id", S), ("loaded_at", T))
RUN_HISTORY = _schema(
    ("run_id", L),
    ("run_at", T),
    ("action", S),
    ("source_file", S),
    ("checks_passed", L),
    ("checks_failed", L),
    ("companies_added", L),
    ("companies_total", L),
)
DELIVERED_LINE = _schema(("line_id", L), ("source_file", S), ("line", S))
RECORD_VERDICT = _schema(
    ("record_key", S), ("source_file", S), ("status", S), ("matched_id", S), ("matched_name", S), ("run_timestamp", T)
)

TABLE_SCHEMAS = {
    "crm_company": CRM_COMPANY,
    "incoming_list": INCOMING_LIST,
    "list_files": LIST_FILES,
    "load_ledger": LOAD_LEDGER,
    "company_alias": COMPANY_ALIAS,
    "company_snapshot": COMPANY_SNAPSHOT,
    "build_audit": BUILD_AUDIT,
    "run_history": RUN_HISTORY,
    "delivered_line": DELIVERED_LINE,
    "record_verdict": RECORD_VERDICT,
}
