"""Explicit schemas of the input feeds and of the snapshot outputs.

Inputs are read with these schemas (never inferred), and
:func:`nodepulse.sources.tables.read_table` fails when a file disagrees.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

L, D, S, I, B = LongType(), DoubleType(), StringType(), IntegerType(), BooleanType()
NTZ, TZ, DATE = TimestampNTZType(), TimestampType(), DateType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RESPONSE_MEASURES = ("min_response_time", "max_response_time", "avg_response_time", "percent_loss", "availability")
CPU_MEASURES = (
    "min_load", "max_load", "avg_load", "total_memory",
    "min_memory_used", "max_memory_used", "avg_memory_used", "percent_memory_used",
)
TRAFFIC_MEASURE_SUFFIXES = (
    "avg_bps", "min_bps", "max_bps", "total_bytes", "total_pkts",
    "avg_unicast_pkts", "min_unicast_pkts", "max_unicast_pkts",
    "avg_multicast_pkts", "min_multicast_pkts", "max_multicast_pkts",
)
TRAFFIC_MEASURES = tuple(f"in_{s}" for s in TRAFFIC_MEASURE_SUFFIXES) + tuple(
    f"out_{s}" for s in TRAFFIC_MEASURE_SUFFIXES
)
ERROR_MEASURES = ("in_discards", "in_errors", "out_discards", "out_errors", "late_collisions", "crc_align_errors")
LEAD_DIGIT_COLUMNS = (
    "status", "celular_contacto", "num_alt_contacto", "cp",
    "telefono_entrega_sim_1", "telefono_entrega_sim_2",
    "portabilidad_dn_actual", "portabilidad_dn_temporal",
    "portabilidad_nip_portabilidad", "num_nomina",
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "node_props": _struct(("node_id", L), ("tenant", S), ("city", S)),
    "node_catalog": _struct(("node_id", L), ("node_name", S), ("registered_at", NTZ)),
    "iface_catalog": _struct(("interface_id", L), ("node_id", L), ("if_name", S), ("speed_bps", D)),
    "response_samples": _struct(("node_id", L), ("sampled_at", NTZ), *[(m, D) for m in RESPONSE_MEASURES], ("weight", D)),
    "cpu_samples": _struct(("node_id", L), ("sampled_at", NTZ), *[(m, D) for m in CPU_MEASURES], ("weight", D)),
    "traffic_samples": _struct(
        ("interface_id", L), ("node_id", L), ("sampled_at_utc", TZ), *[(m, D) for m in TRAFFIC_MEASURES], ("weight", D)
    ),
    "error_samples": _struct(
        ("node_id", L), ("sampled_at", NTZ), ("interface_id", L), *[(m, D) for m in ERROR_MEASURES], ("weight", D)
    ),
    "traffic_archive": _struct(
        ("interface_id", L), ("hour", NTZ), ("in_bytes", D), ("out_bytes", D), ("in_pkts", D), ("out_pkts", D),
        ("peak_in_bps", D), ("peak_out_bps", D), ("samples", L),
    ),
    "status_log": _struct(("node_id", L), ("status", L), ("changed_at", NTZ)),
    "help_desk": _struct(
        ("incident_number", S), ("submitter", S), ("responsible_party", S), ("assignee", S),
        ("description", S), ("resolution", S), ("status", I), ("priority", I), ("impact", I),
        ("fault_category", S), ("resolution_category", S), ("submit_date", L), ("closed_date", L),
        ("outage_minutes", D), ("attributable_minutes", D), ("reconciled_minutes", D), ("organization", S),
    ),
    "leads": _struct(
        ("id", L), ("full_name", S), ("email", S), ("address", S), ("comments", S),
        *[(c, S) for c in LEAD_DIGIT_COLUMNS], ("created_at", NTZ),
    ),
    "bp_records": _struct(("bp", S), ("full_name", S), ("branch", S), ("product", S), ("amount", S), ("review_date", S)),
    "bp_master": _struct(("customer_number", S), ("segment", S)),
}

# Output rows of the four snapshot jobs, in target column order.
NODE_HEALTH_COLUMNS = (
    ("node_id", L), ("sampled_at", NTZ), ("cpu_sampled_at", NTZ),
    ("min_response_time", L), ("max_response_time", L), ("avg_response_time", L), ("percent_loss", L),
    ("availability", D), ("min_load", L), ("max_load", L), ("avg_load", L), ("total_memory", L),
    ("min_memory_used", D), ("max_memory_used", D), ("avg_memory_used", D), ("percent_memory_used", D),
    ("weight", D), ("is_filled", B), ("ingested_at", NTZ),
)
CPU_COLUMNS = (
    ("node_id", L), ("sampled_at", NTZ), ("min_load", L), ("max_load", L), ("avg_load", L), ("total_memory", L),
    ("min_memory_used", D), ("max_memory_used", D), ("avg_memory_used", D), ("percent_memory_used", D),
    ("weight", D), ("is_filled", B), ("ingested_at", NTZ),
)
TRAFFIC_COLUMNS = (
    ("interface_id", L), ("sampled_at", NTZ), ("node_id", L), *[(m, D) for m in TRAFFIC_MEASURES],
    ("weight", D), ("is_filled", B), ("ingested_at", NTZ),
)
ERROR_COLUMNS = (
    ("node_id", L), ("sampled_at", NTZ), ("interface_id", L), *[(m, D) for m in ERROR_MEASURES],
    ("weight", D), ("is_filled", B), ("ingested_at", NTZ),
)
STATUS_COLUMNS = (("node_id", L), ("status", L), ("changed_at", NTZ))

TICKET_COLUMNS = (
    ("reported_by", S), ("report_number", S), ("provider_report_number", S), ("responsible_party", S),
    ("assignee", S), ("detail", S), ("activity", S), ("created_at", NTZ), ("status", I), ("priority", I),
    ("severity", I), ("fault_category", S), ("has_outage", I), ("is_attributable", I), ("status_id", I),
    ("fault_type_id", I), ("request_type_id", I), ("ticket_type_id", I), ("criticality_id", I),
    ("site_id", L), ("started_at", S), ("ended_at", S), ("duration_hours", D),
    ("outage_minutes", L), ("attributable_minutes", L), ("reconciled_minutes", L),
)


def as_struct(columns) -> StructType:
    """StructType of a column list such as :data:`NODE_HEALTH_COLUMNS`."""
    return _struct(*columns)

# The customer review file once typed, and the records set aside from it.
REVIEW_COLUMNS = (
    ("bp", S), ("full_name", S), ("branch", S), ("product", S), ("amount", D), ("review_date", DATE), ("in_master", B),
)
REJECTED_REVIEW_COLUMNS = (*[(name, S) for name, _ in REVIEW_COLUMNS[:6]], ("record", S), ("reason", S))
