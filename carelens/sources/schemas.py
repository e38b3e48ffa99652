"""Declared schemas of the six raw program feeds.

Schemas are declared rather than inferred: inference would turn ZIP codes such as ``02101`` into
integers and NPI numbers into numbers. Every column is nullable; constraints are checked by the
data-quality operators, not by the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS_DDL = {
    "raw_employers": (
        "employer_id STRING, employer_name STRING, industry STRING, employee_count BIGINT, "
        "state STRING, contract_start_date DATE"
    ),
    "raw_members": (
        "member_id STRING, employer_id STRING, first_name STRING, last_name STRING, "
        "date_of_birth DATE, gender STRING, state STRING, zip_code STRING, email STRING, "
        "phone STRING, high_risk_flag BOOLEAN, created_at DATE"
    ),
    "raw_enrollments": (
        "enrollment_id STRING, member_id STRING, employer_id STRING, enrollment_date DATE, "
        "enrollment_channel STRING, status STRING, consent_given BOOLEAN"
    ),
    "raw_providers": (
        "provider_id STRING, provider_name STRING, specialty STRING, state STRING, "
        "npi_number STRING"
    ),
    "raw_screenings": (
        "screening_id STRING, member_id STRING, employer_id STRING, provider_id STRING, "
        "screening_type STRING, screening_date DATE, result STRING, result_date DATE, "
        "follow_up_needed BOOLEAN, follow_up_completed BOOLEAN, cost BIGINT, "
        "ingested_at TIMESTAMP"
    ),
    "raw_followup_predictions": (
        "screening_id STRING, predicted_completion_probability DOUBLE, model_version STRING, "
        "scored_at TIMESTAMP"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS_DDL)

# Medical claims come from the insurers, not with the program's own six feeds.
CLAIMS_DDL = (
    "claim_id BIGINT, member_id STRING, provider_id STRING, claim_date DATE, service_date DATE, "
    "procedure_code STRING, procedure_description STRING, diagnosis_code STRING, "
    "claim_amount BIGINT, paid_amount BIGINT, claim_status STRING"
)

_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def raw_schema(table: str) -> T.StructType:
    """The declared ``StructType`` of a raw table; every field is nullable."""
    fields = []
    for column in {**RAW_SCHEMAS_DDL, "raw_claims": CLAIMS_DDL}[table].split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Documented value lists of the categorical raw columns, in their documented order.
GENDERS = ("M", "F", "Other")
ENROLLMENT_CHANNELS = ("Email", "Portal", "Phone", "HR Event")
ENROLLMENT_STATUSES = ("Active", "Completed", "Inactive")
SCREENING_TYPES = (
    "Mammogram",
    "Colonoscopy",
    "Prostate Screening",
    "Cervical Screening",
    "General Health Screening",
)
RESULTS = ("Normal", "Abnormal - Benign", "Cancer Detected")
SPECIALTIES = ("Radiology", "Oncology", "Primary Care", "Gastroenterology", "Pathology")
