"""Declared table layouts and the clinical domain registry.

Every table of the common clinical data model that the library reads is
declared here with the Spark SQL type of each column.  Tables are cast to
these types when they are loaded, so that the rest of the library can rely on
them whatever the storage (Parquet, a catalog table or a JDBC database).

The domain registry describes the six clinical record tables.  They share one
shape (``person_id``, ``<p>_concept_id``, ``<p>_source_concept_id``, a start
time, ``visit_occurrence_id`` ...), which is what lets one generic operator
handle all six.
"""

from __future__ import annotations

from dataclasses import dataclass

# Column name -> Spark SQL type, in the order the columns are selected.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "concept": [
        ("concept_id", "bigint"),
        ("concept_name", "string"),
        ("domain_id", "string"),
        ("vocabulary_id", "string"),
        ("concept_class_id", "string"),
        ("standard_concept", "string"),
        ("concept_code", "string"),
        ("valid_start_date", "date"),
        ("valid_end_date", "date"),
        ("invalid_reason", "string"),
    ],
    "concept_relationship": [
        ("concept_id_1", "bigint"),
        ("concept_id_2", "bigint"),
        ("relationship_id", "string"),
        ("valid_start_date", "date"),
        ("valid_end_date", "date"),
        ("invalid_reason", "string"),
    ],
    "concept_ancestor": [
        ("ancestor_concept_id", "bigint"),
        ("descendant_concept_id", "bigint"),
        ("min_levels_of_separation", "int"),
        ("max_levels_of_separation", "int"),
    ],
    "person": [
        ("person_id", "bigint"),
        ("gender_concept_id", "bigint"),
        ("year_of_birth", "int"),
        ("month_of_birth", "int"),
        ("day_of_birth", "int"),
        ("birth_datetime", "timestamp_ntz"),
        ("race_concept_id", "bigint"),
        ("ethnicity_concept_id", "bigint"),
        ("person_source_value", "string"),
        ("gender_source_value", "string"),
    ],
    "death": [
        ("person_id", "bigint"),
        ("death_date", "date"),
        ("death_datetime", "timestamp_ntz"),
        ("death_type_concept_id", "bigint"),
        ("cause_concept_id", "bigint"),
    ],
    "visit_occurrence": [
        ("visit_occurrence_id", "bigint"),
        ("person_id", "bigint"),
        ("visit_concept_id", "bigint"),
        ("visit_start_datetime", "timestamp_ntz"),
        ("visit_end_datetime", "timestamp_ntz"),
        ("visit_type_concept_id", "bigint"),
        ("visit_source_value", "string"),
        ("visit_source_concept_id", "bigint"),
        ("admitting_source_concept_id", "bigint"),
        ("discharge_to_concept_id", "bigint"),
    ],
    "condition_occurrence": [
        ("condition_occurrence_id", "bigint"),
        ("person_id", "bigint"),
        ("condition_concept_id", "bigint"),
        ("condition_start_datetime", "timestamp_ntz"),
        ("condition_end_datetime", "timestamp_ntz"),
        ("condition_type_concept_id", "bigint"),
        ("condition_status_concept_id", "bigint"),
        ("visit_occurrence_id", "bigint"),
        ("condition_source_value", "string"),
        ("condition_source_concept_id", "bigint"),
    ],
    "observation": [
        ("observation_id", "bigint"),
        ("person_id", "bigint"),
        ("observation_concept_id", "bigint"),
        ("observation_date", "date"),
        ("observation_datetime", "timestamp_ntz"),
        ("observation_type_concept_id", "bigint"),
        ("value_as_number", "double"),
        ("value_as_string", "string"),
        ("value_as_concept_id", "bigint"),
        ("unit_source_value", "string"),
        ("visit_occurrence_id", "bigint"),
        ("observation_source_value", "string"),
        ("observation_source_concept_id", "bigint"),
    ],
    "measurement": [
        ("measurement_id", "bigint"),
        ("person_id", "bigint"),
        ("measurement_concept_id", "bigint"),
        ("measurement_date", "date"),
        ("measurement_datetime", "timestamp_ntz"),
        ("measurement_type_concept_id", "bigint"),
        ("value_as_number", "double"),
        ("value_as_concept_id", "bigint"),
        ("unit_concept_id", "bigint"),
        ("range_low", "double"),
        ("range_high", "double"),
        ("visit_occurrence_id", "bigint"),
        ("measurement_source_value", "string"),
        ("measurement_source_concept_id", "bigint"),
        ("unit_source_value", "string"),
    ],
    "drug_exposure": [
        ("drug_exposure_id", "bigint"),
        ("person_id", "bigint"),
        ("drug_concept_id", "bigint"),
        ("drug_exposure_start_datetime", "timestamp_ntz"),
        ("drug_exposure_end_datetime", "timestamp_ntz"),
        ("drug_type_concept_id", "bigint"),
        ("stop_reason", "string"),
        ("refills", "int"),
        ("quantity", "double"),
        ("days_supply", "int"),
        ("sig", "string"),
        ("route_concept_id", "bigint"),
        ("route_source_value", "string"),
        ("dose_unit_source_value", "string"),
        ("visit_occurrence_id", "bigint"),
        ("drug_source_value", "string"),
        ("drug_source_concept_id", "bigint"),
    ],
    "device_exposure": [
        ("device_exposure_id", "bigint"),
        ("person_id", "bigint"),
        ("device_concept_id", "bigint"),
        ("device_exposure_start_datetime", "timestamp_ntz"),
        ("device_exposure_end_datetime", "timestamp_ntz"),
        ("device_type_concept_id", "bigint"),
        ("visit_occurrence_id", "bigint"),
        ("device_source_value", "string"),
        ("device_source_concept_id", "bigint"),
    ],
    "procedure_occurrence": [
        ("procedure_occurrence_id", "bigint"),
        ("person_id", "bigint"),
        ("procedure_concept_id", "bigint"),
        ("procedure_datetime", "timestamp_ntz"),
        ("procedure_type_concept_id", "bigint"),
        ("quantity", "int"),
        ("visit_occurrence_id", "bigint"),
        ("procedure_source_value", "string"),
        ("procedure_source_concept_id", "bigint"),
    ],
}

# The twelve tables every job expects, in the order they are reported.
REQUIRED_TABLES: list[str] = [
    "concept",
    "concept_relationship",
    "concept_ancestor",
    "person",
    "death",
    "visit_occurrence",
    "condition_occurrence",
    "observation",
    "measurement",
    "drug_exposure",
    "device_exposure",
    "procedure_occurrence",
]

# The identifying column(s) of each table, used by the key checks.
TABLE_KEYS: dict[str, list[str]] = {
    "concept": ["concept_id"],
    "concept_relationship": ["concept_id_1", "concept_id_2"],
    "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
    "person": ["person_id"],
    "death": ["person_id"],
    "visit_occurrence": ["visit_occurrence_id"],
    "condition_occurrence": ["condition_occurrence_id"],
    "observation": ["observation_id"],
    "measurement": ["measurement_id"],
    "drug_exposure": ["drug_exposure_id"],
    "device_exposure": ["device_exposure_id"],
    "procedure_occurrence": ["procedure_occurrence_id"],
}


def ddl(table: str) -> str:
    """The Spark DDL schema string of a declared table."""
    return ", ".join(f"{name} {kind}" for name, kind in TABLE_COLUMNS[table])


@dataclass(frozen=True)
class Domain:
    """One clinical domain and the record table that holds it.

    ``standard_vocabularies`` are matched as substrings of ``vocabulary_id``
    (so 'RxNorm' admits 'RxNorm Extension').  ``decode_by_contains`` says
    whether the decoding dictionary of the domain keeps concepts whose
    ``domain_id`` contains the domain name (composite domains such as
    'Condition/Device') or only those equal to it.
    """

    name: str
    table: str
    prefix: str
    record_id: str
    start_column: str
    date_fallback: str | None
    standard_vocabularies: tuple[str, ...]
    decode_by_contains: bool
    result_prefix: str

    @property
    def concept_column(self) -> str:
        return f"{self.prefix}_concept_id"

    @property
    def source_concept_column(self) -> str:
        return f"{self.prefix}_source_concept_id"

    @property
    def source_value_column(self) -> str:
        return f"{self.prefix}_source_value"

    @property
    def type_column(self) -> str:
        return f"{self.prefix}_type_concept_id"


# Standard vocabularies per clinical domain, as used by mapped searches:
# Condition SNOMED; Observation SNOMED, CPT4, LOINC, HCPCS; Measurement LOINC,
# SNOMED, CPT4; Drug RxNorm, CPT4, NDC; Device SNOMED, HCPCS; Procedure SNOMED,
# CPT4, HCPCS.
DOMAINS: list[Domain] = [
    Domain("Condition", "condition_occurrence", "condition", "condition_occurrence_id",
           "condition_start_datetime", None, ("SNOMED",), True, "condition"),
    Domain("Observation", "observation", "observation", "observation_id",
           "observation_datetime", "observation_date", ("SNOMED", "CPT4", "LOINC", "HCPCS"),
           False, "observation"),
    Domain("Measurement", "measurement", "measurement", "measurement_id",
           "measurement_datetime", "measurement_date", ("LOINC", "SNOMED", "CPT4"),
           False, "measurement"),
    Domain("Drug", "drug_exposure", "drug", "drug_exposure_id",
           "drug_exposure_start_datetime", None, ("RxNorm", "CPT4", "NDC"), False, "medication"),
    Domain("Device", "device_exposure", "device", "device_exposure_id",
           "device_exposure_start_datetime", None, ("SNOMED", "HCPCS"), True, "device"),
    Domain("Procedure", "procedure_occurrence", "procedure", "procedure_occurrence_id",
           "procedure_datetime", None, ("SNOMED", "CPT4", "HCPCS"), False, "procedure"),
]

DOMAIN_BY_NAME: dict[str, Domain] = {d.name: d for d in DOMAINS}
CLINICAL_DOMAIN_NAMES: list[str] = [d.name for d in DOMAINS]
