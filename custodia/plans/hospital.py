"""The hospital data model: tables, declared keys and foreign keys, and the protection policy.

The operators know nothing about hospitals; this module is the example specification
that the jobs in `custodia.plans` bind them to.
"""

from __future__ import annotations

from custodia.operators.quality import ForeignKey, TableRule

# The eleven clinical tables, in the order the checks and loads visit them.
CLINICAL_TABLES = (
    "departments", "doctors", "nurses", "rooms", "beds", "equipment",
    "patients", "admissions", "appointments", "medical_history", "notifications",
)
# The clinical tables plus the orchestration log.
ALL_TABLES = CLINICAL_TABLES + ("run_events",)


def _to(parent: str, key: str, *columns: str) -> tuple[ForeignKey, ...]:
    return tuple(ForeignKey(c, parent, key) for c in columns)


# Primary key (first column) and foreign keys of every clinical table.
HOSPITAL_RULES = {
    "departments": TableRule(("department_id",)),
    "doctors": TableRule(("doctor_id",), _to("departments", "department_id", "department_id")),
    "nurses": TableRule(("nurse_id",), _to("departments", "department_id", "department_id")),
    "rooms": TableRule(("room_id",), _to("departments", "department_id", "department_id")),
    "beds": TableRule(("bed_id",), _to("rooms", "room_id", "room_id")),
    "equipment": TableRule(("equipment_id",), _to("departments", "department_id", "department_id")),
    "patients": TableRule(("patient_id",), _to("departments", "department_id", "department_id")),
    "admissions": TableRule(
        ("admission_id",),
        _to("patients", "patient_id", "patient_id") + _to("rooms", "room_id", "room_id") + _to("beds", "bed_id", "bed_id"),
    ),
    "appointments": TableRule(
        ("appointment_id",), _to("patients", "patient_id", "patient_id") + _to("doctors", "doctor_id", "doctor_id")
    ),
    "medical_history": TableRule(
        ("history_id",),
        _to("patients", "patient_id", "patient_id") + _to("appointments", "appointment_id", "appointment_id"),
    ),
    "notifications": TableRule(("notification_id",), _to("appointments", "appointment_id", "appointment_id")),
}

# The checks that these rules give, in the order of the dashboard's columns.
METRICS = (
    "completeness", "uniqueness", "fk_department_id", "fk_room_id",
    "fk_patient_id", "fk_doctor_id", "fk_bed_id", "fk_appointment_id",
)

# Protection policy by exact column name, shared by all tables.
MASKED_COLUMNS = (
    "first_name", "last_name", "phone", "street", "city", "state", "postal_code", "salary",
    "nurse_first_name", "nurse_last_name", "notes", "total_cost",
)
ENCRYPTED_COLUMNS = ("national_id", "insurance_number", "diagnosis", "hypertension", "diabetes", "handicap", "dialysis")

# Roles allowed to see decrypted data, and the example user directory.
REVEAL_ROLES = ("doctor",)
USER_ROLES = {"admin": "admin", "doctor": "doctor", "analyst": "analyst"}

# Seconds that each stage of the pipeline may take.
STAGE_LIMITS = {"profiling": 600, "security": 600, "quality": 1800, "dwh": 1800, "powerbi": 60}
