-- Every declared completeness, uniqueness and foreign-key check of the hospital tables,
-- written independently in DuckDB SQL; used by the tests as the expected result of run_checks.
WITH raw AS (
    SELECT 'departments' AS tbl, 'completeness' AS metric, coalesce(sum((department_id IS NULL)::BIGINT + (department_name IS NULL)::BIGINT + (floor_number IS NULL)::BIGINT + (head_doctor_id IS NULL)::BIGINT + (budget IS NULL)::BIGINT), 0) AS e, count(*) * 5 AS t, 0.09999999999999998 AS lim FROM departments
    UNION ALL
    SELECT 'departments', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM departments GROUP BY department_id)
    UNION ALL
    SELECT 'doctors' AS tbl, 'completeness' AS metric, coalesce(sum((doctor_id IS NULL)::BIGINT + (first_name IS NULL)::BIGINT + (last_name IS NULL)::BIGINT + (phone IS NULL)::BIGINT + (specialization IS NULL)::BIGINT + (birth_date IS NULL)::BIGINT + (salary IS NULL)::BIGINT + (join_date IS NULL)::BIGINT + (department_id IS NULL)::BIGINT), 0) AS e, count(*) * 9 AS t, 0.09999999999999998 AS lim FROM doctors
    UNION ALL
    SELECT 'doctors', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM doctors GROUP BY doctor_id)
    UNION ALL
    SELECT 'doctors', 'fk_department_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM doctors c LEFT JOIN (SELECT DISTINCT CAST(department_id AS VARCHAR) AS k FROM departments) p ON CAST(c.department_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'nurses' AS tbl, 'completeness' AS metric, coalesce(sum((nurse_id IS NULL)::BIGINT + (name IS NULL)::BIGINT + (phone IS NULL)::BIGINT + (department_id IS NULL)::BIGINT), 0) AS e, count(*) * 4 AS t, 0.09999999999999998 AS lim FROM nurses
    UNION ALL
    SELECT 'nurses', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM nurses GROUP BY nurse_id)
    UNION ALL
    SELECT 'nurses', 'fk_department_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM nurses c LEFT JOIN (SELECT DISTINCT CAST(department_id AS VARCHAR) AS k FROM departments) p ON CAST(c.department_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'rooms' AS tbl, 'completeness' AS metric, coalesce(sum((room_id IS NULL)::BIGINT + (room_number IS NULL)::BIGINT + (type IS NULL)::BIGINT + (capacity IS NULL)::BIGINT + (status IS NULL)::BIGINT + (floor IS NULL)::BIGINT + (maintenance_date IS NULL)::BIGINT + (department_id IS NULL)::BIGINT), 0) AS e, count(*) * 8 AS t, 0.09999999999999998 AS lim FROM rooms
    UNION ALL
    SELECT 'rooms', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM rooms GROUP BY room_id)
    UNION ALL
    SELECT 'rooms', 'fk_department_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM rooms c LEFT JOIN (SELECT DISTINCT CAST(department_id AS VARCHAR) AS k FROM departments) p ON CAST(c.department_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'beds' AS tbl, 'completeness' AS metric, coalesce(sum((bed_id IS NULL)::BIGINT + (bed_number IS NULL)::BIGINT + (room_id IS NULL)::BIGINT), 0) AS e, count(*) * 3 AS t, 0.09999999999999998 AS lim FROM beds
    UNION ALL
    SELECT 'beds', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM beds GROUP BY bed_id)
    UNION ALL
    SELECT 'beds', 'fk_room_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM beds c LEFT JOIN (SELECT DISTINCT CAST(room_id AS VARCHAR) AS k FROM rooms) p ON CAST(c.room_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'equipment' AS tbl, 'completeness' AS metric, coalesce(sum((equipment_id IS NULL)::BIGINT + (name IS NULL)::BIGINT + (status IS NULL)::BIGINT + (department_id IS NULL)::BIGINT), 0) AS e, count(*) * 4 AS t, 0.09999999999999998 AS lim FROM equipment
    UNION ALL
    SELECT 'equipment', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM equipment GROUP BY equipment_id)
    UNION ALL
    SELECT 'equipment', 'fk_department_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM equipment c LEFT JOIN (SELECT DISTINCT CAST(department_id AS VARCHAR) AS k FROM departments) p ON CAST(c.department_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'patients' AS tbl, 'completeness' AS metric, coalesce(sum((patient_id IS NULL)::BIGINT + (first_name IS NULL)::BIGINT + (last_name IS NULL)::BIGINT + (date_of_birth IS NULL)::BIGINT + (gender IS NULL)::BIGINT + (phone IS NULL)::BIGINT + (address IS NULL)::BIGINT + (national_id IS NULL)::BIGINT + (insurance_number IS NULL)::BIGINT + (department_id IS NULL)::BIGINT), 0) AS e, count(*) * 10 AS t, 0.09999999999999998 AS lim FROM patients
    UNION ALL
    SELECT 'patients', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM patients GROUP BY patient_id)
    UNION ALL
    SELECT 'patients', 'fk_department_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM patients c LEFT JOIN (SELECT DISTINCT CAST(department_id AS VARCHAR) AS k FROM departments) p ON CAST(c.department_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'admissions' AS tbl, 'completeness' AS metric, coalesce(sum((admission_id IS NULL)::BIGINT + (admission_date IS NULL)::BIGINT + (discharge_date IS NULL)::BIGINT + (diagnosis IS NULL)::BIGINT + (total_cost IS NULL)::BIGINT + (patient_id IS NULL)::BIGINT + (room_id IS NULL)::BIGINT + (bed_id IS NULL)::BIGINT), 0) AS e, count(*) * 8 AS t, 0.09999999999999998 AS lim FROM admissions
    UNION ALL
    SELECT 'admissions', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM admissions GROUP BY admission_id)
    UNION ALL
    SELECT 'admissions', 'fk_patient_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM admissions c LEFT JOIN (SELECT DISTINCT CAST(patient_id AS VARCHAR) AS k FROM patients) p ON CAST(c.patient_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'admissions', 'fk_room_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM admissions c LEFT JOIN (SELECT DISTINCT CAST(room_id AS VARCHAR) AS k FROM rooms) p ON CAST(c.room_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'admissions', 'fk_bed_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM admissions c LEFT JOIN (SELECT DISTINCT CAST(bed_id AS VARCHAR) AS k FROM beds) p ON CAST(c.bed_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'appointments' AS tbl, 'completeness' AS metric, coalesce(sum((appointment_id IS NULL)::BIGINT + (appointment_date IS NULL)::BIGINT + (status IS NULL)::BIGINT + (notes IS NULL)::BIGINT + (no_show IS NULL)::BIGINT + (scheduled_day IS NULL)::BIGINT + (patient_id IS NULL)::BIGINT + (doctor_id IS NULL)::BIGINT), 0) AS e, count(*) * 8 AS t, 0.09999999999999998 AS lim FROM appointments
    UNION ALL
    SELECT 'appointments', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM appointments GROUP BY appointment_id)
    UNION ALL
    SELECT 'appointments', 'fk_patient_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM appointments c LEFT JOIN (SELECT DISTINCT CAST(patient_id AS VARCHAR) AS k FROM patients) p ON CAST(c.patient_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'appointments', 'fk_doctor_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM appointments c LEFT JOIN (SELECT DISTINCT CAST(doctor_id AS VARCHAR) AS k FROM doctors) p ON CAST(c.doctor_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'medical_history' AS tbl, 'completeness' AS metric, coalesce(sum((history_id IS NULL)::BIGINT + (description IS NULL)::BIGINT + (patient_id IS NULL)::BIGINT + (appointment_id IS NULL)::BIGINT), 0) AS e, count(*) * 4 AS t, 0.09999999999999998 AS lim FROM medical_history
    UNION ALL
    SELECT 'medical_history', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM medical_history GROUP BY history_id)
    UNION ALL
    SELECT 'medical_history', 'fk_patient_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM medical_history c LEFT JOIN (SELECT DISTINCT CAST(patient_id AS VARCHAR) AS k FROM patients) p ON CAST(c.patient_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'medical_history', 'fk_appointment_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM medical_history c LEFT JOIN (SELECT DISTINCT CAST(appointment_id AS VARCHAR) AS k FROM appointments) p ON CAST(c.appointment_id AS VARCHAR) = p.k
    UNION ALL
    SELECT 'notifications' AS tbl, 'completeness' AS metric, coalesce(sum((notification_id IS NULL)::BIGINT + (message IS NULL)::BIGINT + (appointment_id IS NULL)::BIGINT), 0) AS e, count(*) * 3 AS t, 0.09999999999999998 AS lim FROM notifications
    UNION ALL
    SELECT 'notifications', 'uniqueness', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0), 0.0 FROM (SELECT count(*) AS n FROM notifications GROUP BY notification_id)
    UNION ALL
    SELECT 'notifications', 'fk_appointment_id', count(*) FILTER (WHERE p.k IS NULL), count(*), 0.05 FROM notifications c LEFT JOIN (SELECT DISTINCT CAST(appointment_id AS VARCHAR) AS k FROM appointments) p ON CAST(c.appointment_id AS VARCHAR) = p.k
)
SELECT tbl AS "table", metric, e::BIGINT AS error_count, t::BIGINT AS total,
       CASE WHEN t = 0 THEN 0.0 ELSE ((20000 * e::HUGEINT + t) // (2 * t)) / 10000.0 END::DOUBLE AS error_rate,
       CASE WHEN t > 0 AND e::DOUBLE / t > lim THEN 'FAIL' ELSE 'PASS' END AS status
FROM raw
