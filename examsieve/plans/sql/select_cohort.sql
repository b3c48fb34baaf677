-- uses: non_test_accounts
SELECT DISTINCT activity_id, student_id, history_db_id, enrollment_id, person_id, template_name,
       timestamp_completed
FROM activities
JOIN enrollments USING (enrollment_id)
JOIN products USING (product_id)
JOIN non_test_accounts USING (person_id)
WHERE timestamp_completed BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-12-01'
  AND source_system = 'platform'
  AND template_name IN ('entry-check-1', 'cardio-1', 'cardio-2', 'renal-1', 'dosage-1', 'triage-1',
                        'mock-exam-1', 'practice-bank')
  AND tutor_mode IS NOT TRUE
  AND (activity_type IS NULL OR activity_type NOT IN ('qbank', 'adaptive-qbank', 'test.qbank'))
  AND program_short_name = 'NURSING'
