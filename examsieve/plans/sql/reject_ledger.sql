-- uses: sitting_verdicts
SELECT DISTINCT student_id, enrollment_id, template_id, reason
FROM sitting_verdicts
WHERE reason IS NOT NULL
