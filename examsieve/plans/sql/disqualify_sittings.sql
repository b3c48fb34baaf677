-- uses: sitting_faults, form_lengths
SELECT activity_id, student_id, template_name, row_count,
       coalesce(fault, CASE WHEN num_questions IS NULL THEN 'unmapped_form'
                            WHEN row_count > num_questions THEN 'too_many_questions' END) AS reason
FROM sitting_faults
LEFT JOIN form_lengths USING (template_name)
