-- uses: clean_responses
SELECT *, count(*) OVER form AS group_size,
       100 * (rank() OVER (PARTITION BY template_name ORDER BY raw_correct) - 1
              + count(*) OVER (PARTITION BY template_name, raw_correct) / 2) / count(*) OVER form
           AS percentile_rank,
       CASE WHEN min(raw_correct) OVER form < max(raw_correct) OVER form THEN
           50 + 10 * (raw_correct - avg(raw_correct) OVER form) / stddev_samp(raw_correct) OVER form
       END AS t_score
FROM (SELECT DISTINCT activity_id, student_id, template_name, raw_correct FROM clean_responses)
WINDOW form AS (PARTITION BY template_name)
