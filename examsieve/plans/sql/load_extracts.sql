-- uses: parsed_lines
SELECT pull_id, file_name, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(f) FILTER (verdict = 'complete') - count(DISTINCT f) FILTER (verdict = 'complete')
           AS duplicates,
       count(DISTINCT f) FILTER (verdict = 'complete') AS loaded
FROM (SELECT DISTINCT pull_id, file_name FROM extract_lines)
LEFT JOIN parsed_lines USING (pull_id, file_name)
WHERE file_name IN ('response_data.tsv', 'activity_info.tsv', 'content_info.tsv')
GROUP BY pull_id, file_name
