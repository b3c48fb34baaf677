-- The analysts' limits, with the greatest value of each where a form or section is entered twice.
SELECT template_name, section_title, max(num_questions) AS num_questions,
       max(response_threshold) AS response_threshold, max(minutes_allowed) AS minutes_allowed,
       max(min_items) AS min_items
FROM test_maps
GROUP BY ALL
