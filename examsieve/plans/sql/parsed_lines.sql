-- The data lines of the three extract files, with their fields as normalised text.
-- A layout has a letter per column: long, int, double, string, time or boolean; required in capitals.
WITH layouts(file_name, layout) AS (
    VALUES ('response_data.tsv', 'LLssisIlssliiSsidtill'),
           ('activity_info.tsv', 'LLssllsssttbs'),
           ('content_info.tsv', 'LSsssisdt')
),
split AS (
    SELECT *, regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^"\t][^\t]*|)\t', 1) AS raw
    FROM extract_lines
    JOIN layouts USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
),
fields AS (
    SELECT pull_id, file_name, line_no, place, layout[place] AS kind,
           len(raw) = len(layout) AND array_to_string(raw, chr(9)) = line_text AS is_well_split,
           nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS text
    FROM (SELECT *, unnest(raw) AS field, generate_subscripts(raw, 1) AS place FROM split)
),
typed AS (
    SELECT *,
           CASE WHEN lower(kind) = 's' THEN text
                WHEN lower(kind) = 'b' AND text IN ('True', 'False') THEN text
                WHEN lower(kind) = 't' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')::VARCHAR
                WHEN lower(kind) = 'd' AND text SIMILAR TO '[+-]?[0-9.]+'
                     THEN try_cast(text AS DOUBLE)::VARCHAR
                WHEN lower(kind) = 'l' AND text SIMILAR TO '[+-]?[0-9]+'
                     THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN lower(kind) = 'i' AND text SIMILAR TO '[+-]?[0-9]+'
                     THEN try_cast(text AS INT)::VARCHAR END AS value
    FROM fields
)
SELECT pull_id, file_name, line_no, list(value ORDER BY place) AS f,
       CASE WHEN bool_or(NOT is_well_split OR (text IS NOT NULL AND value IS NULL)) THEN 'malformed'
            WHEN bool_or(kind = upper(kind) AND value IS NULL) THEN 'incomplete'
            ELSE 'complete' END AS verdict
FROM typed
GROUP BY pull_id, file_name, line_no
