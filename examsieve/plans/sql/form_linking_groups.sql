WITH RECURSIVE uses AS (
    SELECT DISTINCT template_name, lower(content_item_name) AS item
    FROM responses
    JOIN activities USING (activity_id)
    WHERE raw_response IS NOT NULL AND content_item_name IS NOT NULL AND template_name IS NOT NULL
      AND lower(activity_status) = 'completed'
),
links AS (
    SELECT DISTINCT a.template_name AS form, b.template_name AS partner
    FROM uses a JOIN uses b USING (item)
),
reached AS (
    SELECT form, partner FROM links
    UNION
    SELECT r.form, l.partner FROM reached r JOIN links l ON l.form = r.partner
),
sizes AS (
    SELECT template_name, count(*) AS item_count, count(*) FILTER (forms > 1) AS anchor_items
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS forms FROM uses)
    GROUP BY template_name
)
SELECT template_name, min(partner) AS group_name, count(*) AS group_size, item_count, anchor_items
FROM sizes
JOIN reached ON form = template_name
GROUP BY ALL
