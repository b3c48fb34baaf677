-- The latest event of any type on each item instance.
SELECT *
FROM item_events
WHERE parent_instance_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parent_instance_id, item_id ORDER BY event_timestamp DESC, event_id DESC
) = 1
