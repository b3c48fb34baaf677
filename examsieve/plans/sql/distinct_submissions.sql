-- The answers that were sent, each once however often it was delivered.
SELECT DISTINCT * FROM item_events WHERE event_type = 'interact' AND is_submitted = 1
