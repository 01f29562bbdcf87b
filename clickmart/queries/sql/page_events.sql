-- Exported events with their address up to its query or fragment.
SELECT *, nullif(regexp_extract(page_location, '^[^?#]*'), '') AS page FROM {event_param_lookup}
