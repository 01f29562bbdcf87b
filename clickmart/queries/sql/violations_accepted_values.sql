SELECT model, column_name, cell AS bad_value, occurrences
FROM {model_values}
WHERE (column_name = 'event_name' AND cell NOT IN (SELECT stage FROM {stage_names}))
    OR (column_name = 'device_category' AND cell NOT IN ('desktop', 'mobile', 'tablet'))
    OR (starts_with(column_name, 'is_') AND cell NOT IN ('0', '1'))
