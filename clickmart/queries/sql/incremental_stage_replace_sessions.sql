SELECT * FROM {incremental_stage_append}
QUALIFY session_id IS NULL
    OR load_no IS NOT DISTINCT FROM max(load_no) OVER (PARTITION BY session_id)
