-- Staged events with the key of their channel.
SELECT *, md5(
    coalesce(traffic_source, '_dbt_utils_surrogate_key_null_') || '-'
    || coalesce(traffic_medium, '_dbt_utils_surrogate_key_null_')
) AS traffic_sk
FROM {stage_events}
