WITH runs AS (
    SELECT (row_number() OVER (ORDER BY load_no NULLS FIRST) - 1)::INTEGER AS run_no, load_no
    FROM (SELECT NULL::INTEGER AS load_no UNION SELECT load_no FROM raw_event_loads)
), states AS (
    SELECT
        user_pseudo_id AS customer_id,
        run_no,
        max(country) AS main_country,
        sum(purchase_revenue) AS lifetime_value,
        count(*) FILTER (event_name = 'purchase') AS total_orders
    FROM {incremental_stage_append} AS staged
    JOIN runs ON staged.load_no IS NULL OR staged.load_no <= runs.load_no
    GROUP BY ALL
), versions AS (
    SELECT *, (main_country, lifetime_value, total_orders) AS held
    FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY customer_id ORDER BY run_no)
)
SELECT
    customer_id,
    run_no AS valid_from_run,
    lead(run_no) OVER (PARTITION BY customer_id ORDER BY run_no) AS valid_to_run,
    main_country, lifetime_value, total_orders
FROM versions
