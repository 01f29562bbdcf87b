SELECT * FROM {fact_sessions} JOIN {dim_traffic} USING (traffic_sk)
