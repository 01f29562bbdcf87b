SELECT DISTINCT traffic_sk, traffic_source, traffic_medium FROM {keyed_events}
