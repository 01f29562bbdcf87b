SELECT * FROM {channel_device_performance of extracted_raw_events}
