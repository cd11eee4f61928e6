SELECT * FROM main.pings WHERE abs(epoch_us(ingest_time) - epoch_us(gps_time)) <= 30000000
