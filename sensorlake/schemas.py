"""Spark DDL schemas for the input tables, the three wire formats and the three medallion layers."""

# Input tables.
MESSAGE_SOURCE = (
    "topic string, partition_id int, msg_offset bigint, broker_time timestamp"
)
MESSAGES = f"{MESSAGE_SOURCE}, msg_key binary, value binary"
DEVICE_MESSAGES = (
    "message_id bigint, topic string, received_at timestamp, payload binary"
)
FLEET_READINGS = (
    "seq bigint, sensor_id string, event_time timestamp, arrival_time timestamp, temperature double, "
    "humidity double, co2_ppm int, noise_dba double, location struct<lat double, lon double>, battery int, fw string"
)
ZONE_BOXES = "priority bigint, zone string, lat_min double, lat_max double, lon_min double, lon_max double"
TOPIC_ROUTES = "topic string, domain string"

# JSON payloads: the main feed, one element of a gateway upload, and a device message.
FLAT_PAYLOAD = "timestamp string, co2_ppm double, noise_db double, temperature_c double, latitude double, longitude double"
BATCH_ELEMENT = (
    "sensor_id string, timestamp string, temperature double, humidity double"
)
NESTED_PAYLOAD = (
    "sensor_id string, timestamp string, temperature double, humidity double, co2_ppm double, noise_dba double, "
    "location struct<lat double, lon double>, battery int, fw string"
)

# Medallion layers.
BRONZE = FLAT_PAYLOAD
TRACED_BRONZE = f"{MESSAGE_SOURCE}, {BRONZE}"
SILVER = f"{BRONZE}, timestamp_parsed timestamp, hour int, time_of_day string, pollution_category string, zone string"
GOLD_MEASURES = "avg_co2 double, avg_noise double, record_count bigint"
GOLD = f"zone string, hour int, {GOLD_MEASURES}"

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")
SOURCE_COLUMNS = (*MESSAGE_KEY, "broker_time")
MEASURED_COLUMNS = ("co2_ppm", "noise_db", "temperature_c", "latitude", "longitude")
BRONZE_COLUMNS = ("timestamp", *MEASURED_COLUMNS)
