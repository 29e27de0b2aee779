"""Column names and schemas for readings and radio messages."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The reading columns as named by the export service, in table order.
EXPORT_COLUMNS = (
    "Account_ID",
    "Register_Number",
    "Meter_ID",
    "Location_Name",
    "Endpoint_SN",
    "Flow",
    "Flow_Unit",
    "Flow_Time",
    "Encoder_Read",
    "Meter_SN",
    "Register_Resolution",
    "Endpoint_Status",
    "Battery_Level",
    "Signal_Strength",
    "Current_Leak_Start_Date",
    "Current_Leak_Rate",
)
READING_COLUMNS = tuple(name.lower() for name in EXPORT_COLUMNS)

KEY = ("account_id", "location_name", "flow_time")
PAYLOAD = tuple(name for name in READING_COLUMNS if name not in KEY)
# Payloads are compared in column order, so this prefix alone determines which flow is kept.
PAYLOAD_THROUGH_FLOW = PAYLOAD[: PAYLOAD.index("flow") + 1]
OPTIONAL = ("register_number", "current_leak_start_date", "current_leak_rate")
RADIO_STATE = ("endpoint_status", "battery_level", "signal_strength")

# Metadata columns that identify a row's source delivery. They are not part of the reading.
DELIVERY_COLUMNS = ("report_id", "delivered_at")

# Volumes are decimals so that sums do not depend on row order.
VOLUME = DecimalType(20, 6)

_NON_STRING_TYPES = {
    "flow": VOLUME,
    "flow_time": TimestampNTZType(),
    "current_leak_rate": VOLUME,
}

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in READING_COLUMNS])

READING_SCHEMA = StructType(
    [
        StructField(name, _NON_STRING_TYPES.get(name, StringType()))
        for name in READING_COLUMNS
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        *RAW_SCHEMA,
    ]
)

# The reading columns come first, so that a staged report can be read by position.
STAGED_SCHEMA = StructType(
    [*RAW_SCHEMA, *(DELIVERY_SCHEMA[name] for name in DELIVERY_COLUMNS)]
)

EXPORT_SCHEMA = StructType([StructField("export_id", LongType()), *RAW_SCHEMA])

MESSAGE_SCHEMA = StructType(
    [
        StructField("read_id", LongType()),
        StructField("meter_id", StringType()),
        StructField("register_number", StringType()),
        StructField("read_time", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("flow", VOLUME),
        StructField("flow_unit", StringType()),
        StructField("endpoint_status", StringType()),
        StructField("battery_level", StringType()),
        StructField("signal_strength", StringType()),
    ]
)
