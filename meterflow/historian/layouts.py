"""Schemas for the four layouts that the historian accepts.

Each is a StructType using this library's column names. Field metadata holds the historian's
declared name and any declared length or date pattern. Lengths are advisory: nothing is truncated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterflow.functions.parsing import parse_time_with_format, parse_unrounded
from meterflow.functions.text import named


class LayoutError(ValueError):
    """Raised when a DataFrame's column names, order or types do not match a layout."""


def _field(
    declared_name: str,
    length: int | None = None,
    *,
    name: str | None = None,
    kind: DataType | None = None,
    pattern: str | None = None,
) -> StructField:
    metadata = {"declared": declared_name, "length": length, "pattern": pattern}
    return StructField(
        name or declared_name.strip("_").lower(),
        kind or StringType(),
        metadata={key: value for key, value in metadata.items() if value is not None},
    )


# The historian's declared column names, lengths, types and date patterns, in declared order.
_INDEX = _field("index", name="row_index", kind=IntegerType())
_SAMPLE_FIELDS = (
    _field("BUSINESS_DATE", kind=TimestampNTZType(), pattern="MM/d/yyyy mm:ss"),
    _field("PLANT_ID", 7),
    _field("QUALITY"),
    _field("SHORT_NAME", 38),
    _field("UTC", name="utc_text"),
    _field("VALUE", name="tag_value", kind=DoubleType()),
    _field("DATA_LOAD_DATE", kind=DateType(), pattern="dd-MM-yyyy"),
    _field("ITEMFQN", 90),
)
_METER_FIELDS = (
    _field("_Encoder_Read_"),
    _field("_Register_Resolution_", 5),
    _field("_Endpoint_Status_", 8),
    _field("_Battery_Level_", 6),
    _field("_Signal_Strength_", 6),
    _field("_Current_Leak_Start_Date_", 18),
    _field("_Current_Leak_Rate_", 6),
    _field("_Register_Number_", 2),
)
_METER_SN = _field("_Meter_SN_", 11)
_ASSET_FIELDS = (
    _field("Location", 11, name="location_code"),
    _field("Location_Description", 9),
    _field("Equipment_Type", 21),
    _field("Utility_Type", 22),
    _field("Engineering_Units", 7),
    _field("Balance_In_Out", 0),
    _field("Balance_System", 10),
    _field("Balance_Stage", 11),
    _field("Description_1", 49),
    _field("Description_2", 18),
    _field("Property_ID", 3, kind=LongType()),
    _field("Asset_ID", 5),
    _field("Building_Type", 10),
    _field("Lineage", 174),
    _field("Vendor", 7),
    _field("Historian", 13),
    _field("Old_Data", 6),
    _field("Bldg_Group_Range_High", 3),
    _field("Bldg_Group_Range_Low", 3),
    _field("Min", 3, name="min_value"),
    _field("Max", 3, name="max_value"),
    _field("Expected", 10),
    _field("Future_1", 0),
    _field("Future_2", 0),
    _field("Future_3", 0),
    _field("Future_4", 0),
    _field("Future_5", 0),
    _field("GEO_Code", 24),
    _field("Notes", 36),
)

HISTORIAN = StructType([*_SAMPLE_FIELDS, *_METER_FIELDS, _METER_SN])
INDEXED_HISTORIAN = StructType([_INDEX, *HISTORIAN])
ENRICHED = StructType([*_SAMPLE_FIELDS, *_METER_FIELDS, *_ASSET_FIELDS])
INDEXED_ENRICHED = StructType([_INDEX, *ENRICHED])

ASSET_COLUMNS = tuple(field.name for field in _ASSET_FIELDS)

# The declared `business_date` pattern has no hour, but archived values include one.
ARCHIVE_PATTERNS = {"business_date": "MM/d/yyyy HH:mm"}


def conform_to_layout(
    df: DataFrame, layout: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match a layout. Missing columns and invalid values become null.

    Input columns may use either the library name or the declared name. Date and timestamp strings
    are parsed with the declared pattern, unless `patterns` overrides it for that column.
    """
    by_name = {field.name.lower(): field for field in df.schema}

    def resolve_column(field: StructField) -> Column:
        source = by_name.get(field.name) or by_name.get(
            field.metadata["declared"].lower()
        )
        if source is None:
            return F.lit(None)
        value = named(source.name)
        if source.dataType != StringType():
            return value
        if pattern := (patterns or {}).get(field.name, field.metadata.get("pattern")):
            return parse_time_with_format(value, pattern)
        return parse_unrounded(value) if field.dataType == DoubleType() else value

    return df.select(
        [resolve_column(f).try_cast(f.dataType).alias(f.name) for f in layout]
    )


def with_declared_names(df: DataFrame, layout: StructType) -> DataFrame:
    """Rename columns to the historian's declared names. Raise LayoutError on a schema mismatch."""
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in layout]
    if df.dtypes != expected_dtypes:
        differences = sorted(set(df.dtypes) ^ set(expected_dtypes)) or "their order"
        raise LayoutError(f"The columns differ from the layout in {differences}")
    return df.toDF(*(field.metadata["declared"] for field in layout))
