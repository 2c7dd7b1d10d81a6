"""Fleet definitions and schemas for raw, normalized and prepared trips."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_WHOLE = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# Amount columns that must be non-null and non-negative for a trip to pass validation.
VALIDATED_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Itemized charges, which should sum to total_amount.
CHARGE_COLUMNS = (
    *(name for name in VALIDATED_AMOUNT_COLUMNS if name != "total_amount"),
    "ehail_fee",
)

# Meter metadata columns, dropped from prepared trips by default.
METER_COLUMNS = ("store_and_fwd_flag", "payment_type", "RatecodeID")

TRIP_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
LOCATION_ID_COLUMNS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}
ROUTE_KEY = tuple(LOCATION_ID_COLUMNS.values())

# Trips have no ID, so trip-level reports include this natural key to trace rows back to their source.
TRIP_KEY = ("taxi_type", "VendorID", *TRIP_TIME_COLUMNS, *ROUTE_KEY)

LOOKUP_LABEL_COLUMNS = ("Borough", "Zone", "service_zone")
AIRFIELD_SERVICE_ZONE = "Airfields"
ORIGIN_COLUMNS = ("pickup_service_zone", "pickup_borough", "pickup_zone")
DESTINATION_COLUMNS = ("dropoff_service_zone", "dropoff_borough", "dropoff_zone")
ZONE_PAIR_COLUMNS = ("pickup_zone", "dropoff_zone")


def get_zone_column_mapping(prefix: str) -> dict[str, str]:
    """Map lookup label columns to trip column names with the ``"pickup"`` or ``"dropoff"`` prefix."""
    return {label: f"{prefix}_{label.lower()}" for label in LOOKUP_LABEL_COLUMNS}


def build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


@dataclass(frozen=True, eq=False)
class Fleet:
    """A fleet's raw schema and how it differs from the normalized trip schema."""

    name: str
    schema: StructType
    time_columns: tuple[str, str]
    fees_never_charged: tuple[str, ...] = ()
    fees_null_when_unused: tuple[str, ...] = ()
    own_columns: tuple[str, ...] = ()

    @property
    def trip_key(self) -> tuple[str, ...]:
        """The raw key columns that match a trip to its refund or correction."""
        return ("VendorID", *self.time_columns, *ROUTE_KEY)


YELLOW = Fleet(
    name="yellow",
    schema=build_schema(
        VendorID=_WHOLE,
        tpep_pickup_datetime=_TIME,
        tpep_dropoff_datetime=_TIME,
        passenger_count=_REAL,
        trip_distance=_REAL,
        RatecodeID=_REAL,
        store_and_fwd_flag=_TEXT,
        PULocationID=_WHOLE,
        DOLocationID=_WHOLE,
        payment_type=_WHOLE,
        **dict.fromkeys(VALIDATED_AMOUNT_COLUMNS, _REAL),
        file_month=_TEXT,
    ),
    time_columns=("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    fees_never_charged=("ehail_fee",),
)

GREEN = Fleet(
    name="green",
    schema=build_schema(
        VendorID=_WHOLE,
        lpep_pickup_datetime=_TIME,
        lpep_dropoff_datetime=_TIME,
        store_and_fwd_flag=_TEXT,
        RatecodeID=_REAL,
        PULocationID=_WHOLE,
        DOLocationID=_WHOLE,
        passenger_count=_REAL,
        trip_distance=_REAL,
        fare_amount=_REAL,
        extra=_REAL,
        mta_tax=_REAL,
        tip_amount=_REAL,
        tolls_amount=_REAL,
        ehail_fee=_REAL,
        improvement_surcharge=_REAL,
        total_amount=_REAL,
        payment_type=_REAL,
        trip_type=_REAL,
        congestion_surcharge=_REAL,
        file_month=_TEXT,
    ),
    time_columns=("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    fees_never_charged=("airport_fee",),
    fees_null_when_unused=("ehail_fee",),
    own_columns=("trip_type",),
)

FLEETS = (YELLOW, GREEN)

TRIP_SCHEMA = build_schema(
    VendorID=_WHOLE,
    pickup_datetime=_TIME,
    dropoff_datetime=_TIME,
    passenger_count=_REAL,
    trip_distance=_REAL,
    PULocationID=_WHOLE,
    DOLocationID=_WHOLE,
    **dict.fromkeys(VALIDATED_AMOUNT_COLUMNS, _REAL),
    file_month=_TEXT,
    taxi_type=_TEXT,
    ehail_fee=_REAL,
)

PREPARED_SCHEMA = build_schema(
    *TRIP_SCHEMA,
    **{
        name: _TEXT
        for prefix in LOCATION_ID_COLUMNS
        for name in get_zone_column_mapping(prefix).values()
    },
)

LOOKUP_SCHEMA = build_schema(
    LocationID=_TEXT, **dict.fromkeys(LOOKUP_LABEL_COLUMNS, _TEXT)
)
