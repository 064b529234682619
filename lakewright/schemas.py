"""Input table schemas. All columns are nullable because data is ingested before it is validated."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(38, 2)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given column types. Existing columns stay in place; new ones go last."""
    return schema_of(**({field.name: field.dataType for field in schema} | columns))


BOOKING_REQUESTS = schema_of(
    id_request=BIGINT,
    pos=STRING,
    office_type=STRING,
    airport_origin=STRING,
    airport_destination=STRING,
    flight_date=DATE,
    seats=INT,
    booking=STRING,
    request_status=STRING,
    request_date=TIMESTAMP,
    sent_date=TIMESTAMP,
)

BOOKING_MOVEMENTS = schema_of(
    id_request_movement=BIGINT,
    id_request=BIGINT,
    movement_date=TIMESTAMP,
    movement=STRING,
    comments=STRING,
    movement_error_flag=BOOLEAN,
)

AIRPORTS = schema_of(
    iata=STRING,
    icao=STRING,
    name=STRING,
    country=STRING,
    elevation=STRING,
    latitude=STRING,
    longitude=STRING,
    wikipedia=STRING,
)

SHOP_SALES = schema_of(
    ordernumber=STRING,
    orderdate=DATE,
    stockdate=DATE,
    productkey=BIGINT,
    customerkey=BIGINT,
    territorykey=BIGINT,
    orderlineitem=INT,
    orderquantity=INT,
)

SHOP_CUSTOMERS = schema_of(
    customerkey=BIGINT,
    prefix=STRING,
    firstname=STRING,
    lastname=STRING,
    birthdate=DATE,
    maritalstatus=STRING,
    gender=STRING,
    emailaddress=STRING,
    annualincome=STRING,
    totalchildren=INT,
    educationlevel=STRING,
    occupation=STRING,
    homeowner=STRING,
)

SHOP_PRODUCTS = schema_of(
    productkey=BIGINT,
    productsubcategorykey=BIGINT,
    productsku=STRING,
    productname=STRING,
    modelname=STRING,
    productdescription=STRING,
    productcolor=STRING,
    productsize=STRING,
    productstyle=STRING,
    productcost=PRICE,
    productprice=PRICE,
)

SHOP_SUBCATEGORIES = schema_of(
    productsubcategorykey=BIGINT, subcategoryname=STRING, productcategorykey=BIGINT
)

SHOP_TERRITORIES = schema_of(
    salesterritorykey=BIGINT, region=STRING, country=STRING, continent=STRING
)

LOAD_LEDGER = schema_of(filename=STRING, tablename=STRING, timeloaded=TIMESTAMP)

INBOX_FILES = schema_of(
    file_name=STRING, feed=STRING, arrived_at=TIMESTAMP, content=STRING
)

VIDEO_STATISTICS = schema_of(
    video_id=STRING,
    trending_date=STRING,
    title=STRING,
    channel_title=STRING,
    category_id=BIGINT,
    publish_time=STRING,
    tags=STRING,
    views=BIGINT,
    likes=BIGINT,
    dislikes=BIGINT,
    comment_count=STRING,
    thumbnail_link=STRING,
    comments_disabled=BOOLEAN,
    ratings_disabled=BOOLEAN,
    video_error_or_removed=BOOLEAN,
    description=STRING,
    region=STRING,
    ingested_at=TIMESTAMP,
)

VIDEO_FILES = schema_of(
    file_name=STRING, region=STRING, arrived_at=TIMESTAMP, content=STRING
)

CATEGORY_DOCUMENTS = schema_of(object_key=STRING, arrived_at=TIMESTAMP, body=STRING)

TABLES = {
    "booking_requests": BOOKING_REQUESTS,
    "booking_movements": BOOKING_MOVEMENTS,
    "airports": AIRPORTS,
    "shop_sales": SHOP_SALES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_subcategories": SHOP_SUBCATEGORIES,
    "shop_territories": SHOP_TERRITORIES,
    "load_ledger": LOAD_LEDGER,
    "inbox_files": INBOX_FILES,
    "video_statistics": VIDEO_STATISTICS,
    "video_files": VIDEO_FILES,
    "category_documents": CATEGORY_DOCUMENTS,
}
