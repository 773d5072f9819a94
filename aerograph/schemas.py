"""Message and table schemas.

The station and city schemas are the consumer's: fixed and applied on read.
Names match exactly and case-sensitively; undeclared members are ignored.
"""

from pyspark.sql import types as T

READING = T.StructType([
    T.StructField("lastUpdated", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

COORDINATES = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One station message: place, coordinates and an array of readings.
STATION_MESSAGE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("coordinates", COORDINATES),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("measurements", T.ArrayType(READING)),
])

# Narrow variants: the JSON parser only materialises declared members, so a
# consumer that needs the place alone skips building the readings array.
STATION_PLACE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("coordinates", COORDINATES),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
])

STATION_READINGS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("measurements", T.ArrayType(READING)),
])

# A city message as published.  Both spellings of the ASCII name and the
# admin name are declared so that either producer convention is accepted;
# population is widened to double; coordinates stay 32-bit.
CITY_MESSAGE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("asciiName", T.StringType()),
    T.StructField("city_ascii", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("country", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("adminName", T.StringType()),
    T.StructField("admin_name", T.StringType()),
    T.StructField("capital", T.StringType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("id", T.StringType()),
])

# Columns of a topic as delivered (Kafka source columns, or the folder
# stand-in that lands them as Parquet).
TOPIC_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Field order of the gazetteer file and of the producer's city message.
GAZETTEER_FIELDS = ["name", "asciiName", "latitude", "longitude", "country", "iso2",
                    "iso3", "adminName", "capital", "population", "id"]
