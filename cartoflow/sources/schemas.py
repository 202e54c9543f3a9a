"""Declared schemas of every input table; nothing is inferred."""

from pyspark.sql import types as T

TAG = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
TAGS = T.ArrayType(TAG)

NODE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("user_sid", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
]
NODES = T.StructType(NODE_FIELDS)
NODE_COLUMNS = [f.name for f in NODE_FIELDS]

EXTRACT_NODES = T.StructType([T.StructField("extract", T.StringType())] + NODE_FIELDS)

NODE_CHANGES = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("action", T.StringType())]
    + NODE_FIELDS
    + [T.StructField("received_at", T.TimestampType())])

SHAPES = T.StructType([
    T.StructField("geonameid", T.LongType()),
    T.StructField("geojson", T.StringType()),
])

COUNTRY_INFO = T.StructType([
    T.StructField("geonameid", T.LongType()),
    T.StructField("country", T.StringType()),
])

SELECTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("client", T.StringType()),
])

NEARBY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_m", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

POI_STORE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("condition", T.StringType()),
])
# The stored points with the node that each one comes from.
POINTS = T.StructType([T.StructField("id", T.LongType()), *POI_STORE.fields])


def subset(schema: T.StructType, columns) -> T.StructType:
    """The fields of ``schema`` named in ``columns``, in that order."""
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])
