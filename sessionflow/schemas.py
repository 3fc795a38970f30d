"""Schemas and fixed names shared by every job.

The event schema is the shape of one shop event after ingest; the feature
schema is the shape of one row of the session feature table.  The feature
order is the order in which the classifier receives its inputs and must not
change once a model has been saved.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event fields, in the order of the event schema.
EVENT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "user_id",
    "user_session",
    "price",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

# Event fields that hold text and are never converted.
TEXT_FIELDS = ("event_time", "event_type", "category_id", "user_session")
# Event fields that hold whole numbers.
INTEGER_FIELDS = ("product_id", "user_id")

SESSION_KEY = "user_session"

# Model inputs, in the order the vector is built.
FEATURE_COLUMNS = (
    "view_count",
    "cart_count",
    "total_session_value",
    "session_duration_seconds",
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType(), True),
        T.StructField("view_count", T.LongType(), True),
        T.StructField("cart_count", T.LongType(), True),
        T.StructField("total_session_value", T.DoubleType(), True),
        T.StructField("session_duration_seconds", T.LongType(), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

LABEL = "label"

# Event types the features look at; matched exactly, case and spaces kept.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"

# Event time text: local date and time, one space, then a zone id such as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss VV"

# Columns of a message as a message source (for example Kafka) delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Name under which training runs are recorded.
EXPERIMENT = "ecommerce_purchase_prediction"

# Forest settings of the purchase classifier.
NUM_TREES = 20
MAX_DEPTH = 5

# Seed of the key-hash train/test split, and the share of keys that train.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
