"""Fixed schemas and constants of the payment feeds and outputs.

Schemas are declared, never inferred: a feed is bound to one payload layout.
"""

from pyspark.sql import types as T

# Payment method labels written by the normalizers.
CARD = "CARD"
GPAY = "GPAY"

# The one status value that routes a payment to the dead-letter output.
FAILED = "FAILED"

# Source labels of the two feeds.
SOURCE_CARD = "card"
SOURCE_GPAY = "gpay"

# Topic names of the inputs and outputs.
TOPIC_CARD = "card-transactions"
TOPIC_GPAY = "gpay-transactions"
TOPIC_DEAD_LETTER = "failed-transactions-dlq"
TOPIC_UNIFIED = "unified-transactions"
TOPIC_CARD_OUT = "transactions-card"
TOPIC_GPAY_OUT = "transactions-gpay"

# Payload check labels.
LABEL_OK = "ok"
LABEL_EMPTY = "empty"
LABEL_MALFORMED = "malformed"

# Routes of the batch and stream jobs.
ROUTE_QUARANTINE = "quarantine"
ROUTE_DEAD_LETTER = "dead_letter"
ROUTE_CARD = "card"
ROUTE_GPAY = "gpay"

# Envelope of a feed record as stored: one row per delivered message.
FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
])

ENVELOPE_COLUMNS = ["seq", "key", "value", "record_ts"]

# Text fields of each payload, in payload order.  amount and timestamp are typed.
CARD_TEXT_FIELDS = ["transactionId", "userId", "status", "cardNumber",
                    "cardHolderName", "cardNetwork", "expiryDate"]
GPAY_TEXT_FIELDS = ["transactionId", "userId", "status", "upiId", "deviceId",
                    "gpayReferenceId"]

CARD_COLUMNS = ["transactionId", "userId", "amount", "status", "cardNumber",
                "cardHolderName", "cardNetwork", "expiryDate", "timestamp"]
GPAY_COLUMNS = ["transactionId", "userId", "amount", "status", "upiId",
                "deviceId", "gpayReferenceId", "timestamp"]

# The eight fields of a unified transaction, as written to every output topic.
UNIFIED_FIELDS = ["transactionId", "userId", "amount", "status", "paymentMethod",
                  "paymentReference", "paymentDetail", "timestamp"]

UNIFIED_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("transactionId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("paymentMethod", T.StringType()),
    T.StructField("paymentReference", T.StringType()),
    T.StructField("paymentDetail", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Unified rows keep the envelope's seq, key and record time next to the payload.
UNIFIED_COLUMNS = ["seq", "key", "record_ts", "transactionId", "userId", "amount",
                   "status", "paymentMethod", "paymentReference", "paymentDetail",
                   "timestamp"]

UNIFIED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
     T.StructField("record_ts", T.TimestampType())]
    + [f for f in UNIFIED_PAYLOAD_SCHEMA.fields])

QUARANTINE_COLUMNS = ["source", "seq", "key", "value", "record_ts", "reason"]

# Window size of the per-minute counts and default look-back of the count lookup.
WINDOW_SECONDS = 60
DEFAULT_LOOKBACK_MINUTES = 10
