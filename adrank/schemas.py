"""Fixed schemas of the stored tables and the labels shared by every job.

Raw logs are always read with these schemas (never inferred), so a column is
bound by name and keeps its stored type: ids stay text ('007' stays '007') and
the raw ``date`` text is parsed by :func:`adrank.functions.dates.log_day`.
"""

from pyspark.sql import types as T

# Model labels of the recommendation table: modelo_1 ranks by click-through
# rate, modelo_2 ranks by product page views.
CTR_MODEL = "modelo_1"
VIEWS_MODEL = "modelo_2"
MODELS = (CTR_MODEL, VIEWS_MODEL)
# Ranks by the click-through rate of the trailing seven days.
TREND_MODEL = "modelo_3"

# Event types of the ad log that take part in click-through rates.
CLICK = "click"
IMPRESSION = "impression"

# Length of each daily list.
DEFAULT_K = 20

# Hours after the end of a data day at which its daily run is scheduled.
DEFAULT_RUN_HOURS = 6

# Names of the two logs, as they appear in reports that cover both.
ADS_LOG = "ads_views"
VIEWS_LOG = "product_views"

ADS_VIEWS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

PRODUCT_VIEWS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

ADVERTISERS = T.StructType([T.StructField("advertiser_id", T.StringType())])

# When each advertiser was on the allow-list.
ADVERTISER_PERIODS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

PUBLISHED_RECS = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("modelo", T.StringType()),
    ]
)

# Lists exported again later, each as a whole.
PUBLISHED_RERUNS = T.StructType(
    [
        T.StructField("rerun_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("modelo", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("products", T.ArrayType(T.StringType())),
    ]
)

# Stored recommendation lists: one row per day, advertiser, model and product.
RECOMMENDATIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("modelo", T.StringType()),
        T.StructField("rank", T.LongType()),
    ]
)

# Typed log rows as the ingest step lands them (one log at a time).
TYPED_ADS_VIEWS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TYPED_PRODUCT_VIEWS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TABLES = {
    "ads_views": ADS_VIEWS,
    "product_views": PRODUCT_VIEWS,
    "advertisers": ADVERTISERS,
    "published_recs": PUBLISHED_RECS,
}
