"""Declared schemas of the landed tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TAXON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("preferred_common_name", T.StringType()),
        T.StructField("iconic_taxon_name", T.StringType()),
        T.StructField("ancestor_ids", T.ArrayType(T.LongType())),
    ]
)

PHOTO = T.StructType([T.StructField("id", T.LongType()), T.StructField("url", T.StringType())])

GEOJSON = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)

COMMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# One landed observation record: the service's nested result plus where it landed.
OBSERVATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("quality_grade", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("taxon", TAXON),
        T.StructField("photos", T.ArrayType(PHOTO)),
        T.StructField("geojson", GEOJSON),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_at_details", T.StructType([T.StructField("date", T.TimestampType())])),
        T.StructField("observed_on", T.TimestampType()),
        T.StructField(
            "user", T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])
        ),
        T.StructField("comments", T.ArrayType(COMMENT)),
        T.StructField("comments_count", T.IntegerType()),
    ]
)

FETCH_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("date_on", T.DateType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("total_results", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

PHOTO_FILE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PHOTO_SCORE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
        T.StructField("model_version", T.StringType()),
    ]
)

PLACE = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("town", T.StringType()),
        T.StructField("village", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state_district", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("boundary", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("center_lat", T.DoubleType()),
    ]
)

TAXA = T.StructType(
    [
        T.StructField("taxon_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("preferred_common_name", T.StringType()),
        T.StructField("iconic_taxon_name", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("ancestor_ids", T.ArrayType(T.LongType())),
    ]
)

RULE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("operand_type", T.StringType()),
        T.StructField("taxon", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
    ]
)

PROJECT_RESPONSE = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("project_observation_rules", T.ArrayType(RULE)),
                    ]
                )
            ),
        ),
    ]
)

SPECIES_ROLE = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("taxon_id", T.StringType()),
    ]
)

RECIPIENT = T.StructType(
    [
        T.StructField("recipient_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

PHOTO_TRUTH = T.StructType([T.StructField("url", T.StringType()), T.StructField("true_class", T.StringType())])

TABLES = {
    "observations": OBSERVATION,
    "fetch_requests": FETCH_REQUEST,
    "photo_files": PHOTO_FILE,
    "photo_scores": PHOTO_SCORE,
    "photo_truth": PHOTO_TRUTH,
    "places": PLACE,
    "taxa": TAXA,
    "project_responses": PROJECT_RESPONSE,
    "species_roles": SPECIES_ROLE,
    "recipients": RECIPIENT,
}
