"""Parse raw HTTP responses whose bodies are expected to be JSON objects."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, from_json, get, lit, when

from hazemill.sources import schemas

HTTP_OK = 200

# Randomized so that the sentinel cannot collide with a field in a response body.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_pages(pages_df: DataFrame, body_schema: str) -> DataFrame:
    """Add `payload` (the parsed body of a valid page) and `reason` (why a page was rejected).

    `body` is retained only for rejected pages, to avoid shuffling the raw JSON of valid ones.

    `from_json` stops after the first value and ignores trailing content. To detect such content
    in the same pass, the body is wrapped as the first element of a two-element array. The body is
    exactly one object only if the second parsed element contains the end sentinel.
    """
    body = col("body")
    wrapped_body = concat(
        lit('{"values":['), body, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    wrapper_schema = (
        f"values array<struct<{body_schema}, {_END_SENTINEL} boolean>>, unparsed string"
    )
    is_http_ok = col("status").eqNullSafe(HTTP_OK)
    parsed = from_json(
        when(is_http_ok, wrapped_body), wrapper_schema, _STRICT_JSON_OPTIONS
    )

    values = col("parsed.values")
    is_well_formed = col("parsed.unparsed").isNull() & get(values, 1)[_END_SENTINEL]
    payload = when(is_well_formed, get(values, 0))
    reason = (
        when(~is_http_ok, "http_error")
        .when(body.isNull() | (body == ""), "no_body")
        .when(payload.isNull(), "bad_json")
    )
    # explode stops the optimizer from inlining from_json into filters, so each page is parsed once.
    return (
        pages_df.withColumn("parsed", explode(array(parsed)))
        .withColumns({"payload": payload, "reason": reason})
        .withColumn("body", when(~is_usable(), body))
        .drop("parsed")
    )


def parse_location_pages(pages_df: DataFrame) -> DataFrame:
    """Parse station search responses into a `payload` or a rejection `reason`."""
    return _parse_pages(pages_df, schemas.LOCATION_BODY)


def parse_measurement_pages(pages_df: DataFrame) -> DataFrame:
    """Parse hourly measurement pages into a `payload` or a rejection `reason`, keeping duplicates."""
    return _parse_pages(pages_df, schemas.MEASUREMENT_BODY)


def is_usable() -> Column:
    """Return a predicate for parsed pages with HTTP 200 and exactly one well-formed JSON object."""
    return col("reason").isNull()


def get_unusable_pages(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return rejected pages with their reason and raw body, deduplicated by `page_id`."""
    return (
        parsed_df.filter(~is_usable())
        .select(
            lit(source).alias("source"),
            "page_id",
            "status",
            "fetched_at",
            "reason",
            "body",
        )
        .dropDuplicates(["page_id"])
    )


def collect_rejected_pages(
    location_pages_df: DataFrame, measurement_pages_df: DataFrame
) -> DataFrame:
    """Union the rejected rows of the parsed location and measurement pages."""
    return get_unusable_pages(location_pages_df, "locations").unionByName(
        get_unusable_pages(measurement_pages_df, "measurements")
    )
