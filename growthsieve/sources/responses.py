"""Raw API responses from the data provider: one row per call, with a body of ``{"<endpoint>": [records]}``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    max_by,
    posexplode,
    reverse,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from growthsieve.execution import broadcast_if_small, materialize
from growthsieve.functions.json_numbers import (
    may_lose_precision,
    unquote_numbers,
    quote_unsafe_numbers,
)
from growthsieve.functions.parsing import readable_date, readable_id, readable_number
from growthsieve.operators.keyed import latest_per_key
from growthsieve.operators.skew import salted_lookup_join
from growthsieve.schemas import (
    COMPANY_FIELDS,
    EXTRA_FIELDS,
    FETCH_ORDER,
    QUOTE_FIELDS,
    QUOTE_VALUES,
    STATEMENT_DATES,
    STATEMENT_FIELDS,
)

LISTING = "info"
QUOTES = "daily_quotes"
STATEMENTS = "statements"
OUTCOMES = FAILED, MALFORMED, USABLE, EMPTY = "failed", "malformed", "usable", "empty"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def outcome() -> Column:
    """Classify a response as the first of the following outcomes that applies.

    ``failed``: the status is not 200, regardless of the body. ``malformed``: the body is not one complete
    JSON object. ``usable``: it has a non-empty array of objects under the endpoint's name. Otherwise ``empty``.
    """
    body, endpoint = col("body"), col("endpoint")
    array_type = "array<struct<>>"
    fallback_json = expr("""get_json_object(body, concat("$['", endpoint, "']"))""")
    records = from_json(fallback_json, array_type, _STRICT_JSON_OPTIONS)
    for name in (LISTING, QUOTES, STATEMENTS):
        records = when(
            endpoint == name, _parse_records(body, name, array_type)
        ).otherwise(records)
    return (
        when(~col("http_status").eqNullSafe(200), FAILED)
        .when(~_is_single_json_object(body), MALFORMED)
        .when(array_min(transform(records, lambda record: record.isNotNull())), USABLE)
        .otherwise(EMPTY)
    )


def _is_single_json_object(body: Column) -> Column:
    # Spark stops parsing after the first JSON value and ignores trailing content. Wrapping the body in a
    # two-element array forces it to end exactly where the sentinel element begins.
    wrapped = concat(lit("["), body, lit(',{"_end_of_body":true}]'))
    parsed = from_json(
        wrapped, "array<struct<_end_of_body: boolean>>", _STRICT_JSON_OPTIONS
    )
    return to_json(parsed, {"ignoreNullFields": "true"}).eqNullSafe(
        '[{},{"_end_of_body":true}]'
    )


def _parse_records(body: Column, endpoint: str, array_type: str) -> Column:
    return from_json(body, f"`{endpoint}` {array_type}", _STRICT_JSON_OPTIONS)[endpoint]


@dataclass(frozen=True)
class ClassifiedResponses:
    """One endpoint's ``responses``, and the same rows classified and materialized as ``verdicts``.

    ``verdicts`` has the :func:`outcome` as ``reason`` and keeps the body only for unusable responses. Responses are
    selected using these narrow rows, so bodies are parsed in the task that reads them and are never shuffled.
    """

    endpoint: str
    responses: DataFrame
    verdicts: DataFrame

    def rejected(self) -> DataFrame:
        """Return the unusable responses, unchanged, with their ``reason``."""
        return self.verdicts.filter(col("reason") != USABLE)


def classify_responses(responses: DataFrame, endpoint: str) -> ClassifiedResponses:
    """Classify every response of one endpoint and materialize the result so it is computed only once."""
    endpoint_responses = responses.filter(col("endpoint") == endpoint)
    with_reason = endpoint_responses.withColumn("reason", outcome())
    outcomes = with_reason.withColumn(
        "body", when(col("reason") != USABLE, col("body"))
    )
    return ClassifiedResponses(endpoint, endpoint_responses, materialize(outcomes))


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the unusable responses, unchanged, with their :func:`outcome` as ``reason``."""
    return responses.withColumn("reason", outcome()).filter(col("reason") != USABLE)


def with_recovered_flag(rejected: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``recovered``: whether a later response for the same endpoint and code was usable.

    Any response not in ``rejected`` is usable, so an anti join avoids reading the bodies again.
    """
    request_key = ["endpoint", "requested_code"]
    last_usable = (
        responses.join(rejected, "response_id", "left_anti")
        .groupBy(*request_key)
        .agg(F.max("response_id").alias("last_usable"))
    )
    return (
        salted_lookup_join(
            rejected, last_usable, request_key, salt_by="response_id", how="left"
        )
        .withColumn(
            "recovered", (col("last_usable") > col("response_id")).eqNullSafe(True)
        )
        .drop("last_usable")
    )


def find_unanswered_requests(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company and per-code endpoint with no usable response, with its attempt count and last outcome."""
    request_stats = (
        responses.filter(col("endpoint").isin(QUOTES, STATEMENTS))
        .withColumn("reason", outcome())
        .groupBy(col("requested_code").alias("code"), "endpoint")
        .agg(
            F.count("*").alias("attempts"),
            max_by("reason", "response_id").alias("last_reason"),
            max_by("http_status", "response_id").alias("last_http_status"),
            bool_or(col("reason") == USABLE).alias("answered"),
        )
    )
    return (
        companies.select("code", explode(lit([QUOTES, STATEMENTS])).alias("endpoint"))
        .join(request_stats, ["code", "endpoint"], "left")
        .fillna({"attempts": 0, "last_reason": "not_requested", "answered": False})
        .filter(~col("answered"))
        .drop("answered")
    )


def _explode_records(
    classified: ClassifiedResponses, excluded: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Explode responses into one row per record, skipping those in ``excluded`` (materialized and usually small).

    Every field is read as a string, so an invalid value drops neither its row nor its response, and numbers keep
    their full precision. Non-null fields outside ``fields`` go to ``extra_fields``.
    """
    body = col("body")
    record = col("record")
    needs_quoting = col("shielded")
    body = when(needs_quoting, quote_unsafe_numbers(body)).otherwise(body)
    unquoted = when(
        needs_quoting, transform_values(record, lambda _, v: unquote_numbers(v))
    ).otherwise(record)
    records = _parse_records(body, classified.endpoint, "array<map<string, string>>")
    extras = map_filter(
        "record", lambda name, value: ~name.isin(*fields.values()) & value.isNotNull()
    )
    exclusion_flags = broadcast_if_small(
        excluded.select("response_id", lit(True).alias("passed_over"))
    )
    return (
        classified.responses.filter(col("http_status") == 200)
        .withColumn("shielded", may_lose_precision(col("body")))
        .select(
            "response_id",
            "requested_code",
            "shielded",
            posexplode(records).alias("position", "record"),
        )
        .join(exclusion_flags, "response_id", "left")
        .filter(col("passed_over").isNull())
        .withColumn("record", unquoted)
        .withColumn("record", _deduplicate_map_keys(record))
        .withColumn(EXTRA_FIELDS, extras)
        .selectExpr(
            *[f"record['{field}'] AS {name}" for name, field in fields.items()],
            f"if(size({EXTRA_FIELDS}) > 0, {EXTRA_FIELDS}, NULL) AS {EXTRA_FIELDS}",
            "requested_code",
            *FETCH_ORDER,
        )
    )


def _deduplicate_map_keys(record: Column) -> Column:
    """Keep the last value per map key. Spark's JSON reader keeps duplicate keys, and a lookup would find the first."""
    keys, count = map_keys(record), size(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, index: array_position(reverse(keys), entry.key) == count - index,
    )
    return when(
        size(array_distinct(keys)) < count, map_from_entries(last_entries)
    ).otherwise(record)


def _get_excluded_response_ids(
    classified: ClassifiedResponses, codes: DataFrame
) -> DataFrame:
    """Return all response IDs except the latest usable one for each of ``codes``, even if a later call failed."""
    usable = classified.verdicts.filter(col("reason") == USABLE).groupBy(
        col("requested_code").alias("code")
    )
    latest_usable = usable.agg(F.max("response_id").alias("response_id")).join(
        codes, "code", "left_semi"
    )
    return materialize(
        classified.verdicts.select("response_id").join(
            latest_usable, "response_id", "left_anti"
        )
    )


def extract_listing_records(classified: ClassifiedResponses) -> DataFrame:
    """Extract every record from the usable pages of the company listing."""
    return _explode_records(classified, classified.rejected(), COMPANY_FIELDS).drop(
        "requested_code"
    )


def has_code() -> Column:
    """Return whether a listing record has a non-empty company code."""
    return coalesce("code", lit("")) != ""


def deduplicate_companies(records: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`extract_listing_records` by code, keeping the entire last-fetched record."""
    return latest_per_key(records.filter(has_code()), ["code"], *FETCH_ORDER).select(
        *COMPANY_FIELDS, EXTRA_FIELDS
    )


def extract_quotes(classified: ClassifiedResponses, codes: DataFrame) -> DataFrame:
    """Extract typed quotes for ``codes``, including duplicates, with ``requested_code`` and :data:`FETCH_ORDER`."""
    records = _explode_records(
        classified, _get_excluded_response_ids(classified, codes), QUOTE_FIELDS
    )
    return records.withColumns(
        {
            "quote_date": readable_date("quote_date"),
            **{name: readable_number(name) for name in QUOTE_VALUES},
        }
    )


def extract_statements(classified: ClassifiedResponses, codes: DataFrame) -> DataFrame:
    """Extract the disclosures fetched for ``codes``, with :data:`FETCH_ORDER`. Amounts remain strings."""
    records = _explode_records(
        classified, _get_excluded_response_ids(classified, codes), STATEMENT_FIELDS
    ).drop("requested_code")
    date_columns = {name: readable_date(name) for name in STATEMENT_DATES}
    return records.withColumns(
        {"disclosure_number": readable_id("disclosure_number"), **date_columns}
    )


def has_disclosure_key() -> Column:
    """Return whether a fetched disclosure has both a disclosure number and a code."""
    return col("disclosure_number").isNotNull() & col("code").isNotNull()


def distinct_disclosures(fetched: DataFrame) -> DataFrame:
    """Drop disclosures with a missing key and deduplicate by disclosure number, keeping the last one fetched."""
    return latest_per_key(
        fetched.filter(has_disclosure_key()), ["disclosure_number"], *FETCH_ORDER
    )


def undisplaced_disclosures(fetched: DataFrame) -> DataFrame:
    """Drop superseded disclosures like :func:`distinct_disclosures`, for callers that tolerate exact duplicates.

    Duplicate disclosure numbers are rare, so only the keys are shuffled to find them, and the table is then filtered.
    """
    valid = fetched.filter(has_disclosure_key())
    order = struct(*FETCH_ORDER)
    bounds = valid.groupBy("disclosure_number").agg(
        F.min(order).alias("first"), F.max(order).alias("last")
    )
    duplicate_keys = materialize(
        bounds.filter(col("first") != col("last")).drop("first")
    )
    joined = valid.join(broadcast_if_small(duplicate_keys), "disclosure_number", "left")
    return joined.filter(col("last").isNull() | (order == col("last"))).drop("last")
