"""Write unusable input to quarantine tables so that nothing is silently dropped."""

from pyspark.sql import DataFrame

from growthsieve.operators.quotes import parse_feed_dates, find_invalid_key_quotes
from growthsieve.sources.responses import (
    ClassifiedResponses,
    classify_responses,
    get_unusable_responses,
    with_recovered_flag,
)
from growthsieve.store import Store


def sift_calls(
    store: Store, responses: DataFrame, endpoint: str
) -> ClassifiedResponses:
    """Classify one endpoint's responses, and write the unusable ones to the ``<endpoint>_responses`` quarantine."""
    classified = classify_responses(responses, endpoint)
    store.quarantine(f"{endpoint}_responses").replace(classified.rejected())
    return classified


def quarantine_feed(store: Store, feed: DataFrame) -> None:
    """Write feed rows that lack a code or a parseable date to the ``quote_feed`` quarantine."""
    store.quarantine("quote_feed").replace(
        find_invalid_key_quotes(parse_feed_dates(feed))
    )


def audit_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Quarantine all unusable responses with their bodies; return a summary flagging those a later call recovered."""
    rejected_df = get_unusable_responses(responses)
    quarantine_table = store.quarantine("responses", rejected_df.schema)
    quarantine_table.replace(rejected_df)
    summary = quarantine_table.read().select(
        "response_id", "endpoint", "requested_code", "http_status", "reason"
    )
    return with_recovered_flag(summary, responses)
