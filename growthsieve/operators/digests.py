"""Notification messages listing the companies added and removed each day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from growthsieve.operators.snapshots import (
    ADDED,
    RUN_PAIR_KEY,
    REMOVED,
    change_count_aggregates,
)

DIGEST_SCHEMA = "snapshot_date date, previous_date date, added bigint, removed bigint, message string, truncated boolean"

# Message templates: title and dates, section headings, company entry, timestamp and missing-value placeholder.
HEADER_TEMPLATE = "📊 銘柄変動通知\n\n📅 %s → %s\n\n"
SECTION_HEADING_TEMPLATES = {
    ADDED: "🆕 新規追加 (%s銘柄):\n",
    REMOVED: "❌ 削除 (%s銘柄):\n",
}
ENTRY_TEMPLATE = "• %s %s\n  [%s] %s\n"
FOOTER_TEMPLATE = "🕐 %s"
MISSING_PLACEHOLDER = "N/A"
# The delivery limit in code points, the length a longer message is truncated to, and the notice appended to it.
MAX_LENGTH, KEPT_LENGTH = 2000, 1900
TRUNCATION_NOTICE = "\n\n（メッセージが長いため省略されました）"

# Even blank entries exceed the limit at this count, so any further entries would always be truncated.
_MAX_RENDERED_ENTRIES = MAX_LENGTH // len(ENTRY_TEMPLATE.replace("%s", "")) + 1


def render_digests(run_pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Render one message per pair of runs with changes, timestamped with the later run's completion time.

    The counts cover all changes. Only entries that could appear before the truncation point are collected,
    so memory use stays bounded even when millions of companies change in one day.
    """
    fields = [
        coalesce(name, lit(MISSING_PLACEHOLDER))
        for name in ("code", "company_name", "sector", "category")
    ]
    entry = struct("code", format_string(ENTRY_TEMPLATE, *fields).alias("text"))
    entry_rank = row_number().over(
        Window.partitionBy("snapshot_date", "change_type").orderBy("code")
    )
    entries = (
        changes.withColumn("place", entry_rank)
        .filter(col("place") <= _MAX_RENDERED_ENTRIES)
        .groupBy("snapshot_date")
        .agg(
            *[
                _collect_sorted_entries(change_type, entry).alias(
                    f"{change_type}_entries"
                )
                for change_type in SECTION_HEADING_TEMPLATES
            ]
        )
    )
    text = concat(
        format_string(
            HEADER_TEMPLATE,
            col("previous_date").cast("string"),
            col("snapshot_date").cast("string"),
        ),
        *[_render_section(change_type) for change_type in SECTION_HEADING_TEMPLATES],
        # Unlike date_format, a cast does not convert the timezone-naive timestamp through the session time zone.
        format_string(
            FOOTER_TEMPLATE, substring_index(col("written_at").cast("string"), ".", 1)
        ),
    )
    is_too_long = length("text") > MAX_LENGTH
    truncated_text = concat(substring("text", 1, KEPT_LENGTH), lit(TRUNCATION_NOTICE))
    daily_changes = (
        changes.groupBy("snapshot_date")
        .agg(*change_count_aggregates())
        .join(entries, "snapshot_date")
    )
    return (
        daily_changes.join(broadcast(run_pairs), "snapshot_date")
        .withColumn("text", text)
        .withColumns(
            {
                "message": when(is_too_long, truncated_text).otherwise(col("text")),
                "truncated": is_too_long,
            }
        )
        .select(*RUN_PAIR_KEY, ADDED, REMOVED, "message", "truncated")
    )


def strip_timestamp(message_col: str) -> Column:
    """Remove the trailing timestamp, the only part of a message that changes on a rerun."""
    return regexp_replace(message_col, FOOTER_TEMPLATE % r"[0-9: -]*\z", "")


def _collect_sorted_entries(change_type: str, entry: Column) -> Column:
    return sort_array(collect_list(when(col("change_type") == change_type, entry)))


def _render_section(change_type: str) -> Column:
    body = array_join(col(f"{change_type}_entries.text"), "")
    return when(
        col(change_type) > 0,
        concat(
            format_string(SECTION_HEADING_TEMPLATES[change_type], change_type),
            body,
            lit("\n"),
        ),
    ).otherwise("")
