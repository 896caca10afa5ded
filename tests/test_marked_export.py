"""Flagging new rows in the quote export shuffles only the dates that received new quotes."""

from datetime import date
from pathlib import Path

import pytest

from growthsieve.plans.table_exports import (
    export_table,
    read_exported_quotes,
    date_pushdown_filter,
)
from growthsieve.queries.screening import increment_and_screen
from growthsieve.store import Store
from tests.builders import (
    make_growth_filings,
    make_quote,
    response,
    table,
    write_tables,
)
from tests.compare import assert_rows

APRIL_29 = date(2025, 4, 29)
APRIL_30 = date(2025, 4, 30)
MAY_13 = date(2025, 5, 13)
MAY_15 = date(2025, 5, 15)
STORED_KEYS = [
    ("A", APRIL_29),
    ("B", APRIL_30),
    ("B", MAY_13),
    (None, APRIL_30),
    ("", MAY_13),
    ("B", None),
]


@pytest.mark.parametrize(
    "stored, added",
    [
        (STORED_KEYS, [("A", APRIL_30), ("A", MAY_15)]),
        ([*STORED_KEYS, ("B", MAY_15)], []),
        ([], []),
    ],
    ids=["behind", "current", "empty"],
)
def test_dates_without_new_quotes_are_flagged_without_shuffle(
    spark, tmp_path, capsys, stored, added
):
    data_dir = write_tables(
        tmp_path,
        daily_quotes=[make_quote(*key, 1.0) for key in stored] * 2,
        api_responses=[
            response(
                "daily_quotes",
                "A",
                [{"Code": "A", "Date": str(day)} for day in (APRIL_30, MAY_15)],
            )
        ],
        fin_statements=make_growth_filings("B"),
        companies=[{"code": "A"}, {"code": "B"}],
    )
    result_df = increment_and_screen(spark, data_dir)
    result_df.explain()
    plan_above_union, union_node, _ = (
        capsys.readouterr().out.partition("FileScan csv")[0].partition("Union")
    )
    assert "Exchange" not in plan_above_union and bool(union_node) == bool(added)
    existing_rows = [
        (code, day, False, 1 if code == "B" else None) for code, day in stored
    ]
    new_rows = [(*key, True, None) for key in added]
    assert_rows(
        result_df.select("code", "quote_date", "is_new", "list_position"),
        existing_rows + new_rows,
    )


def test_date_filter_prunes_files_for_other_dates(spark, tmp_path):
    store = Store(
        spark,
        str(tmp_path),
        quotes=table(
            spark, "daily_quotes", [make_quote(*key, 1.0) for key in STORED_KEYS]
        ),
    )
    export_table(store, "quotes")
    exported_df = read_exported_quotes(store)
    for file in Path(store.export_root).rglob(f"{MAY_13}-*.csv"):
        file.unlink()
    assert (
        exported_df.filter(date_pushdown_filter([str(APRIL_29), str(APRIL_30)])).count()
        == 3
    )
    assert exported_df.filter(~date_pushdown_filter([str(MAY_13)])).count() == 4
