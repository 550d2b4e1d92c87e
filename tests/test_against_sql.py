"""Check that query results match their reference SQL on the sample tables."""

import importlib
import inspect

import pytest

from gridmorrow.cli import discover_queries
from tests.comparing import assert_matches_sql
from tests.samples import AUTUMN, FORECAST_DAYS, TODAY

QUERY_OPTIONS = {
    "reconcile_given_date": {"forecast_date": AUTUMN},
    "forecast_day_features": {"days": FORECAST_DAYS},
}


def _get_sql_statement(query_name: str, module_name: str) -> str | None:
    try:
        return getattr(
            importlib.import_module(f"{module_name}_sql"), query_name.upper(), None
        )
    except ModuleNotFoundError:
        return None


QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := _get_sql_statement(name, query.__module__))
}


@pytest.mark.parametrize(
    "name",
    [
        "decode_load_feed",
        "export_load_window",
        "labeled_features",
        "weather_request_plan",
    ],
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    elsewhere, tiny_inputs, name
):
    assert_matches_sql(
        QUERIES[name](elsewhere, tiny_inputs), SQL_STATEMENTS[name], tiny_inputs
    )
