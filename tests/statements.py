"""Map plans to the reference SQL statements that produce their expected results."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from gatetally.cli import get_plans
from gatetally.plans import accounts_sql, counting_sql, indexes_sql

PLANS = get_plans()

_SQL_OVERRIDES = {
    "live_broker_to_search_index": counting_sql.AVRO_MONTHLY_LOGINS_OF_ALL_VERSIONS,
    "adhoc_result_sql": indexes_sql.INDEX_AGAINST_RECORDS,
    "approx_heavy_users": accounts_sql.HEAVY_USERS,
}


def _get_plan_sql(plan: Callable) -> str | None:
    sql_module = importlib.import_module(f"{plan.__module__}_sql")
    return getattr(sql_module, plan.__name__.upper(), _SQL_OVERRIDES.get(plan.__name__))


SQL_BY_PLAN = {
    name: _get_plan_sql(plan) for name, plan in PLANS.items() if _get_plan_sql(plan)
}
