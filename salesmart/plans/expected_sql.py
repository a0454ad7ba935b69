"""DuckDB SQL that states what each job returns, over the data folder's tables as views."""

from __future__ import annotations

from salesmart.plans.dimension_sql import SQL as DIMENSION_SQL
from salesmart.plans.feed_sql import FEED_SQL
from salesmart.plans.history_sql import SQL as HISTORY_SQL
from salesmart.plans.load_sql import SQL as LOAD_SQL
from salesmart.plans.mart_sql import SQL as MART_SQL
from salesmart.plans.repair_sql import SQL as REPAIR_SQL


def expected_sql() -> dict[str, str]:
    """Job name to a DuckDB statement giving the same rows."""
    return {**FEED_SQL, **DIMENSION_SQL, **LOAD_SQL, **MART_SQL, **REPAIR_SQL, **HISTORY_SQL}
