"""Reference DuckDB SQL for the ``collaborative`` queries."""

from shelfrank.queries.shared_sql import (
    CATALOGUE,
    VALID_REVIEWS,
    RATING_MATRIX_CTE,
    NEIGHBOUR_LISTS,
)

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}, {RATING_MATRIX_CTE}, {NEIGHBOUR_LISTS}
SELECT * FROM neighbour_lists JOIN circles USING (user_id) WHERE rank <= 5"""

NEIGHBOURS_FOR_REQUESTING_USERS = f"""
SELECT * FROM ({NEIGHBOUR_RECOMMENDATIONS}) SEMI JOIN rec_requests USING (user_id)"""
