"""Build a skewed copy of an archive, with a third hot-key rows and a third duplicates of one row.

The added rows are synthetic test data. There are enough for the sampling in ``operators.skew`` to
detect the hot keys, so queries exercise their salted, sliced and tiled code paths.
"""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import run_sql
from tunetill.schemas import ARCHIVE_TABLES

# Add a hot user (a bot that plays every track within minutes) and a hot song played by many users.
SKEWED_LOG_DATA_SQL = """
    WITH hit AS (
        FROM log_data WHERE page = 'NextSong' AND file_date = epoch_ms(ts)::DATE AND userid <> ''
        ORDER BY count(song) OVER (PARTITION BY artist, song, length) DESC, ts LIMIT 1
    )
    FROM log_data
    UNION ALL
    SELECT log_data.* REPLACE (
        'bot' AS userid, 0 AS sessionid, hit.ts + row_number() OVER () AS ts,
        hit.file_date AS file_date
    ) FROM log_data, hit
    UNION ALL
    SELECT hit.* REPLACE (if(log_data.ts % 8 = 0, log_data.userid, hit.userid) AS userid)
    FROM log_data, hit
"""
# Add orders for one hot customer/salesman pair, plus many duplicates of a single order.
SKEWED_RETAIL_ORDERS_SQL = """
    WITH usual AS (
        FROM retail_orders WHERE purch_amt BETWEEN 1 AND 100
        ORDER BY count(customer_id) OVER (PARTITION BY customer_id, salesman_id) DESC, order_id
        LIMIT 1
    ), doubled AS (FROM retail_orders UNION ALL FROM retail_orders)
    FROM doubled
    UNION ALL
    SELECT doubled.* REPLACE (
        -row_number() OVER () AS order_id, usual.customer_id AS customer_id,
        usual.salesman_id AS salesman_id
    ) FROM doubled, usual
    UNION ALL
    SELECT usual.* FROM doubled, usual
"""


def write_skewed_archive(source: str, folder: Path) -> str:
    """Write a skewed copy of the ``source`` archive and return its path."""
    sql_by_table = {
        "log_data": SKEWED_LOG_DATA_SQL,
        "retail_orders": SKEWED_RETAIL_ORDERS_SQL,
    }
    for name in ARCHIVE_TABLES:
        table = run_sql(source, sql_by_table.get(name, f"FROM {name}"))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
