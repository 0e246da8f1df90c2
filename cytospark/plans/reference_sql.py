"""DuckDB statements that state what a query returns, one ``.sql`` file per query.

Each file in ``sql/`` is named for the query it describes and reads the
tables as views under their own names (``measurements``, ``experiments``,
``labelled_points``, ...). The tests run them next to the Spark queries.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

REFERENCE_SQL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
