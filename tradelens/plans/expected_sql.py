"""DuckDB SQL that states the expected result of jobs, for testing them.

Each job with a SQL statement has a file ``sql/<job>.sql`` beside this
module.  The files share a few fragments through ``{{...}}`` markers, which
`expected_sql` expands:

* ``{{labelled_signals}}``: the WITH clause of ``sql/labelled_signals.sql``
  (distinct rows, typed values, enrichment and synthetic labels);
* ``{{decoded_replies}}`` and ``{{decoded_exchanges}}``: WITH clauses that
  decode the feed replies and the exchange log, and ``{{backfill_replies}}``
  does the same for the replies that were requested again;
* ``{{price_history}}``: the WITH clause of the clean price history, as ``history``;
* ``{{num:EXPR}}``: EXPR read as a plain decimal number, else NULL;
* ``{{metrics}}``: the seven metrics from columns ``total_trades``,
  ``wins``, ``aw`` and ``al`` (mean win and loss pips) of the aggregate.

The SQL runs over the tables registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# White space removed around numeric text: space, tab, LF, VT, FF, CR.
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUM = ("(CASE WHEN regexp_full_match(trim({c}, " + _SPACE + "), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        "AND NOT isinf(TRY_CAST(trim({c}, " + _SPACE + ") AS DOUBLE)) "
        "THEN TRY_CAST(trim({c}, " + _SPACE + ") AS DOUBLE) END)")
_METRICS = ("total_trades, wins, total_trades - wins AS losses, wins::DOUBLE / total_trades AS win_rate, "
            "CASE WHEN wins = 0 THEN 0.0::DOUBLE ELSE aw END AS avg_win_pips, "
            "CASE WHEN total_trades - wins = 0 THEN 0.0::DOUBLE ELSE al END AS avg_loss_pips, "
            "(wins::DOUBLE / total_trades) * (CASE WHEN wins = 0 THEN 0.0::DOUBLE ELSE aw END) "
            "+ (1.0::DOUBLE - wins::DOUBLE / total_trades) "
            "* (CASE WHEN total_trades - wins = 0 THEN 0.0::DOUBLE ELSE al END) AS expectancy")


def _expand(text: str) -> str:
    text = text.replace("{{labelled_signals}}", (SQL_DIR / "labelled_signals.sql").read_text())
    text = text.replace("{{metrics}}", _METRICS)
    text = text.replace("{{price_history}}", (SQL_DIR / "price_history.sql").read_text())
    replies = (SQL_DIR / "decoded_replies.sql").read_text()
    text = text.replace("{{decoded_replies}}", replies)
    text = text.replace("{{backfill_replies}}", replies.replace("feed_replies", "feed_backfill"))
    text = text.replace("{{decoded_exchanges}}", (SQL_DIR / "decoded_exchanges.sql").read_text())
    return re.sub(r"\{\{num:(.+?)\}\}", lambda m: _NUM.format(c=m.group(1)), text)


def expected_sql(job: str) -> str:
    """The expanded SQL statement of ``job``."""
    return _expand((SQL_DIR / f"{job}.sql").read_text())


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    fragments = {"labelled_signals", "decoded_replies", "decoded_exchanges", "price_history"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in fragments)
