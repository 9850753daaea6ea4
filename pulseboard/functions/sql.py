"""Binding parameters into the DuckDB reference SQL kept beside each query.

Reference SQL states a query's result independently of its Spark plan and
is used by the tests. It refers to the tables by name (``feed_actions``,
``message_actions``, ``metric_points``, ``monitors``) and takes the
evaluation instant as ``{as_of}``, a UTC wall-clock literal.
"""

from __future__ import annotations

from pulseboard.functions.time import instant


def bind(sql: str, **params) -> str:
    """Replace each ``{name}`` in ``sql``; instants become ``YYYY-MM-DD HH:MM:SS`` (UTC)."""
    out = sql
    for name, value in params.items():
        text = instant(value).strftime("%Y-%m-%d %H:%M:%S") if name.startswith("as_of") else str(value)
        out = out.replace("{" + name + "}", text)
    return out
