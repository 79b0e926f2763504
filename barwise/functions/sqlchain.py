"""Compose reference SQL statements from named stages.

Each stage's reference SQL reads the views of the stages before it; this
helper stacks them into one ``WITH`` statement so a query can be checked
end to end on a SQL engine over the same input tables.
"""

from __future__ import annotations


def chain(*stages: tuple[str, str], final: str) -> str:
    """``WITH name AS (sql), ... final``; a final statement's own ``WITH`` list is merged in."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in stages)
    body = final.strip()
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
