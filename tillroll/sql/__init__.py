"""DuckDB SQL stating what many queries return, used to check them.

Each ``<query>.sql`` file holds one query over the source tables (views named
invoice_lines, feed_text, feed_files, segment_centroids).  A first line
``-- needs: a b`` names shared common-table-expression files (``a.sql``,
``b.sql``) to put in front of it, in that order.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = {"ingested", "prepared", "rejects", "rfm", "shared_invoices", "stored_model"}


def statement(name: str) -> str:
    """The complete SQL text for query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- needs:"):
        needs = lines[0].split(":", 1)[1].split()
        lines = lines[1:]
    body = "\n".join(lines).strip()
    ctes = [(_HERE / f"{n}.sql").read_text().strip() for n in needs]
    if body.startswith(","):
        ctes.append(body[1:].split("\nSELECT", 1)[0].strip())
        body = "SELECT" + body[1:].split("\nSELECT", 1)[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def statements() -> dict[str, str]:
    """SQL for every query that has a ``.sql`` file here."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem not in _FRAGMENTS}
