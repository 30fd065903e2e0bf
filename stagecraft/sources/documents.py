"""Document table extractors for ``files.extract_tables``.

A PDF layout parser is a per-document library that runs outside Spark; its
table output is commonly exported as JSON. ``json_tables`` reads that export:
``{"pages": [{"page": 1, "tables": [[["cell", null, ...], ...], ...]}, ...]}``,
pages and tables in document order, rows without the header.
"""

from __future__ import annotations

import json


def json_tables(content: bytes, pages: tuple[int, int]) -> list[list[list[list[str | None]]]]:
    """Tables of each page in ``pages`` (inclusive), one list per page in order."""
    doc = json.loads(content.decode("utf-8"))
    by_page = {p["page"]: p.get("tables", []) for p in doc.get("pages", [])}
    first, last = pages
    return [by_page.get(page, []) for page in range(first, last + 1)]
