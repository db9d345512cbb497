"""Reference SQL (DuckDB dialect) stating what each query returns, used to
test the Spark jobs over the same tables registered as views.

The files live beside the operator code (``operators/*.sql``,
``feeds/*.sql``); ``{name}`` placeholders embed another query, for
queries defined on the output of one (the lookups over the profile).
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("waitline.operators", "waitline.feeds", "waitline.streaming")


def _raw(name: str) -> str:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def sql(name: str) -> str:
    """The full SQL of ``name`` with embedded queries expanded."""
    text = _raw(name)
    for inner in set(re.findall(r"\{([a-z_][a-z0-9_]*)\}", text)):
        text = text.replace("{" + inner + "}", sql(inner))
    return text


def names() -> list[str]:
    out = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql") and f.name != "reading_gates.sql":
                out.append(f.name[:-4])
    return sorted(out)
