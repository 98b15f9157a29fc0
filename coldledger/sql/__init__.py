"""DuckDB SQL that states what some queries return, used to check the Spark jobs.

Each ``<name>.sql`` file states one query over the extract tables registered as
views under their table names; ``views/`` holds shared pieces. A file may start
with ``-- uses: a, b`` to name other files it reads as views; :func:`oracle_text`
inlines them as CTEs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _raw(name: str, extra: tuple[Path, ...] = ()) -> str:
    for folder in (*extra, HERE, HERE / "views"):
        path = Path(folder) / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"{name}.sql")


def _body(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def oracle_text(name: str, extra: tuple[Path, ...] = ()) -> str:
    """The SQL of ``name`` with every view it uses inlined (dependencies first).

    ``extra`` folders are searched before this package's own.
    """
    order: list[str] = []

    def visit(n: str):
        for dep in _uses(_raw(n, extra)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(_raw(name, extra))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_raw(d, extra))}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_texts(folder: Path | str | None = None) -> dict[str, str]:
    """Every statement of ``folder`` (default: this package's), by query name."""
    folder = Path(folder) if folder else HERE
    extra = (folder,) if folder != HERE else ()
    return {p.stem: oracle_text(p.stem, extra) for p in sorted(folder.glob("*.sql"))}
