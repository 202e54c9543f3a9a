"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
over tables registered as views under their own names, in a flat and
index-free way (ring edges joined to every point), so that it shares none
of the band index logic. A file that starts with ``-- prelude: regions``
continues the shared common table expressions: region edges, numbered valid
node rows (``pts``) and their crossing-rule containment (``region_in``).
``-- prelude: extracts`` numbers the extract rows instead,
``-- prelude: store`` adds the point-store rows of ``_store_prelude.sql`` and
``-- prelude: merged store`` builds them from nodes merged with the change
feed; ``-- prelude: history`` numbers every version of a node that either
holds and forms its ``periods``; the ``legacy`` preludes add angle-sum containment over legacy
polygons (``legacy_in``) and the ``methods`` preludes all four rules
(``m_in``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PRELUDES = {
    "-- prelude: regions": ("_regions_prelude.sql", "_points_nodes.sql", "_crossing.sql"),
    "-- prelude: extracts": ("_regions_prelude.sql", "_points_extracts.sql", "_crossing.sql"),
    "-- prelude: store": ("_regions_prelude.sql", "_points_nodes.sql", "_crossing.sql",
                          "_store_prelude.sql"),
    "-- prelude: merged store": ("_regions_prelude.sql", "_points_merged.sql", "_crossing.sql",
                                 "_store_prelude.sql"),
    "-- prelude: feed store": ("_regions_prelude.sql", "_points_feed.sql", "_crossing.sql",
                               "_store_prelude.sql"),
    "-- prelude: history": ("_regions_prelude.sql", "_points_versions.sql", "_crossing.sql",
                            "_store_prelude.sql", "_history.sql"),
    "-- prelude: methods": ("_regions_prelude.sql", "_points_nodes.sql", "_crossing.sql",
                            "_methods.sql"),
    "-- prelude: extract methods": ("_regions_prelude.sql", "_points_extracts.sql",
                                    "_crossing.sql", "_methods.sql"),
    "-- prelude: legacy": ("_regions_prelude.sql", "_points_nodes.sql", "_crossing.sql",
                           "_legacy.sql"),
    "-- prelude: legacy store": ("_regions_prelude.sql", "_points_nodes.sql", "_crossing.sql",
                                 "_store_prelude.sql", "_legacy.sql"),
}


def reference_sql(name: str) -> str:
    """The full SQL text for one job, with its shared preludes."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for mark, files in _PRELUDES.items():
        if text.startswith(mark + "\n"):
            head = "\n".join((SQL_DIR / f).read_text() for f in files)
            return head + "\n" + text[len(mark):].lstrip("\n")
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
