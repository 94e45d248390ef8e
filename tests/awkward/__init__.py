"""Small synthetic input tables covering the data quality issues that real inputs may have.

All data is synthetic, including the deliberately corrupted objects, manifests and log lines.
"""

import random
from collections import defaultdict
from pathlib import Path

from tests.awkward.documents import (
    add_evidence,
    add_log_dir_reports,
    add_prices,
    add_registries,
)
from tests.awkward.topics import TopicBuilder
from tests.building import write_tables

# Topic name -> (defect rate, scenario). Some names are edge cases for paths, patterns and SQL.
TOPICS = {
    "sound.a-1-2": (0, None),
    "_sound é'%20": (0, "pinned"),
    "backups": (0, "new schema"),
    "007": (0, "shifted"),
    "..": (0, "ambiguous"),
    **{
        scenario: (0, scenario)
        for scenario in ("abandoned", "unacknowledged", "vacant", "stalled")
    },
    **{
        scenario: (0, scenario)
        for scenario in ("foreign schemas", "no backup", "no segments")
    },
    "worn": (0.06, "long"),
    "rough": (0.15, None),
    "Rough": (0.3, None),
    "ragged": (0.4, None),
    "wrecked-9": (0.6, None),
}


def build_edge_case_tables(folder: Path, seed: int = 2) -> Path:
    rng = random.Random(seed)
    tables = defaultdict(list)
    for run_id, (topic, (defect_rate, scenario)) in enumerate(TOPICS.items()):
        TopicBuilder(tables, rng, topic, run_id, defect_rate, scenario).add_all()
    add_registries(tables)
    add_evidence(tables, rng)
    add_prices(tables)
    for rows in tables.values():
        rng.shuffle(rows)
    add_log_dir_reports(tables)
    return write_tables(folder, **tables)
