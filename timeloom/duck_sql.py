"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Every statement reads the input tables under their own names (artist_records,
release_group_records, dump_lines, date_corrections). Shared intermediate results are written
once as named stages (`*.sql` files beside the code that computes the same thing in Spark) and
prefixed as common table expressions to each statement that mentions them.
"""

from __future__ import annotations

import re
from pathlib import Path

ROOT = Path(__file__).parent

# Shared stages in dependency order: name -> package folder holding <name>.sql.
STAGES = {
    "raw_artists": "sources",
    "raw_release_groups": "sources",
    "dump_record_lines": "sources",
    "dump_record_kept": "sources",
    "corrected_artists": "operators",
    "dated_artists": "operators",
    "candidate_release_rows": "operators",
    "album_rows": "operators",
    "album_bound_rows": "operators",
    "lifespan_rows": "operators",
    "band_rows": "operators",
    "genre_vocabulary_rows": "operators",
    "genre_reliability_rows": "operators",
    "genre_rows": "operators",
    "density_rows": "operators",
    "frieze_rows": "operators",
    "member_rows": "operators",
    "lineage_rows": "operators",
    "single_artist_release_rows": "operators",
    "published_table_rows": "plans",
}

CHECK_NAMES = (
    "duplicate_band", "band_unexpected_type", "band_out_of_window", "end_before_begin", "end_after_dump_year",
    "end_before_min_year", "y0_source_mismatch", "y_end_source_mismatch", "first_album_mismatch", "last_album_mismatch",
    "album_without_band", "album_out_of_window", "album_extra_secondary_type", "band_genres_out_of_order", "unknown_genre",
    "genre_n_bands_mismatch", "presence_out_of_range", "presence_end_mismatch", "density_out_of_range",
    "density_above_band_count", "density_population_mismatch", "density_missing_cell", "density_excluded_genre_present",
    "frieze_population_mismatch", "frieze_missing_band", "frieze_index_broken", "frieze_year_unencodable",
    "frieze_mbid_unencodable", "lineage_mismatch", "member_without_band", "member_without_person", "duplicate_member",
    "corrections_file_too_large", "corrections_invalid", "corrections_duplicate",
)

QUERY_FOLDERS = ("sources", "operators", "streaming", "plans")


def _text(folder: str, name: str) -> str:
    lines = (ROOT / folder / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def _mentions(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def with_stages(body: str) -> str:
    """Prefix the stages the body needs (directly or through other stages)."""
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for name, folder in STAGES.items():
            if name not in needed and _mentions(text, name):
                needed.add(name)
                frontier.append(_text(folder, name))
    ctes = [f"{name} AS (\n{_text(folder, name)}\n)" for name, folder in STAGES.items() if name in needed]
    if not ctes:
        return body
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _validate_body() -> str:
    parts = [f"SELECT '{n}' AS \"check\", (SELECT count(*) FROM ({_text('operators', n)}) AS c) AS violations" for n in CHECK_NAMES]
    return "SELECT \"check\", violations FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) AS v WHERE violations > 0"


def statement(name: str) -> str:
    """The full DuckDB statement for one job."""
    if name == "validate_release":
        return with_stages(_validate_body())
    for folder in QUERY_FOLDERS:
        if (ROOT / folder / f"{name}.sql").exists() and name not in STAGES:
            return with_stages(_text(folder, name))
    raise KeyError(name)


def statements() -> dict[str, str]:
    names = [p.stem for folder in QUERY_FOLDERS for p in sorted((ROOT / folder).glob("*.sql")) if p.stem not in STAGES]
    return {n: statement(n) for n in names + ["validate_release"]}
