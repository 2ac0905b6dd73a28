"""Build parameters and the independent bounds that data checks use."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BuildParams:
    """Parameters of one build.

    min_year, dump_year: the closed year window every declared or observed year must fall in.
    multi_artist_drop_limit: a genre whose share (percent) of co-credited releases reaches this
        limit is excluded from density counts, provided it has enough credits...
    min_candidate_credits: ...namely at least this many candidate album credits.
    """

    min_year: int = 1850
    dump_year: int = 2026
    multi_artist_drop_limit: float = 50.0
    min_candidate_credits: int = 200


@dataclass(frozen=True)
class CheckContract:
    """Bounds the data checks hold a release to.

    Kept apart from BuildParams on purpose: a build run with other parameters must trip the
    checks instead of silently moving the goal posts.
    """

    min_year: int = 1850
    dump_year: int = 2026
    multi_artist_drop_limit: float = 50.0
    min_candidate_credits: int = 200
    max_corrections: int = 50


DEFAULT_PARAMS = BuildParams()
DEFAULT_CONTRACT = CheckContract()

# Artist types that make a "band" (kept by the artist projection).
BAND_TYPES = ("Group", "Orchestra", "Choir")
# Secondary release types that still count as album evidence.
ALLOWED_SECONDARY = ("Soundtrack", "Demo")
# Relation type that links a band to one of its members.
MEMBER_RELATION = "member of band"
# Largest value of the small unsigned counters (album count, shared members) in the timeline.
SMALL_COUNTER_CAP = 255
