"""timeloom: timeline analytics over entity catalogues, built on Spark DataFrames.

The library turns a catalogue of entities (music groups, orchestras, choirs) and the
events credited to them (album releases) into lifespans with provenance, per-tag
activity counts, a time-directed shared-member graph and a gated, audited release.
Every step is a DataFrame transformation; actions happen only in the release and
streaming jobs.
"""

from timeloom.params import BuildParams, CheckContract

__all__ = ["BuildParams", "CheckContract"]
