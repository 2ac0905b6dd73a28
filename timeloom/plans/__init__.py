"""Plans: whole jobs composed from the operators (build, validation, release, subsets)."""
