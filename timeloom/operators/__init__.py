"""DataFrame -> DataFrame operators of the catalogue build, checks and analyses."""
