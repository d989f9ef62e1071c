"""The jobs: cleaning, star schema, constraint checks, analyses, dashboard measures, profiling."""
