"""DataFrame -> DataFrame operators: normalisation, measures, analyses, proximity, profiling and store checks."""
