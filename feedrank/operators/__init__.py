"""DataFrame -> DataFrame operators: splits, collapses, statistics, sequences, text, vectors, models."""
