"""DataFrame -> DataFrame building blocks of the scoring pipeline."""
