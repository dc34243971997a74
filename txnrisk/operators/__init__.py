"""DataFrame -> DataFrame building blocks: cleaning, sampling, scoring checks and reports."""
