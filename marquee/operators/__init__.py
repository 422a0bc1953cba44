"""DataFrame -> DataFrame building blocks of the rating jobs."""
