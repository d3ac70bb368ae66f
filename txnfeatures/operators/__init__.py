"""DataFrame -> DataFrame feature and profiling operators."""
