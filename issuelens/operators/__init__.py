"""DataFrame -> DataFrame operators: collection, flattening and profiling."""
