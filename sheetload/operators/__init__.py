"""DataFrame -> DataFrame operators: grid cleaning, typing, merging, profiling."""
