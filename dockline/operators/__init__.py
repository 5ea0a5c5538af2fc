"""Generic keyed-series operators: latest rows, merges, slices and checks."""
