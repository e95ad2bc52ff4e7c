"""DataFrame -> DataFrame building blocks: cleaning, coarsening, regridding, statistics, merging."""
