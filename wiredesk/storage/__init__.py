"""Storage for results and intermediate data on the cluster's shared file system."""
