"""DataFrame transforms that make up the jobs."""
