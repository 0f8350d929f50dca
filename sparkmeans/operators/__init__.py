"""DataFrame operators: preparation, bounds, centroids, assignment, fitting, reports."""
