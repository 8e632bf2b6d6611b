"""DataFrame operators: reshaping, conforming, joining and merging."""
