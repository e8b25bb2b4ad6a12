"""DataFrame operators: quality rules, cleansers, marts, reports and profiles."""
