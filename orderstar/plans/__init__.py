"""Jobs composed from operators: loads, reports, statistics, the profit model."""
