"""Generic DataFrame operators: ordered scans, history, temporal joins, snapshots, checks."""
