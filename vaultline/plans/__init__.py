"""The recruiting warehouse built from the operators: models, checks, analytics, loads."""
