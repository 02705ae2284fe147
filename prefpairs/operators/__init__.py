"""Table-level operators.  Each takes and returns DataFrames and never runs an
action, so a job made of them is planned by Catalyst as one query."""
