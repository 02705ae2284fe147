"""Named jobs and reports.  Each public function takes the session and the
folder holding the input tables, plus its own parameters with defaults, and
returns a DataFrame; jobs that have a sink also write it."""
