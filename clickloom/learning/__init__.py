"""Models and scoring heuristics for improving rule coverage and report quality."""
