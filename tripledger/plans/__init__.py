"""Jobs that compose operators into a set of table changes to apply in a single commit."""
